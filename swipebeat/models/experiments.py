"""Train and compare classifiers on word rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from swipebeat.models.classifier import (
    FOREST_PARAMS,
    TREE_PARAMS,
    TreeParams,
    WordClassifier,
    materialize_words,
)
from swipebeat.models.training import run_fits
from swipebeat.models.word_encoding import WordEncoding
from swipebeat.operators.metrics import confusion_counts
from swipebeat.operators.social import (
    COLOUR_COLUMNS,
    FEATURES,
    POST_COLUMN,
    SPLIT_SEED,
    TEST,
    TRAIN,
    WORD_KEY,
    hash_uniform,
    explode_labelled_words,
    train_test_split,
)
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently

MODEL_PARAMS = {"tree": TREE_PARAMS, "forest": FOREST_PARAMS}
CANDIDATE_DEPTHS = (5, 10, 15, 20)
SPLIT_UNITS = {"profile": ("profile_id",), "word_row": WORD_KEY}


@dataclass(frozen=True)
class FeatureSet:
    """A classifier's feature columns; ``word`` holds the tokens of the ``text`` column."""

    features: tuple[str, ...] = FEATURES
    text: str = POST_COLUMN


FEATURE_SETS = {
    "words": FeatureSet(("word",)),
    "colours": FeatureSet(tuple(COLOUR_COLUMNS)),
    "words_colours": FeatureSet(),
    "with_place": FeatureSet((*FEATURES, "tweet_location", "user_timezone")),
    "description": FeatureSet(text="description"),
}


def split_by_profile(words: DataFrame) -> DataFrame:
    """Add a per-profile train/test ``split_name`` to the word rows and materialize them."""
    return materialize_words(train_test_split(words))


def train_classifiers(
    split_words: DataFrame,
    model_params: Mapping[str, TreeParams],
    features: Sequence[str] = FEATURES,
) -> dict[str, WordClassifier]:
    """Fit each model on the training split of materialized word rows, with a shared encoding."""
    train_df = split_words.filter(col("split_name") == TRAIN)
    encoding = WordEncoding.fit(train_df, features)
    fits = [
        partial(WordClassifier.fit_encoded, train_df, params, encoding)
        for params in model_params.values()
    ]
    return dict(zip(model_params, run_fits(train_df, fits), strict=True))


def compute_confusion_counts(
    split_words: DataFrame, classifiers: Mapping[str, WordClassifier]
) -> DataFrame:
    """Return materialized confusion counts per ``model`` and split."""

    def evaluate_model(name: str) -> DataFrame:
        predictions = (
            classifiers[name].predict(split_words).withColumn("model", lit(name))
        )
        return materialize(confusion_counts(predictions, ["model", "split_name"]))

    jobs = [partial(evaluate_model, name) for name in classifiers]
    return _union_all(run_concurrently(split_words.sparkSession, *jobs))


def build_tree_report(classifiers: Mapping[str, WordClassifier]) -> DataFrame:
    """Return one row per ``model``, tree and node, with the node's rule and the tree's size."""
    rules = {name: classifier.rules() for name, classifier in classifiers.items()}
    return _union_all(
        [nodes.select(lit(name).alias("model"), "*") for name, nodes in rules.items()]
    )


def tune_depth(
    words: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = 3,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Cross-validate tree depth with folds grouped by profile and flag the best as ``chosen``.

    A shallower tree is a truncation of a deeper one, so each fold trains only the deepest.
    """
    words = materialize_words(words)
    model_params = {"tree": replace(TREE_PARAMS, max_depth=max(depths))}
    fold_id = floor(hash_uniform(["profile_id"], seed) * folds)

    def evaluate_fold(fold: int) -> DataFrame:
        split_df = words.withColumn(
            "split_name", when(fold_id == fold, TEST).otherwise(TRAIN)
        )
        tree = train_classifiers(split_df, model_params)["tree"]
        confusion_df = compute_confusion_counts(
            split_df, {str(depth): tree.cut(depth) for depth in depths}
        )
        results = [
            struct(
                lit(depth).alias("max_depth"),
                lit(fold).alias("fold"),
                *_accuracy_aggregates(col("model") == str(depth)),
            )
            for depth in depths
        ]
        return confusion_df.agg(array(*results).alias("results")).select(
            inline("results")
        )

    results = _union_all(
        run_fits(words, [partial(evaluate_fold, fold) for fold in range(folds)])
    )
    mean_accuracy = F.round(
        avg("test_accuracy").over(Window.partitionBy("max_depth")), 12
    )
    best = (
        results.withColumn("merit", mean_accuracy)
        .orderBy(desc("merit"), "max_depth")
        .limit(1)
    )
    return results.withColumn(
        "chosen", col("max_depth") == best.select("max_depth").scalar()
    )


def compare_split_units(words: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Compare a tree's accuracy under profile-level and row-level train/test splits.

    A profile's word rows share its colours, so a row-level split leaks training data into the test.
    """
    words = materialize_words(words)

    def evaluate_split(unit: str) -> DataFrame:
        split_df = train_test_split(words, SPLIT_UNITS[unit], seed=seed)
        in_both_splits = (F.min("split_name") != F.max("split_name")).alias("shared")
        shared_count = (
            split_df.groupBy("profile_id").agg(in_both_splits).filter("shared").count()
        )
        confusion_df = compute_confusion_counts(
            split_df, train_classifiers(split_df, {"tree": TREE_PARAMS})
        )
        return confusion_df.agg(*_accuracy_aggregates(lit(True))).select(
            lit(unit).alias("split_unit"),
            (col("train_rows") + col("test_rows")).alias("total_rows"),
            "train_rows",
            "test_rows",
            lit(shared_count).cast("bigint").alias("shared_profiles"),
            "train_accuracy",
            "test_accuracy",
        )

    return _union_all(
        run_fits(words, [partial(evaluate_split, unit) for unit in SPLIT_UNITS])
    )


def compare_feature_sets(
    profiles: DataFrame, feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Return a tree's accuracy per ``feature_set``, using the same profile split for each."""

    def evaluate_feature_set(name: str) -> DataFrame:
        feature_set = feature_sets[name]
        split_df = split_by_profile(
            explode_labelled_words(profiles, feature_set.text, feature_set.features)
        )
        confusion_df = compute_confusion_counts(
            split_df,
            train_classifiers(split_df, {"tree": TREE_PARAMS}, feature_set.features),
        )
        total_rows = (col("train_rows") + col("test_rows")).alias("total_rows")
        metrics_df = confusion_df.agg(*_accuracy_aggregates(lit(True)))
        return metrics_df.select(lit(name).alias("feature_set"), total_rows, "*")

    return _union_all(
        run_fits(
            profiles, [partial(evaluate_feature_set, name) for name in feature_sets]
        )
    )


def _accuracy_aggregates(row_filter: Column) -> list[Column]:
    """Build row count and accuracy aggregates per split from the filtered confusion counts."""

    def count_cases(split: str, condition: Column) -> Column:
        matching = when(condition & (col("split_name") == split), col("cases"))
        return coalesce(F.sum(matching), lit(0))

    is_correct = row_filter & (col("prediction") == col("label"))
    row_counts = {split: count_cases(split, row_filter) for split in (TRAIN, TEST)}
    accuracies = {
        split: try_divide(count_cases(split, is_correct), row_counts[split])
        for split in row_counts
    }
    has_both_splits = least(*row_counts.values()) > 0
    return [
        *(count.alias(f"{split}_rows") for split, count in row_counts.items()),
        *(
            when(has_both_splits, accuracy).alias(f"{split}_accuracy")
            for split, accuracy in accuracies.items()
        ),
    ]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
