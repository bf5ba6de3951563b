"""Decision tree and random forest classifiers for word rows with categorical features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    format_string,
    get,
    isnull,
    lit,
    quote,
    transform,
    when,
    xxhash64,
)

from swipebeat.models.branches import LEAF, TreeParams
from swipebeat.models.trees import Trees
from swipebeat.models.word_encoding import WordEncoding
from swipebeat.operators.social import FEATURES, WORD_KEY, hash_uniform
from swipebeat.scratch import materialize
from swipebeat.sources import files

_RULES_SCHEMA = "tree_no int, depth int, nodes int, node_no int, rule string"

TREE_PARAMS = TreeParams(max_depth=20)
FOREST_PARAMS = TreeParams(max_depth=25, trees=20)


def materialize_words(words: DataFrame) -> DataFrame:
    """Materialise word rows in evenly sized files, since training and prediction reread them."""
    return materialize(words.hint("rebalance"))


@dataclass(frozen=True)
class WordClassifier:
    """A trained model and its encoding; ``model`` is None if the training set was empty."""

    learner: TreeParams
    encoding: WordEncoding
    model: Trees | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, params: TreeParams, features: Sequence[str] = FEATURES
    ) -> "WordClassifier":
        """Train on the ``features`` columns of materialised word rows."""
        return cls.fit_encoded(train_df, params, WordEncoding.fit(train_df, features))

    @classmethod
    def fit_encoded(
        cls, train_df: DataFrame, params: TreeParams, encoding: WordEncoding
    ) -> "WordClassifier":
        """Train with a fitted encoding, which models trained on the same rows can share."""
        if not encoding.labels:
            return cls(params, encoding, None)
        if params.sample_rows:
            shuffled_df = train_df.orderBy(
                hash_uniform(WORD_KEY, params.seed), *WORD_KEY
            )
            train_df = materialize(shuffled_df.limit(params.sample_rows))
        encoded_df = encoding.encode(train_df).select(
            "categories",
            (array_position(lit(encoding.labels), col("label")) - 1).alias("label"),
            xxhash64(*WORD_KEY).alias("key"),
        )
        return cls(
            params, encoding, Trees.grow(encoded_df, len(encoding.labels), params)
        )

    def cut(self, max_depth: int) -> "WordClassifier":
        """Return a classifier pruned to ``max_depth``, equivalent to retraining with that limit."""
        params = replace(self.learner, max_depth=min(max_depth, self.learner.max_depth))
        return WordClassifier(
            params, self.encoding, self.model and self.model.cut(max_depth)
        )

    def predict(self, words: DataFrame) -> DataFrame:
        """Add the most probable label as ``prediction``, and its ``probability``.

        Ties are broken in favour of the label that was more frequent in training.
        """
        scored_df = words
        label = lit(None).cast("string")
        probability = lit(None).cast("double")
        if self.model is not None:
            encoded_df = self.encoding.encode(words)
            scored_df = encoded_df.join(
                self.model.votes(encoded_df), "categories", "left"
            )
            label = self._leading_label("votes")
            total_votes = sum(col("votes")[i] for i in range(self.model.labels))
            probability = array_max("votes") / total_votes
        return scored_df.select(
            *words.columns, label.alias("prediction"), probability.alias("probability")
        )

    def rules(self) -> DataFrame:
        """Return a readable ``rule`` per node (the root is 0), with its tree's depth and node count."""
        if self.model is None:
            return self.encoding.categories.sparkSession.createDataFrame(
                [], _RULES_SCHEMA
            )
        left_categories = transform(
            "left", lambda index: coalesce(quote(get("names", index)), lit("other"))
        )
        split_rule = format_string(
            "if %s in {%s} go to node %d, else to node %d",
            *(
                "feature",
                array_join(left_categories, ", "),
                "left_child",
                col("left_child") + 1,
            ),
        )
        leaf_rule = concat(lit("predict "), self._leading_label("weights"))
        rule = when(isnull("left_child"), leaf_rule).otherwise(split_rule)
        feature_name = lit(list(self.encoding.sizes))[col("feature")]
        return (
            self.model.numbered()
            .withColumn("feature", when(col("feature") != LEAF, feature_name))
            .join(broadcast(self.encoding.category_names()), "feature", "left")
            .select("tree_no", "depth", "nodes", "node_no", rule.alias("rule"))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        if self.model is None:
            return {}
        importances = self.model.importances()
        return {
            name: importances.get(i, 0.0) for i, name in enumerate(self.encoding.sizes)
        }

    def save(self, path: str) -> None:
        """Write the model and its encoding to a new directory."""
        categories = self.encoding.categories
        categories.write.parquet(f"{path}/categories")
        metadata = {
            "learner": asdict(self.learner),
            "labels": self.encoding.labels,
            "sizes": self.encoding.sizes,
        }
        if self.model is not None:
            self.model.nodes.write.parquet(f"{path}/nodes")
            metadata["crowded_levels"] = self.model.crowded_levels
        files.create_json_atomically(
            categories.sparkSession, f"{path}/model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordClassifier":
        """Load a saved model."""
        metadata = files.read_json(spark, f"{path}/model.json")
        params = TreeParams(**metadata["learner"])
        categories = spark.read.parquet(f"{path}/categories")
        encoding = WordEncoding(metadata["labels"], categories, metadata["sizes"])
        if not encoding.labels:
            return cls(params, encoding, None)
        nodes = spark.read.parquet(f"{path}/nodes")
        model = Trees(params, len(encoding.labels), nodes, metadata["crowded_levels"])
        return cls(params, encoding, model)

    def _leading_label(self, scores_col: str) -> Column:
        argmax = array_position(scores_col, array_max(scores_col)).cast("int")
        return element_at(lit(self.encoding.labels), argmax)
