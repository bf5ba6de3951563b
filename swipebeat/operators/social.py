"""Label filtering, word features and deterministic train/test splits for social profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from swipebeat.functions.text import remove_stop_words, tokenize
from swipebeat.operators.ranking import top_n_per_group

LABELS = ("brand", "female", "male")
WORD_KEY = ("profile_id", "word_no")
COLOUR_COLUMNS = ["sidebar_color", "link_color"]
FEATURES = ("word", *COLOUR_COLUMNS)
POST_COLUMN = "tweet_text"
TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
SPLIT_SEED = 46


def is_confident(labels: Sequence[str] = LABELS) -> Column:
    """Return whether all annotators agreed on one of ``labels``. The result is never null."""
    is_unanimous = (col("gender_confidence") == 1) & col("gender").isin(*labels)
    return (
        is_unanimous & col("gender_confidence").isNotNull() & col("gender").isNotNull()
    )


def filter_confident_labels(
    profiles: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Keep the profiles labelled with one of ``labels`` at full confidence."""
    return profiles.filter(is_confident(labels))


def explode_words(
    profiles: DataFrame, text_col: str = POST_COLUMN, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode ``text_col`` to one row per non-stop word, keeping the label and ``features``."""
    words = posexplode(remove_stop_words(tokenize(col(text_col)))).alias(
        "offset", "word"
    )
    return profiles.select("*", words).select(
        "profile_id",
        (col("offset") + 1).alias("word_no"),
        "word",
        col("gender").alias("label"),
        *(name for name in features if name != "word"),
    )


def explode_labelled_words(
    profiles: DataFrame, text_col: str = POST_COLUMN, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode the confidently labelled profiles to one row per word."""
    return explode_words(filter_confident_labels(profiles), text_col, features)


def hash_uniform(keys: Sequence[str], seed: int = SPLIT_SEED) -> Column:
    """Hash ``keys`` and ``seed`` to a deterministic, uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return pmod(xxhash64(lit(seed), *keys), 2**32) / 2**32


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] = ("profile_id",),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split_name`` column, assigning rows with the same ``keys`` to the same split."""
    split_name = when(hash_uniform(keys, seed) < train_fraction, TRAIN).otherwise(TEST)
    return df.withColumn("split_name", split_name)


def top_distinctive_words(
    words: DataFrame, n: int = 25, min_profiles: int = 5
) -> DataFrame:
    """Return the top ``n`` words per label, ranked by the share of their users with that label."""
    label_share = col("label_profiles") / col("all_profiles")
    candidates = (
        words.groupBy("word", "label")
        .agg(count_distinct("profile_id").alias("label_profiles"))
        .withColumn(
            "all_profiles", F.sum("label_profiles").over(Window.partitionBy("word"))
        )
        .filter(col("all_profiles") >= min_profiles)
        .withColumn("label_share", label_share)
    )
    order_by = [desc("label_share"), desc("label_profiles"), "word"]
    return top_n_per_group(candidates, ["label"], order_by, n, "place").select(
        "label", "place", "word", "label_profiles", "all_profiles", "label_share"
    )


def annotator_label_pairs(profiles: DataFrame) -> DataFrame:
    """Pair the gold ``label`` with the annotators' ``prediction`` where both are in ``LABELS``."""
    pairs = profiles.select(
        col("gender_gold").alias("label"),
        col("gender").alias("prediction"),
        is_confident().alias("confident"),
    )
    return pairs.filter(col("label").isin(*LABELS) & col("prediction").isin(*LABELS))


def predict_by_majority_vote(
    profiles: DataFrame, word_predictions: DataFrame
) -> DataFrame:
    """Count each profile's word votes and predict the top label, breaking ties alphabetically."""
    votes = [
        count_if(col("prediction") == label).alias(f"votes_{label}") for label in LABELS
    ]
    counts = word_predictions.groupBy("profile_id").agg(
        count("*").alias("words"), *votes
    )
    max_votes = greatest(*(f"votes_{label}" for label in LABELS), lit(1))
    prediction = coalesce(
        *(when(col(f"votes_{label}") == max_votes, label) for label in LABELS)
    )
    return (
        profiles.select("profile_id")
        .join(counts, "profile_id", "left")
        .withColumns(
            {name: coalesce(name, lit(0)).cast("int") for name in counts.columns[1:]}
        )
        .withColumn("prediction", prediction)
    )
