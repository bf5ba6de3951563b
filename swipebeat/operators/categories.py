"""Dictionary encoding of categorical features, indexed by descending frequency.

A dictionary is a DataFrame of ``feature``, ``category``, ``occurrences`` and ``category_index``.
It assigns the same indices as Spark ML's ``StringIndexer``, but stays distributed, so it also works
for high-cardinality features, such as user ids, that do not fit on one machine.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from swipebeat.operators.ranking import with_row_index, top_n_per_group

BROADCAST_CATEGORIES = 100_000


def count_categories(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the occurrences of each non-null value in each of ``features``."""
    feature_structs = [
        struct(lit(name).alias("feature"), col(name).cast("string").alias("category"))
        for name in features
    ]
    return (
        df.select("*", inline(array(*feature_structs)))
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg((F.sum(weight) if weight else count("*")).alias("occurrences"))
    )


def rank_categories(counts: DataFrame, keep: int | None = None) -> DataFrame:
    """Build a dictionary from category counts, optionally only the top ``keep`` per feature."""
    order = [desc("occurrences"), "category"]
    if keep is None:
        return with_row_index(counts, ["feature"], order, "category_index")
    top_categories = top_n_per_group(counts, ["feature"], order, keep, "category_index")
    return top_categories.withColumn(
        "category_index", col("category_index").cast("bigint") - 1
    )


def build_string_index(
    df: DataFrame,
    features: Sequence[str],
    weight: str | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Build the dictionary for the ``features`` columns, counting them in a single pass."""
    return rank_categories(count_categories(df, features, weight), keep)


def get_dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Return the cardinality of each feature that has at least one category."""
    return dict(dictionary.groupBy("feature").count().collect())


def apply_index(
    df: DataFrame,
    dictionary: DataFrame,
    output_columns: Mapping[str, str],
    other: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add an index column for each feature in ``output_columns``, under the name it maps to.

    Null and unseen values get the feature's fallback index from ``other``, or null if it has none.
    """
    for feature, output in output_columns.items():
        lookup_df = dictionary.filter(col("feature") == feature).select(
            col("category").alias("_category"), col("category_index").alias("_index")
        )
        index = coalesce("_index", lit((other or {}).get(feature)))
        df = df.join(
            lookup_df, col(feature).cast("string") == col("_category"), "left"
        ).select(*df.columns, index.alias(output))
    return df


def apply_large_index(
    df: DataFrame, entries: DataFrame, size: int, feature: str, output: str
) -> DataFrame:
    """Index one feature using its ``size`` dictionary entries; any other value gets ``size``.

    The ``BROADCAST_CATEGORIES`` most frequent categories use a broadcast join. Rows are shuffled
    only if there are more categories, and never by a frequent value, which avoids skew. The shuffle
    hash join holds only one partition of the entries per task and streams the rows without sorting.
    """
    category = col(feature).cast("string")
    index = col("category_index")

    def join_index(
        input_df: DataFrame, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        joined_df = input_df.join(lookup_df, join_key == col("category"), "left")
        return joined_df.select(*df.columns, coalesce(output, index).alias(output))

    frequent_entries = broadcast(entries.filter(index < BROADCAST_CATEGORIES))
    indexed_df = join_index(
        df.withColumn(output, lit(None)), category, frequent_entries
    )
    if size > BROADCAST_CATEGORIES:
        # Salt already indexed rows to spread them across partitions; accidental matches are ignored.
        salt = xxhash64(*df.columns).cast("string")
        join_key = when(isnull(output), category).otherwise(salt)
        indexed_df = join_index(indexed_df, join_key, entries.hint("shuffle_hash"))
    return indexed_df.withColumn(output, coalesce(output, lit(size)))


def index_to_string(
    df: DataFrame, dictionary: DataFrame, feature: str, index_column: str, output: str
) -> DataFrame:
    """Decode ``index_column`` back to the category of ``feature`` and add it as ``output``."""
    lookup_df = dictionary.filter(col("feature") == feature).select(
        col("category_index").alias("_index"), col("category").alias(output)
    )
    return df.join(lookup_df, col(index_column) == col("_index"), "left").drop("_index")
