"""Row key, salted join and prefix sum helpers that handle duplicate ids and skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)


def pack_rows(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    aliased = [column.alias(name) for name, column in extra_cols.items()]
    return documents.select(struct("*").alias("row"), *aliased)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row per key of a ``pack_rows`` result, breaking ties by content hash.

    Each task keeps one row per key before the shuffle, so a skewed group costs no more than a small
    one. The tiebreaker excludes ``text``, so rows with different texts must have different keys.
    """
    content_hash = xxhash64(col("row").dropFields("text").cast("string"))
    row_num = row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, content_hash)
    )
    return df.withColumn("place", row_num).filter("place = 1").drop("place")


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a null-aware hash of ``columns``."""
    parts = [part for name in columns for part in (col(name), isnull(name))]
    return struct(col("doc_id").alias("id"), xxhash64(*parts).alias("content"))


def fetch_rows(documents: DataFrame, key: Column, selected: DataFrame) -> DataFrame:
    """Join ``selected`` to one document per ``row_key``, matched on ``key`` and added as ``row``."""
    # Match the join key types exactly: even a nullability mismatch adds a cast and a second shuffle.
    keyed = pack_rows(documents, row_key=key.cast(selected.schema["row_key"].dataType))
    return first_row_per_key(keyed, ["row_key"]).join(selected, "row_key")


def salt_column(spark: SparkSession, source: Column) -> Column:
    """Return a salt column that spreads a skewed group across all shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pmod(F.hash(source), lit(num_partitions)).alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's distinct salts into the ``salts`` column that ``join_salted`` requires."""
    return collect_set("salt").alias("salts")


def join_salted(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to their groups on ``key`` and salt, replicating a group only for salts it uses."""
    return df.join(
        groups.withColumn("salt", explode("salts")).drop("salts"), [key, "salt"]
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows of the same non-null group.

    Rows are ordered by ``bucket`` and then by ``order_cols``. Each bucket is summed independently
    and only the bucket totals are combined, so no task has to process an entire group.
    """
    keys = [*group_cols, "stretch"]
    bucketed = df.withColumns({"stretch": bucket, "amount": value})
    running_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exclusive_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = running_frame.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum("amount").over(window) - col("amount")

    totals = bucketed.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        *keys, exclusive_sum(group_cols, ["stretch"]).alias("offset")
    )
    prefix_sum = col("offset") + exclusive_sum(keys, order_cols)
    return bucketed.join(offsets, keys).select(*df.columns, prefix_sum.alias("before"))
