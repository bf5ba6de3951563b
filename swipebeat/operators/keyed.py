"""Deduplication, upserts and lookups for tables with one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from swipebeat.operators.columns import isin_large

MAX_PUSHED_KEYS = 2000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``order``.

    ``order`` must be non-null and unique within a key. Rows are reduced map-side before the
    shuffle, so a hot key costs only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(order)))
    return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with a matching key.

    Keys must be unique on both sides. As long as the updated keys are small enough to broadcast,
    the target is only scanned and never shuffled.
    """
    join_condition = [
        col(f"kept.{key}").eqNullSafe(col(f"updated.{key}")) for key in keys
    ]
    unchanged_df = target.alias("kept").join(
        updates.select(*keys).alias("updated"), join_condition, "left_anti"
    )
    return unchanged_df.unionByName(updates)


def upsert_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert only the columns present in ``updates``; new keys get nulls in the other columns."""
    update_columns = [name for name in updates.columns if name not in keys]
    source_df = updates.select(*keys, struct(*update_columns).alias("_update"))
    update = col("_update")
    merged_columns = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in update_columns
    }
    return (
        target.join(source_df, list(keys), "full")
        .withColumns(merged_columns)
        .select(target.columns)
    )


def make_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the rows whose ``key`` occurs in ``keys_df``.

    Up to ``MAX_PUSHED_KEYS`` values are pushed down as a scan predicate, which skips nearly all of
    a table that is sorted by the key. Larger key sets use a semi join.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    values = [
        value
        for (value,) in distinct_keys.orderBy(key).limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    if len(values) > MAX_PUSHED_KEYS:
        return lambda df: df.join(distinct_keys, key, "left_semi")
    condition = isin_large(key, values)
    return lambda df: df.filter(condition)


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Rebalance a just-aggregated or just-joined lookup table, one row per key, for a skewed join.

    Spark splits a skewed partition only if it shuffles both sides for that join, and it would skip
    the shuffle for a side that is already partitioned by the join key.
    """
    return df.hint("rebalance")
