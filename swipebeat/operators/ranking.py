"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from swipebeat.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark's window group limit keeps ``n`` rows per group in each task before the shuffle, but only
    for ``n`` below a configured threshold. Otherwise groups are salted and limited in an extra pass.
    """
    conf = df.sparkSession.conf

    def take_top_n(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_n(df, [*group_cols, pmod(xxhash64(*df.columns), num_salts)])
    return take_top_n(df, group_cols)


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    index_col: str,
) -> DataFrame:
    """Add a zero-based row index per group as ``index_col``. Intended for a few large groups.

    A window would process each group in a single task. Instead, the rows are globally sorted and
    materialized, and the running total is computed over the range partitions' row counts only.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("rows"), F.min("_serial").alias("first_serial"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("rows").over(cumulative_window)
                - col("rows")
                - col("first_serial")
            ).alias("_shift"),
        )
    )
    return sorted_df.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(index_col)
    )
