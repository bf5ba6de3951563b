"""Repartitioning by row count to keep per-task memory bounded during aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, sizing the partitions from the estimated count ``rows``.

    Use this before high-cardinality aggregations. Otherwise Spark runs the partial aggregation in
    the upstream scan or join tasks, however large those are. Small inputs are returned unchanged.
    """
    if rows <= ROWS_PER_TASK:
        return df
    num_partitions = max(
        rows // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)
