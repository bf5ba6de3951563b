"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swipebeat.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.gettempdir()).resolve()
    context.setCheckpointDir(
        files.create_temporary_folder(spark, f"file:{temp_dir}", "swipebeat")
    )
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return files.create_temporary_folder(
        spark, _get_scratch_root(spark), f"swipebeat-{purpose}"
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics for later joins. The ``partition_by`` column comes last in the result,
    and filters on it benefit from partition pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    # Rebalance for well-sized files: small partitions are coalesced and large ones are split.
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
