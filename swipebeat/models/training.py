"""Spark ML training helpers."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from swipebeat.session import run_concurrently

# Partitioning of the training data affects the fitted model, so it must not depend on the hardware.
TRAINING_TASKS = 8
ROWS_PER_TASK = 250_000

_MIN_ROWS_PER_TASK = 500
_FEW_ROWS_PER_CORE = 500_000


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def as_nominal(name: str, num_categories: int) -> Column:
    """Return the index column ``name`` with metadata that marks it as nominal for Spark ML."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(num_categories, 2)}}
    return col(name).cast("double").alias(name, metadata=metadata)


def repartition_deterministically(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int = TRAINING_TASKS,
    rows_per_partition: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort materialized rows so their order depends only on their unique ``keys``.

    Estimators draw random numbers by row position, so a fixed order makes a seed give the same
    model on any cluster, and a recomputed partition identical to the lost one. ``num_partitions``
    is lowered for very small inputs and raised if partitions would exceed ``rows_per_partition``.
    """
    row_count = df.count()
    num_partitions = max(
        min(num_partitions, row_count // _MIN_ROWS_PER_TASK),
        row_count // rows_per_partition + 1,
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def run_fits(df: DataFrame, fits: Sequence[Callable[[], Any]]) -> list[Any]:
    """Run ``fits`` concurrently if the materialized ``df`` is small, otherwise sequentially.

    Each fit caches its own copy of the data, and on large inputs one fit saturates the cluster.
    """
    spark = df.sparkSession
    if (
        len(fits) > 1
        and df.count() <= _FEW_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return run_concurrently(spark, *fits)
    return [fit() for fit in fits]


def fit_trees(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a tree or a forest and return it without its training summary.

    A forest's summary references the session, which Spark cannot serialize for tasks once an
    ``Observation`` has been used in it. Copying the model drops the summary.
    """
    return estimator.fit(train_df).copy()
