"""Filters that split validated records on ``reject_reason``, which is null for valid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records without the ``reject_reason`` column."""
    return validated.filter(col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their ``reject_reason``."""
    return validated.filter(col("reject_reason").isNotNull())
