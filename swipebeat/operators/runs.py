"""Group events into runs separated by inactivity gaps (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_run_start(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``run_start`` to time intervals; a gap of ``gap_seconds`` or more starts a new run.

    Each interval, from ``first_dt`` to ``last_dt``, must cover events with no such gap between them.
    """
    window = Window.partitionBy(*keys).orderBy("first_dt")
    prev_max_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(col("first_dt") - prev_max_end < gap_seconds, None).otherwise(
        col("first_dt")
    )
    with_starts = intervals.withColumn("run_start", new_run_start)
    return with_starts.withColumn("run_start", F.max("run_start").over(window))
