"""Jobs that ingest the play log and publish trending charts and listening sessions."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from swipebeat.operators.charts import build_trend_chart
from swipebeat.operators.plays import (
    BUCKET_KEY,
    PLAY_COLUMNS,
    count_plays_by_daypart,
    parse_play_lines,
    parse_valid_plays,
)
from swipebeat.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessions,
    parse_timestamped_plays,
)
from swipebeat.operators.trends import ChartSpec
from swipebeat.operators.validation import filter_accepted, filter_rejected
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources import files
from swipebeat.sources.delimited import scan_lines
from swipebeat.sources.exports import write_chart
from swipebeat.sources.tables import BatchPartitionedTable, SnapshotTable


class PlayStore:
    """The parsed play log under one root directory, partitioned by ``delivery`` (input batch).

    Attributes:
        plays: Valid plays, further partitioned by date.
        quarantine: Malformed lines, with their raw text and reject reason.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.plays = BatchPartitionedTable(
            spark, f"{root}/plays", "delivery", partition_by=("play_date",)
        )
        self.quarantine = BatchPartitionedTable(spark, f"{root}/quarantine", "delivery")

    def ingest(self, lines: DataFrame, delivery: str) -> None:
        """Parse and store raw ``lines``, overwriting any existing data for this ``delivery``."""
        raw_line_if_rejected = when(col("reject_reason").isNotNull(), col("raw_line"))
        parsed = materialize(
            parse_play_lines(lines).withColumn("raw_line", raw_line_if_rejected)
        )
        rejected = filter_rejected(parsed).select("raw_line", "reject_reason")
        run_concurrently(
            self.spark,
            lambda: self.plays.write(
                filter_accepted(parsed).select(PLAY_COLUMNS), delivery
            ),
            lambda: self.quarantine.write(rejected, delivery),
        )

    def line_counts(self) -> DataFrame:
        """Count valid lines by song, date and hour, and rejected lines by reject reason."""
        lines = self.plays.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy(*PLAY_COLUMNS, "reject_reason").agg(
            count("*").alias("line_count")
        )


def ingest_play_log(store: PlayStore, path: str) -> None:
    """Ingest the text files at ``path``. Re-ingesting the same path is idempotent."""
    digest = hashlib.sha256(files.qualify_path(store.spark, path).encode()).hexdigest()
    store.ingest(scan_lines(store.spark.read, path), delivery=f"path-{digest[:16]}")


def publish_trending_chart(
    spark: SparkSession, path: str, output: str, spec: ChartSpec
) -> DataFrame:
    """Build a chart from the play log at ``path``, write it to ``output`` as text and return it."""
    plays = parse_valid_plays(scan_lines(spark.read, path))
    chart = materialize(build_trend_chart(count_plays_by_daypart(plays), spec))
    write_chart(chart, output)
    return chart


def publish_sessions(
    spark: SparkSession, path: str, output: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize the play log at ``path``, then overwrite and return the ``sessions`` table."""
    plays = parse_timestamped_plays(scan_lines(spark.read, path))
    table = SnapshotTable(spark, f"{output}/sessions")
    return table.read(table.replace(sessions(plays, gap_seconds)))


class DailyCharts:
    """Daily charts, published incrementally from play counts persisted between runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.counts = BatchPartitionedTable(spark, f"{root}/counts", "stamp")
        self.charts = BatchPartitionedTable(spark, f"{root}/charts", "chart_date")

    def publish(self, store: PlayStore, spec: ChartSpec) -> None:
        """Publish a chart for each date in ``spec``, using all ingested plays before that date.

        Each delivery is aggregated once, by the first run that finds it, so late-arriving plays are
        included in every later chart. A run overwrites only its own chart dates and is idempotent.
        """
        deliveries_by_stamp = {
            store.plays.stamp(delivery): delivery for delivery in store.plays.batches()
        }
        for stamp, delivery in deliveries_by_stamp.items():
            if not self.counts.has(stamp):
                self.counts.write(
                    count_plays_by_daypart(store.plays.read(delivery)), stamp
                )
        counts = self.counts.read(*deliveries_by_stamp)
        bucket_counts = counts.groupBy("songid", *BUCKET_KEY).agg(
            F.sum("plays").alias("plays")
        )
        for chart_date in spec.dates:
            chart = build_trend_chart(
                bucket_counts,
                replace(spec, first_date=chart_date, last_date=chart_date),
            )
            self.charts.write(chart.drop("chart_date"), chart_date)
