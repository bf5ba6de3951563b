"""Streaming jobs over play log and notification click files. Late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from swipebeat.models.cohorts import CohortModel
from swipebeat.operators.audiences import Targeting
from swipebeat.operators.charts import top_songs_per_daypart
from swipebeat.operators.clickthrough import (
    ctr_by_day,
    get_first_clicks,
    count_targeted_clickers,
    targeted_cohorts,
)
from swipebeat.operators.keyed import make_key_filter, upsert_rows
from swipebeat.operators.listening import ARTIST_PLAY_KEY, artist_plays
from swipebeat.operators.plays import (
    BUCKET_KEY,
    count_plays_by_daypart,
    parse_valid_plays,
)
from swipebeat.operators.spreading import repartition_by_row_count
from swipebeat.scratch import cached, materialize
from swipebeat.sources.tables import BatchPartitionedTable, SnapshotTable
from swipebeat.streaming.base import AggregatingJob, StreamJob


class DaypartLeaders(AggregatingJob):
    """Counts plays per song and daypart, and maintains the top songs for each daypart."""

    keys = ["songid", *BUCKET_KEY]

    def __init__(self, spark: SparkSession, output: str, places: int = 10):
        super().__init__(spark, output)
        self.places = places
        self.leaders = SnapshotTable(spark, f"{output}/leaders")

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _aggregate(self, source: DataFrame) -> DataFrame:
        return count_plays_by_daypart(parse_valid_plays(source))

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so only the current top songs and updated songs need re-ranking.
        candidates = updates = self.totals.upsert(updates)
        if self.leaders.current():
            candidates = upsert_rows(
                self.leaders.read().drop("place"), updates, self.keys
            )
        self.leaders.replace(top_songs_per_daypart(candidates, self.places))


class NotificationCtr(AggregatingJob):
    """Maintains each notification's click-through rate by day over its target activity cohorts."""

    keys = ["userid", "notificationid"]

    def __init__(self, targeting: Targeting, promotions: DataFrame, output: str):
        super().__init__(promotions.sparkSession, output)
        self.members = targeting.members
        self.reached = materialize(targeted_cohorts(targeting, promotions))
        self.report = SnapshotTable(self.spark, f"{output}/report")

    def result(self) -> DataFrame:
        return self.report.read()

    def _aggregate(self, source: DataFrame) -> DataFrame:
        return get_first_clicks(source)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            # Update the report first, while ``totals`` still holds the previous click dates.
            # The batch ID check keeps this idempotent on replay.
            report_version = self.report.current()
            if report_version is None or report_version.notes["batch_id"] < batch_id:
                self.report.replace(self._updated_report(updates), batch_id=batch_id)
            self.totals.upsert(updates)

    def _updated_report(self, updates: DataFrame) -> DataFrame:
        """Return the report with each updated first click moved from its old date to its new one."""
        filter_by_user = make_key_filter(updates, "userid")
        deltas = updates.withColumn("change", lit(1))
        if self.totals.exists():
            previous = filter_by_user(self.totals.read()).join(
                updates, self.keys, "left_semi"
            )
            deltas = deltas.unionByName(previous.withColumn("change", lit(-1)))
        counts = count_targeted_clickers(
            deltas, filter_by_user(self.members), self.reached
        )
        if self.report.current():
            counts = counts.unionByName(self.report.read().select(counts.columns))
        return ctr_by_day(counts, self.reached)


class CohortAssignment(StreamJob):
    """Assigns incoming listening activity to cohorts using the model saved at ``model_path``.

    Play counts are stored per batch, and ``result`` sums them across batches.
    """

    def __init__(self, model_path: str, song_artists: DataFrame, output: str):
        super().__init__(song_artists.sparkSession, output)
        self.model = CohortModel.load(self.spark, model_path)
        self.song_artists = song_artists
        self.assignments = BatchPartitionedTable(self.spark, f"{output}/assignments")

    def result(self) -> DataFrame:
        df = self.assignments.read()
        if len(self.assignments.batches()) > 1:
            df = repartition_by_row_count(df, ARTIST_PLAY_KEY, df.count())
            grouped = df.groupBy(*ARTIST_PLAY_KEY, "is_known", "cohort")
            df = grouped.agg(F.sum("plays").alias("plays"))
        return df.select(*ARTIST_PLAY_KEY, "plays", "is_known", "cohort")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        def assign_cohorts(activity: DataFrame, batch_id: int) -> None:
            plays = artist_plays(activity, self.song_artists)
            self.assignments.write(self.model.assign(plays), batch_id)

        return source.writeStream.foreachBatch(assign_cohorts)
