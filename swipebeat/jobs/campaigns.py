"""Notification campaigns: load listening data, build cohorts, compute CTR and export results."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from swipebeat.functions.dates import date_to_epoch_seconds
from swipebeat.models.cohorts import (
    DEFAULT_NUM_COHORTS,
    PLAY_FEATURES,
    SEED,
    SWEEP_K_VALUES,
    CohortModel,
    kmeans_sweep,
)
from swipebeat.operators.audiences import Targeting, assign_audience_ids
from swipebeat.operators.clickthrough import (
    ctr_by_audience,
    notification_audiences,
    top_notifications,
)
from swipebeat.operators.listening import (
    ARTIST_PLAY_KEY,
    artist_plays,
    validate_activity,
)
from swipebeat.operators.recommendations import (
    USER_ARTIST_KEY,
    RecommendationPolicy,
    recommend_artists,
)
from swipebeat.operators.spreading import repartition_by_row_count
from swipebeat.operators.validation import filter_rejected
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources import exports, raw
from swipebeat.sources.delimited import scan_csv_positional
from swipebeat.sources.tables import SnapshotTable

TOP_NOTIFICATIONS = 5


@dataclass(frozen=True)
class ListeningFiles:
    """Paths to the headerless CSV inputs; each is a file or a directory.

    Set ``escaped`` if the files were written by ``write_delimited``.
    """

    activity: str
    song_artists: str
    escaped: bool = field(default=False, kw_only=True)

    def scan(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the listening activity and song metadata with all columns as strings."""
        return (
            self._scan(spark, self.activity, raw.ACTIVITY_FIELDS),
            self._scan(spark, self.song_artists, raw.SONG_ARTIST_FIELDS),
        )

    def _scan(self, spark: SparkSession, path: str, fields: str) -> DataFrame:
        return scan_csv_positional(spark.read, path, fields, escaped=self.escaped)


@dataclass(frozen=True)
class CampaignFiles(ListeningFiles):
    """Paths to the listening inputs plus the click and notification artist inputs."""

    clicks: str
    notification_artists: str

    def scan_notifications(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the clicks and promoted artists with all columns as strings."""
        return (
            self._scan(spark, self.clicks, raw.CLICK_FIELDS),
            self._scan(
                spark, self.notification_artists, raw.NOTIFICATION_ARTIST_FIELDS
            ),
        )


def load_artist_plays(
    spark: SparkSession, inputs: ListeningFiles, output_dir: str
) -> DataFrame:
    """Overwrite and return the ``artist_plays`` table; write invalid activity to ``quarantine``."""
    activity_df, song_artists_df = inputs.scan(spark)
    validated_df = materialize(validate_activity(activity_df))
    date_epoch = (
        date_to_epoch_seconds(col("play_date")).cast("string").alias("date_epoch")
    )
    plays_df = artist_plays(validated_df, song_artists_df).select(
        *ARTIST_PLAY_KEY, date_epoch, "plays"
    )
    rejected_df = filter_rejected(validated_df).drop("play_date")
    table = SnapshotTable(spark, f"{output_dir}/artist_plays")
    run_concurrently(
        spark,
        lambda: table.replace(plays_df),
        lambda: SnapshotTable(spark, f"{output_dir}/quarantine").replace(rejected_df),
    )
    return table.read()


def sweep_cohort_counts(
    spark: SparkSession,
    inputs: ListeningFiles,
    output_dir: str,
    k_values: tuple[int, ...] = SWEEP_K_VALUES,
    seed: int = SEED,
    features: Sequence[str] = PLAY_FEATURES,
) -> DataFrame:
    """Run k-means on the plays for each k, then overwrite and return the ``sweep`` table."""
    plays_df = load_artist_plays(spark, inputs, output_dir)
    table = SnapshotTable(spark, f"{output_dir}/sweep")
    return table.read(table.replace(kmeans_sweep(plays_df, k_values, seed, features)))


def run_campaign(
    spark: SparkSession,
    inputs: CampaignFiles,
    output_dir: str,
    k: int = DEFAULT_NUM_COHORTS,
    seed: int = SEED,
    features: Sequence[str] = PLAY_FEATURES,
) -> DataFrame:
    """Build ``k`` cohorts, target each with its top artist, and return the top notifications.

    Cohort assignments are written to the ``assignment`` table first. All downstream results are
    derived from that table, so the report and the exports are always consistent.
    """
    plays_df = load_artist_plays(spark, inputs, output_dir)
    clicks_df, promoted_artists_df = inputs.scan_notifications(spark)
    assignment_table = SnapshotTable(spark, f"{output_dir}/assignment")
    _, assignments_df = CohortModel.fit_assign(
        plays_df.drop("date_epoch"), k, seed, features
    )
    assignment_table.replace(assignments_df.drop("is_known"))
    audiences_df = materialize(
        Targeting.by_assignment(assignment_table.read()).audiences()
    )
    top_df, _ = run_concurrently(
        spark,
        lambda: export_top_notifications(
            audiences_df, promoted_artists_df, clicks_df, output_dir
        ),
        lambda: export_artist_audiences(audiences_df, output_dir),
    )
    return top_df


def publish_recommendations(
    plays_df: DataFrame,
    output_dir: str,
    cutoff_date: date,
    policy: RecommendationPolicy = RecommendationPolicy(),
) -> DataFrame:
    """Overwrite and return the ``recommendations`` table using stored plays before ``cutoff_date``.

    The remaining plays are held out and used only to set each recommendation's ``played_later``.
    """
    is_before_cutoff = col("play_date") < cutoff_date
    train_df = plays_df.filter(is_before_cutoff)
    partitioned_df = repartition_by_row_count(train_df, ["userid"], train_df.count())
    play_counts_df = partitioned_df.groupBy(USER_ARTIST_KEY).agg(
        F.sum("plays").alias("plays")
    )
    holdout_df = plays_df.filter(~is_before_cutoff).select(
        *USER_ARTIST_KEY, lit(True).alias("played_later")
    )
    recommendations_df = recommend_artists(play_counts_df, policy).join(
        holdout_df.distinct(), USER_ARTIST_KEY, "left"
    )
    table = SnapshotTable(plays_df.sparkSession, f"{output_dir}/recommendations")
    return table.read(table.replace(recommendations_df.fillna({"played_later": False})))


def export_top_notifications(
    audiences_df: DataFrame,
    promoted_artists_df: DataFrame,
    clicks_df: DataFrame,
    output_dir: str,
    n: int = TOP_NOTIFICATIONS,
) -> DataFrame:
    """Export and return the top ``n`` notifications by click-through rate.

    Writes the ``top_notifications`` report and one ``notification_audiences`` subdirectory per
    notification.
    """
    top_df = materialize(
        top_notifications(
            ctr_by_audience(audiences_df, promoted_artists_df, clicks_df), n
        )
    )
    targeted_users_df = notification_audiences(
        top_df, audiences_df, promoted_artists_df
    )
    report_path = f"{output_dir}/top_notifications"
    audiences_path = f"{output_dir}/notification_audiences"
    run_concurrently(
        top_df.sparkSession,
        lambda: exports.write_csv_single(
            top_df, report_path, "place", ["notificationid", "ctr"]
        ),
        lambda: exports.write_csv_per_key(
            targeted_users_df, "notificationid", audiences_path
        ),
    )
    return top_df


def read_notification_audiences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-notification audiences written by ``export_top_notifications``."""
    schema = "notificationid string, userid string, artistid string"
    return exports.read_csv_export(
        spark, f"{output_dir}/notification_audiences", schema
    )


def export_artist_audiences(
    audiences_df: DataFrame, output_dir: str, num_files: int | None = None
) -> DataFrame:
    """Assign audience ids, export to ``artist_audiences`` and return the re-read export."""
    with_ids_df = assign_audience_ids(audiences_df)
    path = f"{output_dir}/artist_audiences"
    exports.write_csv(with_ids_df, path, num_files)
    return exports.read_csv_export(audiences_df.sparkSession, path, with_ids_df.schema)
