"""Queries on listeners, listener cohorts and notification campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipebeat.jobs import campaigns as campaign_jobs
from swipebeat.models.cohorts import CohortModel, PlayIndexes, assign_listener_segments
from swipebeat.operators import clickthrough, listening, sketches
from swipebeat.operators.audiences import Targeting, rank_artists
from swipebeat.scratch import materialize, create_scratch_dir
from swipebeat.sources.raw import read_raw_stream, read_raw_table
from swipebeat.streaming.listening import CohortAssignment

COHORTS_FITTED_BEFORE = date(2023, 12, 25)
TASTES_LEARNED_BEFORE = date(2023, 12, 25)


class ListeningInputs:
    """Lazy views of the raw listening and notification tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def activity(self) -> DataFrame:
        """Read the unvalidated listening activity, one row per play."""
        return read_raw_table(self.spark, self.data_dir, "listen_activity")

    def song_artists(self) -> DataFrame:
        """Read the song-to-artist mapping."""
        return read_raw_table(self.spark, self.data_dir, "song_artists")

    def clicks(self) -> DataFrame:
        """Read the notification clicks, one row per click."""
        return read_raw_table(self.spark, self.data_dir, "notification_clicks")

    def promoted(self) -> DataFrame:
        """Read the artists promoted by each notification."""
        return read_raw_table(self.spark, self.data_dir, "notification_artists")

    def credited_plays(self) -> DataFrame:
        """Return one row per play and artist, with no shuffle if the songs can be broadcast."""
        return listening.join_song_artists(self.activity(), self.song_artists())

    def plays(self) -> DataFrame:
        """Count plays per user, artist and date."""
        return listening.artist_plays(self.activity(), self.song_artists())

    def user_plays(self) -> DataFrame:
        """Count plays per user and artist."""
        return listening.count_user_artist_plays(self.activity(), self.song_artists())

    def targeting(self) -> Targeting:
        """Group users into cohorts by play count and find each cohort's top artists."""
        return Targeting.by_activity(self.user_plays())


def listening_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist plays with user, artist and date encoded as frequency-ranked indexes."""
    plays = materialize(ListeningInputs(spark, data_dir).plays())
    return PlayIndexes.fit(plays).transform(plays).drop("features")


def listener_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist plays into eight cohorts with bisecting k-means."""
    plays = materialize(ListeningInputs(spark, data_dir).plays())
    _, assignments = CohortModel.fit_assign(plays)
    return assignments.drop("is_known")


def listener_segments_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener to exactly one of eight segments by standardised listening features."""
    return assign_listener_segments(
        listening.compute_listening_habits(ListeningInputs(spark, data_dir).plays())
    )


def stream_cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a cohort model on plays before the cutoff, then stream all plays through it."""
    inputs = ListeningInputs(spark, data_dir)
    root = create_scratch_dir(spark, "cohort-stream")
    training_plays = inputs.plays().filter(col("play_date") < COHORTS_FITTED_BEFORE)
    CohortModel.fit(materialize(training_plays)).save(f"{root}/model")
    job = CohortAssignment(f"{root}/model", inputs.song_artists(), root)
    job.run(read_raw_stream(spark, data_dir, "listen_activity"))
    return job.result()


def cohort_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played artists in each activity cohort."""
    return ListeningInputs(spark, data_dir).targeting().cohort_summary()


def cohort_artist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists in each activity cohort, sorted by cohort and then by plays descending."""
    return rank_artists(ListeningInputs(spark, data_dir).user_plays())


def artist_audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each top artist's audience to CSV with a cluster ID and read it back."""
    audiences = ListeningInputs(spark, data_dir).targeting().audiences()
    return campaign_jobs.export_artist_audiences(
        audiences, create_scratch_dir(spark, "audiences")
    )


def ctr_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per notification and artist as distinct clickers over distinct targeted users."""
    inputs = ListeningInputs(spark, data_dir)
    audiences = inputs.targeting().audiences()
    return clickthrough.ctr_by_audience(audiences, inputs.promoted(), inputs.clicks())


def ctr_by_matched_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR over plays joined to clicks. The resulting rate can only be 0 or 1."""
    inputs = ListeningInputs(spark, data_dir)
    return clickthrough.ctr_by_matched_click(
        inputs.targeting(), inputs.promoted(), inputs.clicks()
    )


def top_notification_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audiences of the top five notifications by CTR to CSV and read them back."""
    inputs = ListeningInputs(spark, data_dir)
    output_dir = create_scratch_dir(spark, "top-audiences")
    audiences = materialize(inputs.targeting().audiences())
    campaign_jobs.export_top_notifications(
        audiences, inputs.promoted(), inputs.clicks(), output_dir
    )
    return campaign_jobs.read_notification_audiences(spark, output_dir)


def notification_targeting_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each notification's click rate lift for targeted versus untargeted listeners."""
    inputs = ListeningInputs(spark, data_dir)
    return clickthrough.compute_targeting_lift(
        inputs.targeting(), inputs.promoted(), inputs.clicks()
    )


def click_to_listen_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each notification's clickers who played its artists shortly before and after clicking."""
    inputs = ListeningInputs(spark, data_dir)
    return clickthrough.compute_click_conversion(
        inputs.plays(), inputs.promoted(), inputs.clicks()
    )


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new artists per listener and flag those the listener later played."""
    plays = ListeningInputs(spark, data_dir).plays()
    output_dir = create_scratch_dir(spark, "picks")
    return campaign_jobs.publish_recommendations(
        materialize(plays), output_dir, TASTES_LEARNED_BEFORE
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners per day and over the trailing week."""
    return sketches.estimate_artist_reach(
        ListeningInputs(spark, data_dir).credited_plays()
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between promoted artists' listeners for each pair of notifications."""
    inputs = ListeningInputs(spark, data_dir)
    return sketches.estimate_audience_overlap(
        inputs.credited_plays(), inputs.promoted()
    )
