"""Commands for trending charts, listener cohorts and notification campaigns."""

from datetime import date

from pyspark.sql import SparkSession

from swipebeat.jobs import campaigns, charts
from swipebeat.jobs.campaigns import CampaignFiles, ListeningFiles
from swipebeat.models.cohorts import DEFAULT_NUM_COHORTS, PLAY_FEATURES, CohortModel
from swipebeat.operators.audiences import Targeting
from swipebeat.operators.listening import artist_plays, count_user_artist_plays
from swipebeat.operators.recommendations import RecommendationPolicy
from swipebeat.operators.sessions import SESSION_GAP_SECONDS
from swipebeat.operators.trends import ChartSpec
from swipebeat.scratch import materialize
from swipebeat.sources import raw
from swipebeat.sources.delimited import scan_csv_positional, scan_lines
from swipebeat.streaming.listening import (
    CohortAssignment,
    DaypartLeaders,
    NotificationCtr,
)

_ALL_FEATURES = ",".join(PLAY_FEATURES)


def ingest_plays(spark: SparkSession, source: str, store: str) -> None:
    """Parse the play log into a date-partitioned table and quarantine invalid records."""
    charts.ingest_play_log(charts.PlayStore(spark, store), source)


def chart(
    spark: SparkSession,
    source: str,
    output: str,
    first_date: date,
    last_date: date,
    window_days: int = ChartSpec.window_days,
    length: int = ChartSpec.length,
    whole_days: bool = False,
    flat: bool = False,
    stop_at_gap: bool = False,
) -> None:
    """Build daily charts of the top trending songs from the play log."""
    spec = ChartSpec(
        first_date,
        last_date,
        window_days,
        length,
        whole_days=whole_days,
        favour_recent=not flat,
        stop_at_gap=stop_at_gap,
    )
    charts.publish_trending_chart(spark, source, output, spec)


def daily_chart(
    spark: SparkSession,
    store: str,
    chart_date: date,
    window_days: int = ChartSpec.window_days,
    length: int = ChartSpec.length,
) -> None:
    """Publish the chart for a single date to a store of ingested plays."""
    spec = ChartSpec(chart_date, chart_date, window_days, length)
    charts.DailyCharts(spark, store).publish(charts.PlayStore(spark, store), spec)


def find_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Sessionize the play log into a table of sessions per listener."""
    charts.publish_sessions(spark, source, output, gap_seconds)


def watch_leaders(
    spark: SparkSession, source: str, output: str, every: float | None = None
) -> None:
    """Stream: maintain the ten most played songs per daypart as log files arrive."""
    DaypartLeaders(spark, output).run(scan_lines(spark.readStream, source), every)


def load_artist_plays(
    spark: SparkSession, activity: str, song_artists: str, output: str
) -> None:
    """Join listening activity to artists and store play counts per user, artist and date."""
    campaigns.load_artist_plays(spark, ListeningFiles(activity, song_artists), output)


def sweep_cohorts(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    output: str,
    cluster_by: str = _ALL_FEATURES,
) -> None:
    """Run k-means on the plays for k from 2 to 16 and print each WSSSE to help choose k."""
    inputs = ListeningFiles(activity, song_artists)
    sweep_df = campaigns.sweep_cohort_counts(
        spark, inputs, output, features=cluster_by.split(",")
    )
    sweep_df.select("k", "wssse").distinct().orderBy("k").show()


def campaign(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    clicks: str,
    notification_artists: str,
    output: str,
    k: int = DEFAULT_NUM_COHORTS,
    cluster_by: str = _ALL_FEATURES,
) -> None:
    """Target k cohorts with their top artists, and export the top notifications and audiences."""
    inputs = CampaignFiles(activity, song_artists, clicks, notification_artists)
    top_df = campaigns.run_campaign(
        spark, inputs, output, k, features=cluster_by.split(",")
    )
    top_df.orderBy("place").show()


def recommend(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    output: str,
    cut_off: date,
    length: int = RecommendationPolicy.length,
) -> None:
    """Recommend artists that each listener has not played yet."""
    plays_df = campaigns.load_artist_plays(
        spark, ListeningFiles(activity, song_artists), output
    )
    campaigns.publish_recommendations(
        plays_df, output, cut_off, RecommendationPolicy(length)
    )


def fit_cohorts(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    model: str,
    k: int = DEFAULT_NUM_COHORTS,
    cluster_by: str = _ALL_FEATURES,
) -> None:
    """Fit a cohort model to listening activity and save it."""
    plays_df = artist_plays(*ListeningFiles(activity, song_artists).scan(spark))
    CohortModel.fit(materialize(plays_df), k=k, features=cluster_by.split(",")).save(
        model
    )


def assign_cohorts(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    model: str,
    output: str,
    every: float | None = None,
) -> None:
    """Stream: assign incoming activity to cohorts using a saved model."""
    song_artists_df = scan_csv_positional(
        spark.read, song_artists, raw.SONG_ARTIST_FIELDS
    )
    activity_stream = scan_csv_positional(
        spark.readStream, activity, raw.ACTIVITY_FIELDS
    )
    CohortAssignment(model, song_artists_df, output).run(activity_stream, every)


def watch_clicks(
    spark: SparkSession,
    activity: str,
    song_artists: str,
    clicks: str,
    notification_artists: str,
    output: str,
    every: float | None = None,
) -> None:
    """Stream: track each notification's click-through rate as click files arrive."""
    plays_df = count_user_artist_plays(
        *ListeningFiles(activity, song_artists).scan(spark)
    )
    promoted_artists_df = scan_csv_positional(
        spark.read, notification_artists, raw.NOTIFICATION_ARTIST_FIELDS
    )
    click_stream = scan_csv_positional(spark.readStream, clicks, raw.CLICK_FIELDS)
    NotificationCtr(Targeting.by_activity(plays_df), promoted_artists_df, output).run(
        click_stream, every
    )


COMMANDS = [
    ingest_plays,
    chart,
    daily_chart,
    find_sessions,
    watch_leaders,
    load_artist_plays,
    sweep_cohorts,
    campaign,
    recommend,
    fit_cohorts,
    assign_cohorts,
    watch_clicks,
]
