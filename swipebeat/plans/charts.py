"""Queries on the play log: counts, trends and charts for the last week of December 2023."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, greatest, lit

from swipebeat.functions.trend import daypart_bucket
from swipebeat.jobs.charts import DailyCharts, PlayStore
from swipebeat.operators import charts, trends
from swipebeat.operators.plays import (
    BUCKET_KEY,
    aggregate_artist_buckets,
    count_plays_by_daypart,
    parse_valid_plays,
)
from swipebeat.operators.sketches import find_heavy_hitter_songs
from swipebeat.scratch import materialize, create_scratch_dir
from swipebeat.sources.raw import read_raw_table

CHART_WEEK = trends.ChartSpec(
    first_date=date(2023, 12, 25), last_date=date(2023, 12, 31)
)


def daypart_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per song in the four dayparts of each day before the last chart date."""
    daytime = daypart_bucket(col("play_date"), col("daypart")).alias("daytime")
    buckets = trends.filter_before_chart_end(_load_buckets(spark, data_dir), CHART_WEEK)
    return buckets.select("songid", *BUCKET_KEY, daytime, "plays")


def song_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's trend baseline: the mean and standard deviation of plays per daypart."""
    return trends.compute_baselines(
        trends.filter_before_chart_end(_load_buckets(spark, data_dir), CHART_WEEK)
    )


def song_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend scores per song and chart date from the previous day's play counts."""
    return trends.compute_trend_scores(_load_buckets(spark, data_dir), CHART_WEEK)


def trending_chart_week_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 songs by recency-weighted trend over the previous seven days."""
    return charts.build_trend_chart(
        _load_buckets(spark, data_dir), replace(CHART_WEEK, window_days=7)
    )


def trending_chart_day_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 over three equally weighted whole days, excluding a song after any gap."""
    spec = replace(
        CHART_WEEK,
        window_days=3,
        whole_days=True,
        favour_recent=False,
        stop_at_gap=True,
    )
    return charts.build_trend_chart(_load_buckets(spark, data_dir), spec)


def trending_chart_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the charts in seven incremental daily runs, each using only plays before its date."""
    root = create_scratch_dir(spark, "daily-charts")
    store = PlayStore(spark, root)
    daily_charts = DailyCharts(spark, root)
    plays = materialize(_load_plays(spark, data_dir))
    ingest_date = greatest(date_add("play_date", 1), lit(CHART_WEEK.first_date))
    for day in CHART_WEEK.dates:
        store.plays.write(plays.filter(ingest_date == day), f"morning-{day}")
        daily_charts.publish(store, replace(CHART_WEEK, first_date=day, last_date=day))
    return daily_charts.charts.read().select(
        "chart_date", "chart_position", "songid", "trend"
    )


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's day-over-day movement in the trending chart."""
    return charts.compute_chart_movements(
        charts.build_trend_chart(_load_buckets(spark, data_dir), CHART_WEEK), CHART_WEEK
    )


def trending_versus_most_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trending chart with the actual most-played songs on its date."""
    buckets = materialize(_load_buckets(spark, data_dir))
    return charts.compare_with_most_played(
        charts.build_trend_chart(buckets, CHART_WEEK), buckets, CHART_WEEK
    )


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 artists per day by the trend in plays across all their songs."""
    buckets = aggregate_artist_buckets(
        _load_buckets(spark, data_dir), read_raw_table(spark, data_dir, "song_artists")
    )
    return charts.build_trend_chart(buckets, CHART_WEEK, item="artistid")


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs (at least 0.5% of a day's plays), with approximate counts."""
    return find_heavy_hitter_songs(_load_plays(spark, data_dir))


def _load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_plays(read_raw_table(spark, data_dir, "play_log"))


def _load_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_plays_by_daypart(_load_plays(spark, data_dir))
