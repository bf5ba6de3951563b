"""Daily charts and chart reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from swipebeat.operators.columns import create_literal_df
from swipebeat.operators.plays import BUCKET_KEY
from swipebeat.operators.ranking import top_n_per_group
from swipebeat.operators.trends import ChartSpec, compute_trend_scores

# Trend scores are rounded to this many decimals for ranking; ties are broken by id.
TREND_DECIMALS = 9


def build_trend_chart(
    buckets: DataFrame, spec: ChartSpec, item: str = "songid"
) -> DataFrame:
    """Return the top items by trend score for each chart date, including declining ones."""
    order = [F.round("trend", TREND_DECIMALS).desc(), item]
    scores = compute_trend_scores(buckets, spec, item)
    chart = top_n_per_group(
        scores, ["chart_date"], order, spec.length, "chart_position"
    )
    return chart.select("chart_date", "chart_position", item, "trend")


def top_songs_per_daypart(buckets: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most played songs in each daypart."""
    top_songs = top_n_per_group(
        buckets, BUCKET_KEY, [desc("plays"), "songid"], n, "place"
    )
    return top_songs.select(*BUCKET_KEY, "place", "songid", "plays")


def compute_chart_movements(chart: DataFrame, spec: ChartSpec) -> DataFrame:
    """Compute the day-over-day movement of each song on a date's chart or the previous day's."""
    position = col("chart_position")
    prev_position = col("prev_position")
    days_later = col("days_later")
    cumulative_window = Window.partitionBy("songid").orderBy("chart_date")
    days_charted = count(position).over(cumulative_window).cast("int")
    movement = (
        when(position.isNull(), "out")
        .when(prev_position.isNull(), when(days_charted > 1, "back").otherwise("new"))
        .when(position < prev_position, "up")
        .when(position > prev_position, "down")
        .otherwise("same")
    )
    return (
        chart.withColumn("days_later", explode(lit([0, 1])))
        .withColumn("chart_date", date_add("chart_date", days_later))
        .filter(col("chart_date") <= spec.last_date)
        .groupBy("chart_date", "songid")
        .agg(
            F.min(when(days_later == 0, position)).alias("chart_position"),
            F.min(when(days_later == 1, position)).alias("prev_position"),
        )
        .withColumns(
            {
                "movement": movement,
                "days_charted": days_charted,
                "best_position": F.min(position).over(cumulative_window),
            }
        )
    )


def compare_with_most_played(
    chart: DataFrame, buckets: DataFrame, spec: ChartSpec
) -> DataFrame:
    """For each chart date, count the charted songs that were among that day's most played."""
    daily_plays = (
        buckets.filter(col("play_date").between(spec.first_date, spec.last_date))
        .groupBy(col("play_date").alias("chart_date"), "songid")
        .agg(F.sum("plays").alias("plays"))
    )
    most_played = top_n_per_group(
        daily_plays, ["chart_date"], [desc("plays"), "songid"], spec.length, "place"
    )
    chart_stats = (
        chart.join(daily_plays, ["chart_date", "songid"], "left")
        .join(most_played.drop("plays"), ["chart_date", "songid"], "left")
        .groupBy("chart_date")
        .agg(
            count("*").cast("int").alias("charted"),
            count("place").cast("int").alias("hits"),
            F.sum("plays").alias("charted_plays"),
        )
    )
    daily_totals = daily_plays.groupBy("chart_date").agg(
        F.sum("plays").alias("day_plays")
    )
    date_spine = create_literal_df(
        chart.sparkSession, ["chart_date"], [(day,) for day in spec.dates]
    )
    return (
        date_spine.join(chart_stats, "chart_date", "left")
        .join(daily_totals, "chart_date", "left")
        .fillna(0)
        .select("chart_date", "charted", "hits", "day_plays", "charted_plays")
        .withColumn("play_share", try_divide("charted_plays", "day_plays"))
    )
