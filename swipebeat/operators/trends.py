"""Trend scores that measure how fast the plays of an item (a song or an artist) are rising.

These operators work on day-part buckets, so an item has at most four rows per day regardless of
its play count. The buckets are shuffled by item once, and all later steps reuse that partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from swipebeat.functions.trend import (
    DAY_UNITS,
    EXACT_INTEGER_TYPE,
    observation_weight,
    recency_factor,
    rounded_stddev,
    trend_score,
)


@dataclass(frozen=True)
class ChartSpec:
    """Configuration for chart generation and trend scoring.

    Attributes:
        first_date, last_date: Inclusive date range, with one chart generated per date.
        window_days: Length in days of the lookback window before each chart date.
        length: Number of positions in a chart.
        min_buckets: Minimum number of buckets in the window for an item to be scored.
        whole_days: Truncate bucket times to the start of the day.
        favour_recent: Give more weight to recent buckets.
        stop_at_gap: Exclude an item from all later charts once it falls below ``min_buckets``.
    """

    first_date: date
    last_date: date
    window_days: int = 1
    length: int = 100
    min_buckets: int = 3
    whole_days: bool = False
    favour_recent: bool = True
    stop_at_gap: bool = False

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError("the last chart date lies before the first")
        if self.window_days < (2 if self.whole_days else 1):
            raise ValueError("the window is too short to have a slope")

    @property
    def dates(self) -> list[date]:
        """The chart dates in ascending order."""
        num_days = (self.last_date - self.first_date).days + 1
        return [self.first_date + timedelta(days=offset) for offset in range(num_days)]


def filter_before_chart_end(df: DataFrame, spec: ChartSpec) -> DataFrame:
    """Drop plays or buckets on or after the last chart date, as they are outside every window."""
    return df.filter(col("play_date") < spec.last_date)


def compute_baselines(buckets: DataFrame, item_col: str = "songid") -> DataFrame:
    """Compute each item's mean and standard deviation of plays per bucket."""
    return buckets.groupBy(item_col).agg(
        *(column.alias(name) for name, column in _baseline_columns().items())
    )


def join_chart_window(buckets: DataFrame, spec: ChartSpec) -> DataFrame:
    """Explode each bucket to every ``chart_date`` whose window covers it, with time offset ``x``."""
    days_ahead = col("_days_ahead")
    day_start = (spec.window_days - days_ahead) * DAY_UNITS
    return (
        buckets.withColumn(
            "_days_ahead", explode(sequence(lit(1), lit(spec.window_days)))
        )
        .select(
            *buckets.columns,
            date_add("play_date", days_ahead).alias("chart_date"),
            (day_start if spec.whole_days else day_start + col("daypart")).alias("x"),
        )
        .filter(col("chart_date").between(spec.first_date, spec.last_date))
    )


def weighted_slope(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str, weight_col: str
) -> DataFrame:
    """Compute the weighted least-squares ``slope`` per key from integer-valued points.

    ``observations`` counts all rows and ``points`` counts those with a positive weight. The sums
    are exact. The slope is null unless the points have at least two distinct ``x_col`` values.
    """
    w = when(col(weight_col) > 0, col(weight_col).cast(EXACT_INTEGER_TYPE))
    wx, wy = w * col(x_col), w * col(y_col)
    numerator = F.sum(w) * F.sum(wx * col(y_col)) - F.sum(wx) * F.sum(wy)
    denominator = F.sum(w) * F.sum(wx * col(x_col)) - F.sum(wx) * F.sum(wx)
    return df.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.count(w).cast("int").alias("points"),
        try_divide(numerator.cast("double"), denominator.cast("double")).alias("slope"),
    )


def filter_min_support(
    fits: DataFrame, spec: ChartSpec, item_col: str = "songid"
) -> DataFrame:
    """Keep the (item, chart date) rows with at least ``spec.min_buckets`` observations."""
    supported = fits.filter(col("observations") >= spec.min_buckets)
    if not spec.stop_at_gap:
        return supported
    supported_days = row_number().over(
        Window.partitionBy(item_col).orderBy("chart_date")
    )
    elapsed_days = datediff("chart_date", lit(spec.first_date)) + 1
    flagged = supported.withColumn("_unbroken", supported_days == elapsed_days)
    return flagged.filter("_unbroken").drop("_unbroken")


def compute_trend_scores(
    buckets: DataFrame, spec: ChartSpec, item_col: str = "songid"
) -> DataFrame:
    """Compute ``points``, ``slope`` and ``trend`` for each item and chart date.

    An item's baseline covers all its buckets before the last chart date, so earlier charts in a
    range have look-ahead bias. Generate the charts one date at a time to avoid it.
    """
    plays = col("plays")
    mean = col("mean_plays")
    stddev = col("stdev")
    recency = lit(1)
    if spec.favour_recent:
        recency = recency_factor(col("x") / (DAY_UNITS * spec.window_days))
    with_baselines = filter_before_chart_end(buckets, spec).withColumns(
        _baseline_columns(Window.partitionBy(item_col))
    )
    points = join_chart_window(with_baselines, spec).withColumns(
        {
            "weight": observation_weight(plays, mean, stddev, recency),
            # Centring keeps the exact sums small without changing the slope.
            "excess": plays - floor(mean),
        }
    )
    trend = trend_score(col("slope"), stddev).alias("trend")
    fits = weighted_slope(
        points, [item_col, "chart_date", "stdev"], "x", "excess", "weight"
    )
    scored = filter_min_support(fits, spec, item_col).filter(col("slope").isNotNull())
    return scored.select("chart_date", item_col, "points", "slope", trend)


def _baseline_columns(window: WindowSpec | None = None) -> dict[str, Column]:
    plays = col("plays")
    count, total, sum_squares = (
        aggregate if window is None else aggregate.over(window)
        for aggregate in (
            F.count("*"),
            F.sum(plays),
            F.sum(plays.cast(EXACT_INTEGER_TYPE) * plays),
        )
    )
    return {
        "buckets": count,
        "total_plays": total,
        "mean_plays": total / count,
        "stdev": rounded_stddev(count, total, sum_squares),
    }
