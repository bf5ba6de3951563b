"""Daypart bucketing and play count weighting for trend scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

# A day spans 100 units on the trend time axis; each daypart is identified by its start offset.
DAY_UNITS = 100
# (first hour, last hour, start offset) for each daypart; all other hours map to the evening.
DAYPARTS = ((0, 6, 0), (7, 12, 25), (13, 18, 50))
EVENING_OFFSET = 75

# (upper bound as a fraction of the window, recency weight); later counts get the maximum weight.
RECENCY_STEPS = ((0.4, 1), (0.6, 4), (0.8, 8))
MAX_RECENCY_WEIGHT = 16

EXACT_INTEGER_TYPE = "decimal(38,0)"


def daypart(hour: Column) -> Column:
    """Map an hour to the start offset of its daypart. The four dayparts differ in length."""
    cases = [
        when(hour.between(first_hour, last_hour), offset)
        for first_hour, last_hour, offset in DAYPARTS
    ]
    return coalesce(*cases, lit(EVENING_OFFSET))


def daypart_bucket(date: Column, daypart_offset: Column) -> Column:
    """Return the daypart's bucket within its month, e.g. 2450 for the afternoon of the 24th."""
    return dayofmonth(date) * DAY_UNITS + daypart_offset


def recency_factor(share: Column) -> Column:
    """Return the recency weight for a count at fractional position ``share`` in the window."""
    cases = [
        when(share <= upper_bound, weight) for upper_bound, weight in RECENCY_STEPS
    ]
    return coalesce(*cases, lit(MAX_RECENCY_WEIGHT))


def rounded_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation of integers to one decimal; 0 for a single value.

    Exact sums are used so that ties round half up and the result is independent of row order.
    """
    exact_total = total.cast(EXACT_INTEGER_TYPE)
    variance_numerator = count * sum_of_squares - exact_total * exact_total
    stddev_x20 = sqrt(
        try_divide((variance_numerator * 400).cast("double"), count * (count - 1))
    )
    return coalesce(floor((stddev_x20 + 1) / 2) / 10, lit(0.0))


def observation_weight(
    plays: Column, mean: Column, stddev: Column, recency: Column
) -> Column:
    """Return a play count's weight as an integer number of tenths.

    The weight decreases with distance from the mean and is null if the count equals the mean.
    """
    return F.round(F.abs(try_divide(stddev, plays - mean)) * recency * 10).cast(
        "bigint"
    )


def trend_score(slope: Column, stddev: Column) -> Column:
    """Scale the slope by the item's standard deviation to down-rank steadily popular items."""
    return slope * stddev
