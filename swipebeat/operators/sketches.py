"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from swipebeat.functions.dates import epoch_seconds_to_date
from swipebeat.operators.clickthrough import distinct_promotions
from swipebeat.operators.history import filter_labelled
from swipebeat.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_amount_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount quantiles per month and status, with relative rank error ``1 / accuracy``."""
    month = trunc(epoch_seconds_to_date(col("transaction_dt")), "month").alias(
        "txn_month"
    )
    estimates = percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        filter_labelled(history)
        .filter(col("amount").isNotNull())
        .groupBy(month, "status")
        .agg(
            count("*").alias("transactions"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_songs(
    plays: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the songs that account for at least ``min_share`` of each date's plays.

    False positives are possible, but none has a share below ``min_share - error``. A frequent-items
    sketch tracking m songs is off by at most 3.5 / m of the plays, regardless of input order. It is
    sized for an error of ``error / 2``, and the threshold is the midpoint of the two shares.
    """
    max_tracked = math.ceil(7 / error)
    k = math.ceil(1 / (min_share - error))
    top_k = call_function("approx_top_k", col("songid"), lit(k), lit(max_tracked))
    return (
        plays.groupBy("play_date")
        .agg(top_k.alias("top"), count("*").alias("day_plays"))
        .select("play_date", inline("top").alias("songid", "est_plays"), "day_plays")
        .filter(col("est_plays") >= (min_share - error / 2) * col("day_plays"))
    )


def estimate_artist_reach(
    plays: DataFrame, window_days: int = 7, precision_bits: int = 12
) -> DataFrame:
    """Return each artist's daily plays and estimated daily and trailing-window distinct listeners.

    Each daily HyperLogLog sketch is built once and merged into every ``window_days`` window that
    includes it. A precision of 12 bits gives a standard error of about 1.6%.
    """
    daily_sketches = plays.groupBy("artistid", "play_date").agg(
        F.sum("plays").alias("plays"),
        hll_sketch_agg(xxhash64("userid"), precision_bits).alias("listeners"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("artistid", date_add("play_date", "days_later").alias("play_date"))
        .agg(
            F.max(when(is_same_day, col("plays"))).alias("plays"),
            F.max(when(is_same_day, hll_sketch_estimate("listeners"))).alias(
                "day_listeners"
            ),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("week_listeners"),
        )
        .filter(col("plays").isNotNull())
    )


def estimate_audience_overlap(
    plays: DataFrame,
    promotions: DataFrame,
    precision_bits: int = 11,
    block_size: int = 64,
) -> DataFrame:
    """Estimate the Jaccard similarity of promoted artists' listeners for each notification pair.

    The output is quadratic in the number of notifications but independent of the number of plays,
    as each notification is first aggregated to one theta sketch. The self-join is partitioned into
    blocks of about ``block_size`` by ``block_size`` notifications that are compared in parallel.
    """
    promoted_artists = distinct_promotions(promotions, "artistid")
    sketches = materialize(
        plays.join(promoted_artists, "artistid", "left_semi")
        .groupBy("artistid")
        .agg(theta_sketch_agg(xxhash64("userid"), precision_bits).alias("sketch"))
        .join(promoted_artists, "artistid")
        .groupBy("notificationid")
        .agg(theta_union_agg("sketch", precision_bits).alias("sketch"))
    )
    num_bands = max(1, math.ceil(sketches.count() / block_size))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("notificationid").alias(f"notification_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"listeners_{suffix}"),
            pmod(F.hash("notificationid"), num_bands).alias(f"band_{suffix}"),
            explode(sequence(lit(0), lit(num_bands - 1))).alias(f"band_{other_suffix}"),
        )

    join_keys = ["band_a", "band_b"]
    num_partitions = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = col("listeners_a") + col("listeners_b") - col("both")
    return (
        build_join_side("a", "b")
        .repartition(num_partitions, *join_keys)
        .join(build_join_side("b", "a"), join_keys)
        .filter(col("notification_a") < col("notification_b"))
        .withColumn("both", intersection_size)
        .select(
            "notification_a",
            "notification_b",
            least(col("both") / union_size, lit(1.0)).alias("jaccard"),
        )
    )
