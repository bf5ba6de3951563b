"""Notification metrics: click-through rate (CTR), targeting lift and post-click conversion.

``promotions`` lists the artists that each notification promotes, and ``clicks`` has one row per
click. Both may contain nulls and duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from swipebeat.functions.dates import parse_compact_date
from swipebeat.operators.audiences import Targeting
from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.scratch import materialize

CAMPAIGN_KEY = ["notificationid", "topartistid"]
CLICKER_KEY = ["notificationid", "userid"]


def distinct_promotions(
    promotions: DataFrame, artist_column: str = "topartistid"
) -> DataFrame:
    """Return distinct (notification, artist) pairs, with the artist aliased to ``artist_column``."""
    return (
        promotions.select("notificationid", col("artistid").alias(artist_column))
        .dropna()
        .distinct()
    )


def distinct_clickers(clicks: DataFrame) -> DataFrame:
    """Return distinct (notification, user) pairs from ``clicks``, regardless of date."""
    return clicks.select(CLICKER_KEY).dropna().distinct()


def get_first_clicks(clicks: DataFrame) -> DataFrame:
    """Return the earliest valid ``click_date`` per notification and user. Supports streaming."""
    parsed_df = with_columns_evaluated_once(
        clicks, click_date=parse_compact_date(col("date_orig"))
    )
    valid_df = parsed_df.dropna(subset=[*CLICKER_KEY, "click_date"])
    return valid_df.groupBy(CLICKER_KEY).agg(F.min("click_date").alias("click_date"))


def ctr_by_audience(
    audiences: DataFrame, promotions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute the share of the audience who clicked, per notification and artist that has one."""
    campaigns = distinct_promotions(promotions)
    audience_sizes = audiences.groupBy("topartistid").agg(
        count("*").alias("notifiedcount")
    )
    clicker_counts = (
        distinct_clickers(clicks)
        .join(audiences, "userid")
        .join(campaigns, CAMPAIGN_KEY, "left_semi")
        .groupBy(CAMPAIGN_KEY)
        .agg(count("*").alias("clickedcount"))
    )
    return _with_ctr(
        campaigns.join(audience_sizes, "topartistid")
        .join(clicker_counts, CAMPAIGN_KEY, "left")
        .fillna(0)
    )


def ctr_by_matched_click(
    targeting: Targeting, promotions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute CTR over plays joined to clicks, for comparison with legacy reports.

    A user only gets a notification id by clicking, so the rate is 1 for every notification and 0
    for the null id. Play-click pairs are counted by multiplying counts, which avoids join fan-out.
    """
    click_counts = clicks.groupBy(CLICKER_KEY).agg(count("*").alias("clicks"))
    promotion_counts = promotions.groupBy(
        "notificationid", col("artistid").alias("topartistid")
    ).agg(count("*").alias("listings"))
    targeted_promotions = promotion_counts.join(
        targeting.favourites, "topartistid", "left_semi"
    )
    matched_clicks = click_counts.join(targeted_promotions, "notificationid")
    matched_plays = col("plays") * col("clicks") * col("listings")
    return _with_ctr(
        targeting.members.join(targeting.favourites.drop("plays"), "cohort")
        .join(matched_clicks, ["userid", "topartistid"], "left")
        .groupBy(CAMPAIGN_KEY)
        .agg(
            F.sum(coalesce(matched_plays, "plays")).alias("notifiedcount"),
            F.sum(coalesce(matched_plays, lit(0))).alias("clickedcount"),
        )
    )


def top_notifications(ctr_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` rows by descending CTR, breaking ties by id."""
    top_df = ctr_df.orderBy(desc("ctr"), *CAMPAIGN_KEY).limit(n)
    sorted_rows = sort_array(
        collect_list(struct((-col("ctr")).alias("_order"), *ctr_df.columns))
    )
    ranked_df = top_df.agg(sorted_rows.alias("best")).select(posexplode("best"))
    return ranked_df.select((col("pos") + 1).alias("place"), "col.*").drop("_order")


def notification_audiences(
    notifications: DataFrame, audiences: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return the users targeted by ``notifications``, one row per notification, user and artist."""
    campaigns = distinct_promotions(promotions).join(
        notifications, "notificationid", "left_semi"
    )
    return audiences.join(campaigns, "topartistid").select(
        "notificationid", "userid", col("topartistid").alias("artistid")
    )


def targeted_cohorts(targeting: Targeting, promotions: DataFrame) -> DataFrame:
    """Return the cohorts that each notification targets, with their number of ``listeners``.

    When each user is in one cohort, this can replace the much larger table of targeted users.
    """
    target_cohorts = distinct_promotions(promotions).join(
        targeting.cohort_summary(), "topartistid"
    )
    return target_cohorts.select("notificationid", "cohort", "listeners").distinct()


def count_targeted_clickers(
    click_deltas: DataFrame, members: DataFrame, target_cohorts: DataFrame
) -> DataFrame:
    """Sum the ``change`` in targeted users' first clicks per notification and date.

    ``click_deltas`` holds changes to the output of ``get_first_clicks``, and ``target_cohorts`` is
    the output of ``targeted_cohorts``.
    """
    return (
        click_deltas.join(members, "userid")
        .join(target_cohorts, ["notificationid", "cohort"], "left_semi")
        .groupBy("notificationid", "click_date")
        .agg(F.sum("change").alias("new_clickers"))
    )


def ctr_by_day(clicker_counts: DataFrame, target_cohorts: DataFrame) -> DataFrame:
    """Compute cumulative daily CTR from any number of ``count_targeted_clickers`` results."""
    target_counts = target_cohorts.groupBy("notificationid").agg(
        F.sum("listeners").alias("targeted")
    )
    cumulative_window = Window.partitionBy("notificationid").orderBy("click_date")
    return (
        clicker_counts.groupBy("notificationid", "click_date")
        .agg(F.sum("new_clickers").alias("new_clickers"))
        .filter(col("new_clickers") > 0)
        .join(target_counts, "notificationid")
        .select("notificationid", "click_date", "targeted", "new_clickers")
        .withColumn("total_clickers", F.sum("new_clickers").over(cumulative_window))
        .withColumn("ctr", col("total_clickers") / col("targeted"))
    )


def compute_targeting_lift(
    targeting: Targeting, promotions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute each notification's lift: the ratio of targeted to untargeted listeners' CTR.

    Each user must be in one cohort only, as with ``Targeting.by_activity``.
    """
    target_cohorts = targeted_cohorts(targeting, promotions)
    is_targeted = col("listeners").isNotNull()
    clicker_counts = (
        distinct_clickers(clicks)
        .join(targeting.members, "userid")
        .join(target_cohorts, ["notificationid", "cohort"], "left")
        .groupBy("notificationid")
        .agg(
            count_if(is_targeted).alias("targeted_clickers"),
            count_if(~is_targeted).alias("untargeted_clickers"),
        )
    )
    target_counts = target_cohorts.groupBy("notificationid").agg(
        F.sum("listeners").alias("targeted")
    )
    total_listeners = targeting.members.agg(count("*")).scalar()
    click_rates = [
        try_divide(f"{group}_clickers", group) for group in ("targeted", "untargeted")
    ]
    return (
        promotions.select("notificationid")
        .dropna()
        .distinct()
        .join(target_counts, "notificationid", "left")
        .join(clicker_counts, "notificationid", "left")
        .fillna(0)
        .withColumn("untargeted", total_listeners - col("targeted"))
        .select(
            "notificationid",
            "targeted",
            "targeted_clickers",
            "untargeted",
            "untargeted_clickers",
            try_divide(*click_rates).alias("lift"),
        )
    )


def compute_click_conversion(
    plays: DataFrame, promotions: DataFrame, clicks: DataFrame, days: int = 3
) -> DataFrame:
    """Per notification, count clickers who played its artists before and after their first click.

    Both windows are ``days`` days long. The click date is the first day of the "after" window.
    """
    first_clicks = materialize(get_first_clicks(clicks))
    promoted_artists = distinct_promotions(promotions, "artistid")
    days_since_click = datediff("play_date", "click_date")
    played_before = col("before")
    played_after = col("after")
    play_flags = (
        first_clicks.join(promoted_artists, "notificationid")
        .join(
            plays.join(promoted_artists, "artistid", "left_semi"),
            ["userid", "artistid"],
        )
        .filter(days_since_click.between(-days, days - 1))
        .groupBy(CLICKER_KEY)
        .agg(
            bool_or(days_since_click < 0).alias("before"),
            bool_or(days_since_click >= 0).alias("after"),
        )
    )
    return (
        first_clicks.join(play_flags, CLICKER_KEY, "left")
        .groupBy("notificationid")
        .agg(
            count("*").alias("clickers"),
            count_if(played_before).alias("played_before"),
            count_if(played_after).alias("played_after"),
            count_if(played_after & ~played_before).alias("converted"),
        )
    )


def _with_ctr(counts: DataFrame) -> DataFrame:
    ctr = col("clickedcount") / col("notifiedcount")
    return counts.select(
        *CAMPAIGN_KEY, "notifiedcount", "clickedcount", ctr.alias("ctr")
    )
