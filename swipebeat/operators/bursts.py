"""Detect bursts of closely spaced transactions on a card using gap-based sessionization.

Time is bucketed into slots as long as the session gap, so all messages in a slot belong to the same
session. Each card's slots are sessionized per day, so a new message affects only its own day. Only
sessions near midnight are merged across days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    size,
    struct,
)

from swipebeat.functions.dates import SECONDS_PER_DAY, period_number
from swipebeat.operators.runs import with_run_start

CARD_DAY_KEY = ["day", "card_id"]
SLOT_KEY = [*CARD_DAY_KEY, "slot", "postcode"]

_RUN_COLUMNS = ["first_dt", "last_dt", "messages", "postcodes", "total_amount"]


def aggregate_slot_totals(transactions: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate the time span, message count and total amount per card, slot and postcode."""
    return (
        transactions.withColumn(
            "slot", period_number(col("transaction_dt"), gap_seconds)
        )
        .withColumn("day", period_number(col("slot") * gap_seconds, SECONDS_PER_DAY))
        .groupBy(SLOT_KEY)
        .agg(
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            count("*").alias("messages"),
            F.sum("amount").alias("total_amount"),
        )
    )


def find_daily_bursts(
    slot_totals: DataFrame, gap_seconds: int, min_messages: int
) -> DataFrame:
    """Collect into ``runs``, per card and day, sessions that are bursts or may span midnight."""
    sessions = _sessionize_spans(
        slot_totals, CARD_DAY_KEY, gap_seconds, collect_set("postcode")
    )
    candidates = sessions.filter(
        (col("messages") >= min_messages) | _is_near_midnight(gap_seconds)
    )
    return candidates.groupBy(CARD_DAY_KEY).agg(
        collect_list(struct(*_RUN_COLUMNS)).alias("runs")
    )


def merge_daily_bursts(
    daily_bursts: DataFrame, gap_seconds: int, min_messages: int
) -> DataFrame:
    """Merge ``find_daily_bursts`` output into one row per session of at least ``min_messages``."""
    sessions = daily_bursts.select("card_id", inline("runs"))
    near_midnight = _is_near_midnight(gap_seconds)
    all_postcodes = array_distinct(flatten(collect_list("postcodes")))
    merged_sessions = _sessionize_spans(
        sessions.filter(near_midnight), ["card_id"], gap_seconds, all_postcodes
    )
    return (
        sessions.filter(~near_midnight)
        .unionByName(merged_sessions)
        .filter(col("messages") >= min_messages)
        .withColumn("postcodes", size("postcodes").cast("bigint"))
    )


def _sessionize_spans(
    spans: DataFrame, keys: list[str], gap_seconds: int, postcodes_agg: Column
) -> DataFrame:
    return (
        with_run_start(spans, keys, gap_seconds)
        .groupBy(*keys, col("run_start").alias("first_dt"))
        .agg(
            F.max("last_dt").alias("last_dt"),
            F.sum("messages").alias("messages"),
            postcodes_agg.alias("postcodes"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def _is_near_midnight(gap_seconds: int) -> Column:
    """Check whether a session is within two gaps of midnight.

    The margin is two gaps because a day's last slot may end up to one gap after midnight.
    """
    padded_start = col("first_dt") - 2 * gap_seconds
    padded_end = col("last_dt") + 2 * gap_seconds
    return period_number(padded_start, SECONDS_PER_DAY) != period_number(
        padded_end, SECONDS_PER_DAY
    )
