"""Sessionize each user's plays by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dense_rank, get, split

from swipebeat.functions.dates import period_number
from swipebeat.operators.plays import parse_play_lines
from swipebeat.operators.runs import with_run_start
from swipebeat.operators.validation import filter_accepted
from swipebeat.scratch import materialize

SESSION_GAP_SECONDS = 1800

_SLOT_KEY = ["userid", "slot"]


def parse_timestamped_plays(lines: DataFrame) -> DataFrame:
    """Return the valid plays that have a ``userid`` and a ``played_ts`` of one to ten digits."""
    fields = split("raw_line", ",", 4)
    user_id = get(fields, 1)
    timestamp = get(fields, 2)
    valid_plays = filter_accepted(parse_play_lines(lines)).filter(
        (user_id != "") & timestamp.rlike(r"\A[0-9]{1,10}\z")
    )
    return valid_plays.select(
        user_id.alias("userid"),
        "songid",
        timestamp.try_cast("bigint").alias("played_ts"),
    )


def sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each user's sessions, numbered from 1; a gap of ``gap_seconds`` or more starts a new one.

    Plays are pre-aggregated into time slots as long as the gap, so a slot never spans two sessions.
    Only the slots are sorted, and their number is bounded by the time range, not by user activity.
    """
    interval_aggs = [
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    ]
    timestamp = col("played_ts")
    slot = period_number(timestamp, gap_seconds)
    slot_plays = materialize(
        plays.withColumns({"slot": slot, "first_dt": timestamp, "last_dt": timestamp})
        .groupBy(*_SLOT_KEY, "songid")
        .agg(*interval_aggs, count("*").alias("plays"))
    )
    runs = with_run_start(
        slot_plays.groupBy(_SLOT_KEY).agg(*interval_aggs), ["userid"], gap_seconds
    )
    session_number = dense_rank().over(
        Window.partitionBy("userid").orderBy("run_start")
    )
    return (
        slot_plays.join(
            runs.select(*_SLOT_KEY, session_number.alias("session_no")), _SLOT_KEY
        )
        .groupBy("userid", "session_no")
        .agg(
            F.min("first_dt").alias("start_ts"),
            F.max("last_dt").alias("end_ts"),
            F.sum("plays").alias("plays"),
            count_distinct("songid").alias("songs"),
        )
    )
