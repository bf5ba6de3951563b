"""Listening activity attributed to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, when

from swipebeat.functions.dates import parse_compact_date
from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.operators.spreading import repartition_by_row_count
from swipebeat.operators.validation import filter_accepted
from swipebeat.scratch import materialize

ARTIST_PLAY_KEY = ["userid", "artistid", "play_date"]

# Song metadata of up to this many rows is well within Spark's auto-broadcast threshold.
FEW_CREDITS = 50_000


def validate_activity(activity: DataFrame) -> DataFrame:
    """Add ``play_date``, and a ``reject_reason`` for rows with no user or an invalid date."""
    with_date = with_columns_evaluated_once(
        activity, play_date=parse_compact_date(col("date_orig"))
    )
    reason = when(col("userid").isNull(), "no_user").when(
        col("play_date").isNull(), "bad_date"
    )
    return with_date.withColumn("reject_reason", reason)


def join_song_artists(activity: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Return one row per valid play and artist, dropping plays of songs with no artist.

    Duplicate song-artist pairs in the metadata yield one row, with their count as ``plays``.
    Activity that has already been through ``validate_activity`` is not validated again.
    """
    credits = (
        song_artists.dropna()
        .groupBy("songid", "artistid")
        .agg(count("*").alias("plays"))
    )
    if song_artists.count() > FEW_CREDITS:
        # A hash join streams the plays, whereas a sort-merge join would sort all plays of a hot song.
        credits = credits.hint("shuffle_hash")
    validated = (
        activity if "reject_reason" in activity.columns else validate_activity(activity)
    )
    return (
        filter_accepted(validated)
        .join(credits, "songid")
        .select(*ARTIST_PLAY_KEY, "plays")
    )


def artist_plays(activity: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Count ``plays`` per user, artist and date."""
    joined = repartition_by_row_count(
        join_song_artists(activity, song_artists), ARTIST_PLAY_KEY, activity.count()
    )
    return joined.groupBy(ARTIST_PLAY_KEY).agg(F.sum("plays").alias("plays"))


def count_user_artist_plays(activity: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Count ``plays`` per user and artist across all dates."""
    joined = join_song_artists(activity, song_artists)
    return joined.groupBy("userid", "artistid").agg(F.sum("plays").alias("plays"))


def compute_listening_habits(plays: DataFrame) -> DataFrame:
    """Count each user's ``plays``, distinct ``artists`` and ``active_days``.

    ``collect_set`` is safe because the sets are bounded by the number of artists and dates. Two
    distinct counts would triple the rows and add another shuffle.
    """
    plays = materialize(plays)
    by_user = repartition_by_row_count(plays, ["userid"], plays.count())
    return by_user.groupBy("userid").agg(
        F.sum("plays").alias("plays"),
        size(collect_set("artistid")).cast("bigint").alias("artists"),
        size(collect_set("play_date")).alias("active_days"),
    )
