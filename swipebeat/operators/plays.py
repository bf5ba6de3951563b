"""Parse raw play log lines and aggregate play counts per song and daypart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, split, when

from swipebeat.functions.dates import parse_iso_date
from swipebeat.functions.numbers import parse_small_integer
from swipebeat.functions.trend import daypart
from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.operators.validation import filter_accepted

PLAY_COLUMNS = ["songid", "play_date", "play_hour"]
BUCKET_KEY = ["play_date", "daypart"]

# Indices of the required fields. Each line holds song, user, time, hour and date.
_SONG, _HOUR, _DATE = 0, 3, 4


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Parse song, date and hour from ``raw_line``; invalid lines get nulls and a ``reject_reason``."""
    fields = split("raw_line", ",", _DATE + 2)
    parsed = with_columns_evaluated_once(
        lines,
        _song=get(fields, _SONG),
        _complete=get(fields, _DATE).isNotNull(),
        _date=parse_iso_date(get(fields, _DATE)),
        _hour=parse_small_integer(get(fields, _HOUR)),
    )
    date, hour = col("_date"), col("_hour")
    reason = (
        when(~col("_complete"), "short_line")
        .when(date.isNull(), "bad_date")
        .when(hour.isNull(), "bad_hour")
    )
    is_valid = date.isNotNull() & hour.isNotNull()
    values = zip(PLAY_COLUMNS, (col("_song"), date, hour), strict=True)
    return parsed.select(
        *lines.columns,
        *(when(is_valid, value).alias(name) for name, value in values),
        reason.alias("reject_reason"),
    )


def parse_valid_plays(lines: DataFrame) -> DataFrame:
    """Return one play per valid line."""
    return filter_accepted(parse_play_lines(lines)).select(PLAY_COLUMNS)


def count_plays_by_daypart(plays: DataFrame) -> DataFrame:
    """Count plays per bucket (song, date and daypart). Empty buckets are omitted."""
    daypart_col = daypart(col("play_hour")).alias("daypart")
    return plays.groupBy("songid", "play_date", daypart_col).agg(
        count("*").alias("plays")
    )


def aggregate_artist_buckets(buckets: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Aggregate song buckets by artist, counting all of a song's plays once for each artist."""
    credits = song_artists.select("songid", "artistid").dropna().distinct()
    joined = buckets.join(credits, "songid")
    return joined.groupBy("artistid", *BUCKET_KEY).agg(F.sum("plays").alias("plays"))
