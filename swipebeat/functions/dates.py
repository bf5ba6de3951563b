"""Strict date and time parsing. Times are UTC epoch seconds; malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    lpad,
    pmod,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return concat_ws("-", year, month, day).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format."""
    date = _try_make_date(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"\A{_YEAR_PATTERN}\d\d\d\d\z"), date)


def parse_transaction_time(text: Column) -> Column:
    """Parse a timestamp in strict ``dd-MM-yyyy HH:mm:ss`` format to epoch seconds."""
    date = _try_make_date(text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    seconds = date_to_epoch_seconds(date) + hour * 3600 + minute * 60 + second
    return when(text.rlike(rf"\A\d\d-\d\d-{_YEAR_PATTERN} {_TIME_PATTERN}\z"), seconds)


def format_transaction_time(seconds: Column) -> Column:
    """Format epoch seconds as ``dd-MM-yyyy HH:mm:ss``; inverse of ``parse_transaction_time``."""
    time_parts = [
        lpad(pmod(period_number(seconds, unit_seconds), modulus).cast("string"), 2, "0")
        for unit_seconds, modulus in ((3600, 24), (60, 60), (1, 60))
    ]
    return concat(
        date_format(epoch_seconds_to_date(seconds), "dd-MM-yyyy "),
        concat_ws(":", *time_parts),
    )


def date_to_epoch_seconds(date: Column) -> Column:
    """Convert ``date`` to epoch seconds at midnight UTC."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_number(seconds, SECONDS_PER_DAY).cast("int"))


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing a time."""
    return floor(seconds / period_seconds)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return seconds - pmod(seconds, period_seconds)
