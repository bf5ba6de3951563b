r"""Readers and writers for headerless delimited files and plain text lines.

Quoting follows RFC 4180. ``\N`` or an empty field is null, and ``""`` is the empty string.
Files are read verbatim by default. Only the output of ``write_delimited`` is *escaped*:
backslashes, tabs and line breaks within a value are octal-encoded, so that every record is a single
line, large files are splittable, and no value collides with the null marker.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from swipebeat.sources.raw import NO_FILE_AGE_LIMIT_OPTIONS

NULL_MARKER = r"\N"

# Order matters: the backslash must be escaped first and unescaped last.
_ESCAPES = {"\\": r"\134", "\n": r"\012", "\r": r"\015", "\t": r"\011", "\0": r"\000"}
# Readers strip a byte order mark (BOM) at the start of a file or line.
_ESCAPES["\ufeff"] = r"\357\273\277"
# Applied to space-only values, which could otherwise produce a blank line that readers skip.
_SPACE_ESCAPE = {" ": r"\040"}

VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


def _replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _escape(text: Column) -> Column:
    escaped_spaces, escaped = (
        _replace_each(text, mapping.items()) for mapping in (_SPACE_ESCAPE, _ESCAPES)
    )
    return when(trim(text) == "", escaped_spaces).otherwise(escaped)


def _unescape(text: Column) -> Column:
    replacements = [
        (escaped, char)
        for char, escaped in reversed((_ESCAPES | _SPACE_ESCAPE).items())
    ]
    return when(text.contains("\\"), _replace_each(text, replacements)).otherwise(text)


def _map_string_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns(
        {name: func(df[name]) for name, dtype in df.dtypes if dtype == "string"}
    )


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", null_value: str = NULL_MARKER
) -> None:
    """Write ``df`` to a new directory as escaped text; read with ``escaped=True`` to round-trip."""
    _map_string_columns(df, _escape).write.options(**VERBATIM_CSV_OPTIONS).csv(
        path, sep=sep, nullValue=null_value
    )


def scan_csv_positional(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    null_value: str = NULL_MARKER,
    escaped: bool = False,
) -> DataFrame:
    """Read headerless CSV files, applying ``schema`` by position.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Fields that are missing or cannot be
    parsed as their declared type are null.
    """
    reader = reader.options(**VERBATIM_CSV_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS)
    df = reader.csv(path, schema=schema, sep=sep, nullValue=null_value)
    return _map_string_columns(df, _unescape) if escaped else df


def scan_csv_in_order(
    spark: SparkSession, path: str, schema: StructType | str, escaped: bool = False
) -> DataFrame:
    """Read headerless CSV files, adding the ``line_number`` sort key as ``line_no``."""
    df = scan_csv_positional(spark.read, path, schema, escaped=escaped)
    return df.select(line_number().alias("line_no"), "*")


def line_number() -> Column:
    """Return a sort key that orders the rows of a file scan by file path, then by line position.

    The key is a struct of the file path, the split offset and an ID that increases within the
    split, so it needs no extra pass over the input.
    """
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("counter"),
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files into a ``raw_line`` column, splitting on LF or CRLF and keeping empty lines.

    Carriage returns elsewhere in a line are preserved.
    """
    lines_df = reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(path, lineSep="\n")
    return lines_df.select(strip_carriage_return(col("value")).alias("raw_line"))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
