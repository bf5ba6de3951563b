"""Reader for CSV files with a header row, with schema inference.

Spark's built-in reader rules out a column type after one bad value, skips blank lines without
counting them, drops different records depending on which columns are selected, and reads a file
with quoted line breaks in a single task. This module instead reads the files as lines, in
parallel, and parses each record once.
"""

import csv
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_csv,
    greatest,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    when,
)

from swipebeat.functions.numbers import parse_decimal
from swipebeat.operators.columns import quoted, with_columns_evaluated_once
from swipebeat.scratch import materialize
from swipebeat.sources.delimited import (
    VERBATIM_CSV_OPTIONS,
    line_number,
    strip_carriage_return,
)

logger = logging.getLogger(__name__)

_SPLIT_KEY = ["file", "split_start"]

# Listed in order of precedence; each parser returns null for text that is invalid for its type.
_PARSERS = {
    "boolean": lambda text: when(
        text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean")
    ),
    "bigint": lambda text: when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")),
    "double": parse_decimal,
}


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    expected: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read typed records with a ``reject_reason`` of ``field_count``, ``bad_value`` or null.

    Each column is inferred as the narrowest type that fits most of its values, and the result is
    logged. Types in ``expected`` override the inferred ones, with a warning on mismatch. Empty
    fields are null, text is not trimmed, and blank lines are rejected records. ``multiline``
    allows line breaks within quoted fields.
    """
    records_df = _read_text_records(spark, path, multiline)
    is_well_formed = col("_intact")
    column_names = records_df.columns[1:]
    types = infer_types(records_df.filter(is_well_formed).drop("_intact"))
    logger.info("the columns of %s look like %s", path, types)
    for name, dtype in (expected or {}).items():
        if name not in types:
            raise ValueError(f"the header of {path} has no column {name!r}")
        if types[name] != dtype:
            logger.warning(
                "column %r looks like %s but is read as %s", name, types[name], dtype
            )
        types[name] = dtype

    typed_cols = {name: _parse(quoted(name), types[name]) for name in column_names}
    parse_failures = [
        quoted(name).isNotNull() & typed_cols[name].isNull() for name in column_names
    ]
    reason = when(~is_well_formed, "field_count").when(
        greatest(lit(False), *parse_failures), "bad_value"
    )
    return records_df.select(
        *(typed_cols[n].alias(n) for n in column_names), reason.alias("reject_reason")
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each string column's best-matching type, if it parses over half the non-null values."""
    count_exprs = [
        array(*(count(_parse(quoted(name), dtype)) for dtype in ("string", *_PARSERS)))
        for name in df.columns
    ]
    types = {}
    for name, (non_null_count, *match_counts) in zip(
        df.columns, df.agg(*count_exprs).first(), strict=True
    ):
        best_type = list(_PARSERS)[match_counts.index(max(match_counts))]
        types[name] = best_type if 2 * max(match_counts) > non_null_count else "string"
    return types


def _read_text_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Materialize records as named string columns, with ``_intact`` flagging well-formed ones."""
    # Ignore quotes in the middle of a field, which neither open nor close it.
    quote_count = regexp_count(
        regexp_replace("value", '(?<=[^,"])"++(?=[^,\r])', ""), lit('"')
    )
    quote_parity = (quote_count % 2 if multiline else lit(0)).alias("toggles")
    numbered_df = spark.read.text(path, lineSep="\n").select(
        line_number().alias("at"), "*", quote_parity
    )
    lines_df = materialize(numbered_df).select("at.*", "value", "toggles")

    cumulative_toggles = F.sum("toggles").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    header = when(col("split_start") == 0, min_by("value", "counter"))
    splits_df = materialize(
        lines_df.groupBy(_SPLIT_KEY)
        .agg(
            F.sum("toggles").alias("toggles"),
            F.min("counter").alias("first"),
            strip_carriage_return(header).alias("header"),
        )
        .withColumn("toggles_before", cumulative_toggles - col("toggles"))
    )
    min_header, max_header, toggle_count = splits_df.agg(
        F.min("header"), F.max("header"), F.sum("toggles")
    ).first()
    if not min_header or min_header != max_header:
        raise ValueError(f"the files at {path} must all begin with the same header")
    column_names = next(csv.reader([min_header]))

    is_header = (col("split_start") == 0) & (col("counter") == col("first"))
    body_df = lines_df.join(splits_df.drop("toggles", "header"), _SPLIT_KEY).filter(
        ~is_header
    )
    records_df = (
        _join_quoted_lines(body_df, len(column_names)) if toggle_count else body_df
    )
    parsed_df = with_columns_evaluated_once(
        records_df.select("value"),
        fields=_parse_fields(col("value"), len(column_names)),
    )
    is_well_formed = _is_well_formed(col("value"), col("fields")).alias("intact")
    return materialize(
        parsed_df.select(is_well_formed, "fields.*").drop("unsplit")
    ).toDF("_intact", *column_names)


def _join_quoted_lines(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Reassemble multiline records. A line continues a record if an odd quote count precedes it."""
    cumulative_toggles = F.sum("toggles").over(
        Window.partitionBy(_SPLIT_KEY).orderBy("counter")
    )
    quote_state_df = lines_df.withColumn(
        "before", col("toggles_before") + cumulative_toggles - col("toggles")
    )
    is_fragment = (col("before") % 2 == 1) | (col("toggles") == 1)
    sorted_lines = sort_array(collect_list(struct("split_start", "counter", "value")))[
        "value"
    ]
    joined = array_join("parts", "\n")
    # Fall back to separate lines if the joined record is malformed, so that an unbalanced quote
    # does not invalidate the valid lines after it.
    valid_record = when(
        _is_well_formed(joined, _parse_fields(joined, num_fields)), array(joined)
    )
    return (
        quote_state_df.filter(is_fragment)
        .groupBy("file", shiftright("before", 1))
        .agg(sorted_lines.alias("parts"))
        .select(explode(coalesce(valid_record, "parts")).alias("value"))
        .union(quote_state_df.filter(~is_fragment).select("value"))
    )


def _parse_fields(record: Column, num_fields: int) -> Column:
    schema = ", ".join(
        [*(f"field{i} string" for i in range(num_fields)), "unsplit string"]
    )
    options = {**VERBATIM_CSV_OPTIONS, "columnNameOfCorruptRecord": "unsplit"}
    return from_csv(strip_carriage_return(record), schema, options)


def _is_well_formed(record: Column, fields: Column) -> Column:
    return (strip_carriage_return(record) != "") & fields["unsplit"].isNull()


def _parse(text: Column, dtype: str) -> Column:
    return text if dtype == "string" else _PARSERS[dtype](text)
