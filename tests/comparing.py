"""Helpers for comparing Spark results with expected rows or DuckDB, and for inspecting plans."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from swipebeat.sources.raw import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` in a deterministic order, selecting only ``columns`` if any are given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows of ``df`` equal ``expected``, ignoring order and float rounding error."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """``df`` has the columns, types and rows that DuckDB finds for ``sql``."""
    result = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in result.types)
    ]
    expected_dtypes = list(zip(result.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, result.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _metric_values(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows read by its file scans."""
    return sum(_metric_values(df, "FileSourceScanExec", "numOutputRows"))


def _metric_values(df: DataFrame, operator: str, metric: str) -> list[int]:
    df.collect()
    values = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == operator:
            values[node.id()] = node.metrics().apply(metric).value()
    return list(values.values())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    normalized = (
        tuple(
            value.astimezone() if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    )
    return sorted(normalized, key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
