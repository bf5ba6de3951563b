"""Text exports for end users and downstream systems. CSV exports overwrite existing output."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, dayofmonth
from pyspark.sql.types import StructType

from swipebeat.sources.delimited import VERBATIM_CSV_OPTIONS

# By default the reader parses both empty fields and quoted empty strings as null.
_NO_NULL_MARKER = "\0"


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write CSV with a header to ``num_files`` files; by default, data size determines the count."""
    _csv_writer(df.repartition(num_files) if num_files else df.hint("rebalance")).csv(
        path
    )


def write_csv_single(
    report_df: DataFrame, path: str, sort_by: str, columns: list[str]
) -> None:
    """Write ``columns`` of a small report to one CSV file with a header, sorted by ``sort_by``."""
    _csv_writer(
        report_df.repartition(1).sortWithinPartitions(sort_by).select(columns)
    ).csv(path)


def write_csv_per_key(df: DataFrame, key: str, path: str) -> None:
    """Write CSV partitioned by ``key`` in a single job, keeping the key column in the files."""
    rebalanced_df = df.withColumn("id", col(key)).hint("rebalance", "id")
    _csv_writer(rebalanced_df).partitionBy("id").csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export produced by one of this module's writers."""
    return spark.read.options(**VERBATIM_CSV_OPTIONS, recursiveFileLookup=True).csv(
        path, schema=schema, header=True, multiLine=True, nullValue=_NO_NULL_MARKER
    )


def write_chart(chart_df: DataFrame, path: str) -> None:
    """Write tab-separated day of month and song ID to a new directory, in rank order per day."""
    sorted_df = chart_df.repartition("chart_date").sortWithinPartitions(
        "chart_date", "chart_position"
    )
    line = concat_ws("\t", dayofmonth("chart_date"), "songid")
    sorted_df.select(line).write.text(path)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**VERBATIM_CSV_OPTIONS, header=True)
