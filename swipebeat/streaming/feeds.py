"""Transaction feed readers that return ``msg_offset``, ``received_at`` and ``payload`` columns."""

from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull, raise_error, when

from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.sources.delimited import scan_lines
from swipebeat.sources.environment import expand
from swipebeat.sources.raw import MESSAGE_FIELDS

MAX_TOPIC_PARTITIONS = 1024

_KAFKA_SCHEME = "kafka://"


def read_feed_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the feed from ``location``: a directory or ``kafka://host:port[,host:port]/topic``.

    Options for Spark's Kafka source can be passed as a query string, e.g.
    ``?kafka.group.id=scoring``. ``${NAME}`` in their values expands to that environment variable.
    """
    if location.startswith(_KAFKA_SCHEME):
        url = urlsplit(location)
        options = {
            key: expand(value)
            for key, value in parse_qsl(url.query, strict_parsing=True)
        }
        return read_kafka_stream(spark, url.netloc, url.path.removeprefix("/"), options)
    return read_file_stream(spark, location)


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream messages from JSON Lines files with the message schema, oldest file first.

    A line that is malformed or lacks an offset or timestamp does not fail the stream. It becomes a
    message with a null offset, the file's modification time as ``received_at`` and the raw line as
    its payload.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _messages_from_lines(scan_lines(reader, path))


def read_feed_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed files as a batch DataFrame, for backfills and replays."""
    return _messages_from_lines(scan_lines(spark.read, path))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from a Kafka topic, starting at the checkpoint or else the earliest offset.

    Requires Spark's Kafka connector. Producers should key messages by card, since Kafka guarantees
    ordering only within a partition.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000000",
        **(options or {}),
    }
    return messages_from_kafka(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def messages_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a ``msg_offset`` that is unique across partitions."""
    partition = when(
        col("partition") < MAX_TOPIC_PARTITIONS, col("partition")
    ).otherwise(
        raise_error(f"a topic may have at most {MAX_TOPIC_PARTITIONS} partitions")
    )
    return records_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + partition).alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def _messages_from_lines(lines_df: DataFrame) -> DataFrame:
    schema = f"{MESSAGE_FIELDS}, damage string"
    options = {"columnNameOfCorruptRecord": "damage"}
    timestamped_df = lines_df.withColumn(
        "written_at", col("_metadata.file_modification_time")
    )
    parsed_df = with_columns_evaluated_once(
        timestamped_df.filter("raw_line != ''"),
        sent=from_json("raw_line", schema, options),
    )
    message = col("sent")
    is_valid = (
        isnull(message.damage)
        & isnotnull(message.msg_offset)
        & isnotnull(message.received_at)
    )
    return parsed_df.select(
        when(is_valid, message.msg_offset).alias("msg_offset"),
        when(is_valid, message.received_at)
        .otherwise(col("written_at"))
        .alias("received_at"),
        when(is_valid, message.payload).otherwise(col("raw_line")).alias("payload"),
    )
