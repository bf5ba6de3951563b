"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipebeat.sources.tables import BatchPartitionedTable, KeyedTable

TRIGGER_SECONDS = 1.0

# Number of micro-batches after which a streaming job compacts the keyed tables it owns.
COMPACT_AFTER = 30


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in the ``output`` directory.

    On restart, Spark replays the last uncommitted micro-batch with the same rows, so every job
    must process batches idempotently.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self, source_df: DataFrame, every_seconds: float = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a query that processes ``source_df`` at the given trigger interval until stopped."""
        return self._start(
            source_df, processingTime=f"{round(every_seconds * 1000)} milliseconds"
        )

    def run(self, source_df: DataFrame, every_seconds: float | None = None) -> None:
        """Process available data since the checkpoint; keep running if ``every_seconds`` is set."""
        if every_seconds is None:
            self._start(source_df, availableNow=True).awaitTermination()
        else:
            self.start(source_df, every_seconds).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _start(self, source_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger_options).start()


class AppendingJob(StreamJob):
    """A job that appends each micro-batch to the ``rows`` table."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rows = BatchPartitionedTable(spark, f"{output}/rows")

    def result(self) -> DataFrame:
        return self.rows.read().drop(self.rows.column)

    @abstractmethod
    def _transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the rows to append."""

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = self._transform(source_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self.rows.write)


class AggregatingJob(StreamJob):
    """A job that aggregates by ``keys`` and upserts the updated groups into ``totals``.

    The running aggregates live in Spark's state store, so a replayed batch writes the same values.
    """

    keys: list[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = KeyedTable(spark, f"{output}/totals", self.keys, for_lookups=True)

    def result(self) -> DataFrame:
        return self.totals.read()

    @abstractmethod
    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df`` into ``totals`` and any derived tables."""
        self.totals.upsert(updates_df)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            self._store(updates_df, batch_id)
            self.totals.compact(min_changes=COMPACT_AFTER)

        return (
            self._aggregate(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
