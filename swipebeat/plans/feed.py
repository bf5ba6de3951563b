"""Streaming queries over the stored messages whose results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession

from swipebeat.plans.card_inputs import CardInputs
from swipebeat.scratch import create_scratch_dir
from swipebeat.sources.raw import read_raw_stream
from swipebeat.streaming.base import StreamJob
from swipebeat.streaming.transactions import (
    CardBursts,
    MessageCounts,
    MessageEnrichment,
)


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and rejected messages received per second."""
    return _run_stream_job(
        MessageCounts(spark, create_scratch_dir(spark, "counts")), data_dir
    )


def stream_message_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live transaction with its card profile and the coordinates of both postcodes."""
    profiles, directory = CardInputs(spark, data_dir).lookups()
    job = MessageEnrichment(
        profiles, directory, create_scratch_dir(spark, "enrichment")
    )
    return _run_stream_job(job, data_dir)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more transactions on one card with gaps of under a minute."""
    return _run_stream_job(
        CardBursts(spark, create_scratch_dir(spark, "bursts")), data_dir
    )


def _run_stream_job(job: StreamJob, data_dir: str) -> DataFrame:
    job.run(read_raw_stream(job.spark, data_dir, "pos_messages"))
    return job.result()
