"""Streaming jobs that monitor, enrich and deduplicate the transaction feed.

None of these jobs sets a watermark, because late messages must not be dropped. Their state is
therefore unbounded and should use the RocksDB state store that ``build_session`` configures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_seconds

from swipebeat.operators.bursts import (
    CARD_DAY_KEY,
    SLOT_KEY,
    merge_daily_bursts,
    find_daily_bursts,
    aggregate_slot_totals,
)
from swipebeat.operators.keyed import make_key_filter
from swipebeat.operators.messages import (
    PAYLOAD_FIELDS,
    parse_messages,
    parse_valid_transactions,
)
from swipebeat.operators.postcodes import join_postcode_pair
from swipebeat.operators.scoring import lookup_card_profile
from swipebeat.sources.tables import KeyedTable
from swipebeat.streaming.base import COMPACT_AFTER, AggregatingJob, AppendingJob


class MessageCounts(AggregatingJob):
    """Counts the total and rejected messages received in each second."""

    keys = ["interval_start"]

    def _aggregate(self, source: DataFrame) -> DataFrame:
        return (
            parse_messages(source)
            .groupBy(unix_seconds("received_at").alias("interval_start"))
            .agg(count("*").alias("messages"), count("reject_reason").alias("rejected"))
        )


class MessageEnrichment(AppendingJob):
    """Enriches each transaction with its card profile and the coordinates of both postcodes."""

    def __init__(self, profiles: DataFrame, directory: DataFrame, output: str):
        super().__init__(profiles.sparkSession, output)
        self.profiles = profiles
        self.directory = directory

    def _transform(self, source: DataFrame) -> DataFrame:
        enriched = lookup_card_profile(parse_valid_transactions(source), self.profiles)
        return join_postcode_pair(enriched, self.directory, "profile").select(
            *("msg_offset", "card_id", "amount", "postcode"),
            *("ucl", "score", "profile_postcode", "profile_dt"),
            *("lat", "lon", "profile_lat", "profile_lon"),
        )


class RedeliveryDeduplicator(AppendingJob):
    """Deduplicates redelivered transactions, keeping the offset of the first delivery.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state tracks
    each transaction's minimum offset and the timestamps of the first and last batch containing it.
    A transaction is emitted only when those two timestamps are equal.
    """

    output_mode = "update"

    def _transform(self, source: DataFrame) -> DataFrame:
        return (
            parse_valid_transactions(source)
            .withColumn("batch_time", current_timestamp())
            .groupBy(PAYLOAD_FIELDS)
            .agg(
                F.min("msg_offset").alias("msg_offset"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select("msg_offset", *PAYLOAD_FIELDS)
        )


class CardBursts(AggregatingJob):
    """Tracks bursts of rapid transactions per card. A late message may merge two bursts.

    The ``bursts`` table is keyed by card and day, and each batch recomputes only the affected days.
    Bursts never shrink, so existing rows never need to be deleted.
    """

    keys = SLOT_KEY

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap_seconds: int = 60,
        min_messages: int = 3,
    ):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.min_messages = min_messages
        self.bursts = KeyedTable(spark, f"{output}/bursts", CARD_DAY_KEY)

    def result(self) -> DataFrame:
        return merge_daily_bursts(
            self.bursts.read(), self.gap_seconds, self.min_messages
        )

    def _aggregate(self, source: DataFrame) -> DataFrame:
        return aggregate_slot_totals(parse_valid_transactions(source), self.gap_seconds)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        updates = self.totals.upsert(updates)
        slots = self.totals.read()
        for key in CARD_DAY_KEY:
            slots = make_key_filter(updates, key)(slots)
        slots = slots.join(
            updates.select(CARD_DAY_KEY).distinct(), CARD_DAY_KEY, "left_semi"
        )
        self.bursts.upsert(
            find_daily_bursts(slots, self.gap_seconds, self.min_messages)
        )
        self.bursts.compact(min_changes=COMPACT_AFTER)
