"""Streaming fraud scoring."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from swipebeat.functions.rules import FraudRules
from swipebeat.jobs.card_store import CardStore
from swipebeat.jobs.fraud import merge_verdicts
from swipebeat.operators.card_profiles import get_last_locations
from swipebeat.operators.keyed import (
    prepare_skew_join_lookup,
    make_key_filter,
    upsert_columns,
)
from swipebeat.operators.messages import (
    accepted_transactions,
    parse_messages,
    rejected_messages,
    transaction_to_json,
)
from swipebeat.operators.scoring import in_arrival_order, score_transactions
from swipebeat.scratch import cached
from swipebeat.session import run_concurrently
from swipebeat.sources.tables import BatchPartitionedTable, KeyedTable, TableVersion
from swipebeat.streaming.base import COMPACT_AFTER, StreamJob

logger = logging.getLogger(__name__)


class FraudScoring(StreamJob):
    """Scores each incoming transaction and upserts it into the store's transaction history.

    Every batch uses the profile version that is current when it starts, so a refresh takes effect
    without a restart. A refresh also resets each card to its last genuine location, so locations
    recorded under older profile versions are ignored.

    Locations are stored in the ``last_seen`` table rather than in Spark's state store. A stateful
    operator would send all messages for a hot card through a single task; using a table lets a
    batch be scored with the same parallel plan as a backfill.

    Attributes:
        verdicts: The scored transactions, with the ``profile_version`` used to score them.
        rejects: The invalid messages, with their raw text and rejection reason.
        batch_sizes: The number of raw ``messages`` in each batch and how many were ``rejected``.
    """

    def __init__(
        self,
        store: CardStore,
        output: str,
        rules: FraudRules = FraudRules(),
        echo_rows: int = 0,
    ):
        super().__init__(store.spark, output)
        self.store = store
        self.rules = rules
        self.echo_rows = echo_rows
        self.verdicts = BatchPartitionedTable(self.spark, f"{output}/verdicts")
        self.rejects = BatchPartitionedTable(self.spark, f"{output}/rejects")
        self.batch_sizes = BatchPartitionedTable(self.spark, f"{output}/batch_sizes")
        self.last_seen = KeyedTable(
            self.spark, f"{output}/last_seen", ["card_id"], for_lookups=True
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return parse_messages(source).writeStream.foreachBatch(self._handle_batch)

    def _handle_batch(self, parsed: DataFrame, batch_id: int) -> None:
        count_exprs = [
            count("*").alias("messages"),
            count("reject_reason").alias("rejected"),
        ]
        with cached(parsed):
            # Run this write first to populate the cache. Concurrent jobs on a cold cache would each
            # read and parse the same messages on different executors.
            self.batch_sizes.write(parsed.agg(*count_exprs), batch_id)
            run_concurrently(
                self.spark,
                lambda: self.rejects.write(rejected_messages(parsed), batch_id),
                lambda: self._store_verdicts(accepted_transactions(parsed), batch_id),
            )
        verdicts = self.verdicts.read(batch_id)
        run_concurrently(
            self.spark,
            lambda: self.last_seen.upsert(
                get_last_locations(verdicts, "profile_version")
            ),
            lambda: merge_verdicts(self.store, verdicts),
        )
        self.last_seen.compact(min_changes=COMPACT_AFTER)
        if self.echo_rows:
            preview = verdicts.select(
                transaction_to_json().alias("transaction"), "status"
            )
            preview.show(self.echo_rows, truncate=False)

    def _store_verdicts(self, transactions: DataFrame, batch_id: int) -> None:
        # Don't rescore on replay: ``last_seen`` may already include this batch's updates.
        if self.verdicts.has(batch_id):
            return
        version = self.store.profiles.current()
        profiles = self._live_profiles(transactions, version)
        postcodes = self.store.postcodes.read()
        scored = score_transactions(
            in_arrival_order(transactions), profiles, postcodes, self.rules
        )
        self.verdicts.write(
            scored.withColumn("profile_version", lit(version.number)), batch_id
        )
        logger.info("scored batch %d with profile version %d", batch_id, version.number)

    def _live_profiles(
        self, transactions: DataFrame, version: TableVersion
    ) -> DataFrame:
        """Return the batch's card profiles, updated with the last locations seen under ``version``.

        Both tables are sorted by card ID and filtered first, so a small batch scans little data.
        """
        filter_by_card = make_key_filter(transactions, "card_id")
        profiles = filter_by_card(self.store.profiles.read(version))
        if self.last_seen.exists():
            locations = filter_by_card(self.last_seen.read())
            locations = locations.filter(col("profile_version") == version.number)
            profiles = upsert_columns(
                profiles, locations.drop("profile_version"), ["card_id"]
            )
        return prepare_skew_join_lookup(profiles)
