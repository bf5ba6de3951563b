"""Streaming job that maintains a rolling spending limit for each card."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from swipebeat.functions.rules import LimitPolicy
from swipebeat.operators.keyed import make_key_filter
from swipebeat.operators.messages import parse_valid_transactions
from swipebeat.operators.rolling_limit import roll_limits, get_initial_amounts
from swipebeat.scratch import cached
from swipebeat.sources.tables import BatchPartitionedTable, KeyedTable
from swipebeat.streaming.base import COMPACT_AFTER, StreamJob


class RollingLimit(StreamJob):
    """Checks each transaction against a limit computed from the card's recent accepted amounts.

    The initial amounts are seeded from ``history``.

    Attributes:
        checks: Each transaction with the limit it was checked against.
        lists: Each card's most recent accepted ``amounts``, persisted as state across batches.
    """

    def __init__(
        self, history: DataFrame, output: str, policy: LimitPolicy = LimitPolicy()
    ):
        super().__init__(history.sparkSession, output)
        self.history = history
        self.policy = policy
        self.checks = BatchPartitionedTable(self.spark, f"{output}/checks")
        self.lists = KeyedTable(
            self.spark, f"{output}/lists", ["card_id"], for_lookups=True
        )

    def result(self) -> DataFrame:
        return self.checks.read().select(
            "msg_offset", "card_id", "amount", "ucl", "over_limit"
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        if not self.lists.exists():
            self.lists.upsert(
                get_initial_amounts(self.history, self.policy).orderBy("card_id")
            )
        return parse_valid_transactions(source).writeStream.foreachBatch(
            self._handle_batch
        )

    def _handle_batch(self, transactions: DataFrame, batch_id: int) -> None:
        # Don't recompute checks on replay: ``lists`` may already include this batch's updates.
        if not self.checks.has(batch_id):
            with cached(transactions):
                recent_amounts = make_key_filter(transactions, "card_id")(
                    self.lists.read()
                )
                self.checks.write(
                    roll_limits(transactions, recent_amounts, self.policy), batch_id
                )
        self.lists.upsert(
            self.checks.read(batch_id).select("card_id", "amounts").dropna()
        )
        self.lists.compact(min_changes=COMPACT_AFTER)
