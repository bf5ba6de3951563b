"""Replay a stored feed with periodic profile refreshes, so earlier verdicts affect later limits.

Periods must be scored sequentially, so everything that does not depend on a verdict is
precomputed: each message's predecessor, and how long each history row stays valid. Scoring a
period then reads only its own messages and the *limit inputs* (the few genuine rows per card that
can still affect a limit), avoiding a full history scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, unix_seconds

from swipebeat.functions.dates import period_start
from swipebeat.functions.rules import REFRESH_SECONDS, FraudRules, LimitPolicy
from swipebeat.operators.card_profiles import compute_card_limits
from swipebeat.operators.history import (
    HISTORY_KEY,
    HISTORY_VALUE_COLUMNS,
    filter_genuine,
    history_from_verdicts,
)
from swipebeat.operators.keyed import prepare_skew_join_lookup
from swipebeat.operators.ranking import top_n_per_group
from swipebeat.operators.scoring import in_arrival_order, score_transactions
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources.tables import BatchPartitionedTable, KeyedTable, SnapshotTable

# Schema of the limit inputs. ``stands_until`` is a row's inclusive valid-until bound: the start of
# the last period whose refresh still includes the row.
_BASIS_COLUMNS = [*HISTORY_KEY, *HISTORY_VALUE_COLUMNS, "stands_until"]
_MAX_VALID_UNTIL = 2**63 - 1
_PERIODS_BETWEEN_TRIMS = 12


class ClosedLoopReplay:
    """A resumable replay that writes to ``output``. A rerun starts at the first unscored period.

    Attributes:
        verdicts: The scored messages, partitioned by period.
        history: The initial history with all verdicts upserted into it.
    """

    def __init__(
        self,
        cardholders: DataFrame,
        directory: DataFrame,
        output: str,
        policy: LimitPolicy = LimitPolicy(),
        rules: FraudRules = FraudRules(),
        refresh_seconds: int = REFRESH_SECONDS,
    ):
        self.spark = cardholders.sparkSession
        self.policy = policy
        self.rules = rules
        self.refresh_seconds = refresh_seconds
        self.verdicts = BatchPartitionedTable(
            self.spark, f"{output}/verdicts", "period"
        )
        self.history = KeyedTable(self.spark, f"{output}/history", HISTORY_KEY)
        self._feed = SnapshotTable(
            self.spark, f"{output}/feed", partition_by=("period_start",)
        )
        self._scores = materialize(cardholders.select("card_id", "score"))
        self._directory = directory

    def run(self, transactions: DataFrame, history: DataFrame) -> DataFrame:
        """Score ``transactions`` starting from ``history``, then store and return the verdicts."""
        feed, limit_inputs, periods = self._prepare(transactions, history)
        for chunk_start in range(0, len(periods), _PERIODS_BETWEEN_TRIMS):
            if chunk_start:
                previous_chunk = periods[
                    chunk_start - _PERIODS_BETWEEN_TRIMS : chunk_start
                ]
                limit_inputs = self._trim(
                    self._with_verdicts(limit_inputs, previous_chunk)
                )
            chunk = periods[chunk_start : chunk_start + _PERIODS_BETWEEN_TRIMS]
            for i, period in enumerate(chunk):
                if not self.verdicts.has(period):
                    self._score_period(
                        feed, self._with_verdicts(limit_inputs, chunk[:i]), period
                    )

        verdicts = self.verdicts.read(*periods)
        latest_verdicts = verdicts.filter(col("stands_until") == _MAX_VALID_UNTIL)
        self.history.upsert(history_from_verdicts(latest_verdicts))
        return verdicts.drop("period", "stands_until")

    def _prepare(
        self, transactions: DataFrame, history: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return the sequenced, period-partitioned feed, initial limit inputs and sorted periods."""
        period = period_start(unix_seconds("received_at"), self.refresh_seconds)
        messages, stored_history = run_concurrently(
            self.spark,
            lambda: materialize(transactions.withColumn("period_start", period)),
            lambda: (
                self.history.read()
                if self.history.exists()
                else self.history.upsert(history)
            ),
        )
        writes = materialize(_resolve_history_writes(messages))
        validity_by_offset = writes.select("msg_offset", "stands_until")
        feed = in_arrival_order(messages, "period_start").join(
            validity_by_offset, "msg_offset", "left"
        )
        first_overwrites = writes.groupBy(HISTORY_KEY).agg(
            F.min("period_start").alias("stands_until")
        )
        history_with_validity = stored_history.join(
            first_overwrites, HISTORY_KEY, "left"
        ).fillna({"stands_until": _MAX_VALID_UNTIL})
        version, limit_inputs, period_rows = run_concurrently(
            self.spark,
            lambda: self._feed.replace(feed),
            lambda: self._trim(history_with_validity),
            writes.select("period_start").distinct().collect,
        )
        # Treat an empty feed as one empty period so the output tables are still readable.
        return (
            self._feed.read(version),
            limit_inputs,
            sorted(start for (start,) in period_rows) or [0],
        )

    def _score_period(
        self, feed: DataFrame, limit_inputs: DataFrame, period: int
    ) -> None:
        messages = feed.filter(col("period_start") == period)
        cards = messages.select("card_id").distinct()
        valid_inputs = limit_inputs.filter(col("stands_until") >= period).join(
            cards, "card_id", "left_semi"
        )
        profiles = compute_card_limits(valid_inputs, self.policy).join(
            self._scores, "card_id", "left"
        )
        verdicts = score_transactions(
            messages, prepare_skew_join_lookup(profiles), self._directory, self.rules
        )
        self.verdicts.write(verdicts, period)

    def _with_verdicts(self, limit_inputs: DataFrame, periods: list[int]) -> DataFrame:
        if not periods:
            return limit_inputs
        return limit_inputs.unionByName(
            self.verdicts.read(*periods).select(_BASIS_COLUMNS)
        )

    def _trim(self, df: DataFrame) -> DataFrame:
        """Keep the latest N genuine rows per card and ``stands_until``; no others affect limits."""
        group_cols = ["card_id", "stands_until"]
        newest_first = [desc("transaction_dt")]
        n = self.policy.transactions
        latest = top_n_per_group(
            filter_genuine(df), group_cols, newest_first, n, "place"
        )
        return materialize(latest.select(_BASIS_COLUMNS))


def _resolve_history_writes(messages: DataFrame) -> DataFrame:
    """Return the last message offset per history key and period, with its valid-until bound."""
    key_window = Window.partitionBy(HISTORY_KEY).orderBy("period_start")
    return (
        messages.groupBy(*HISTORY_KEY, "period_start")
        .agg(F.max("msg_offset").alias("msg_offset"))
        .withColumn(
            "stands_until",
            lead("period_start", default=_MAX_VALID_UNTIL).over(key_window),
        )
    )
