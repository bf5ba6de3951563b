"""Batch jobs for stored transaction messages: validation, backfills and exports."""

from pyspark.sql import DataFrame

from swipebeat.functions.rules import FraudRules
from swipebeat.jobs.card_store import CardStore
from swipebeat.operators.history import history_from_verdicts
from swipebeat.operators.messages import (
    accepted_transactions,
    parse_messages,
    rejected_messages,
    transaction_to_json,
)
from swipebeat.operators.scoring import in_time_order, score_transactions
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources.tables import SnapshotTable


def validate_messages(messages: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split ``messages`` into the ``transactions`` and ``quarantine`` tables and return both."""
    spark = messages.sparkSession
    transactions = SnapshotTable(spark, f"{output}/transactions")
    quarantine = SnapshotTable(spark, f"{output}/quarantine")
    parsed = materialize(parse_messages(messages))
    run_concurrently(
        spark,
        lambda: transactions.replace(accepted_transactions(parsed)),
        lambda: quarantine.replace(rejected_messages(parsed)),
    )
    return transactions.read(), quarantine.read()


def backfill_verdicts(
    messages: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    output: str,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Validate a backlog, score it in event-time order and overwrite the ``verdicts`` table."""
    transactions, _ = validate_messages(messages, output)
    verdicts = SnapshotTable(messages.sparkSession, f"{output}/verdicts")
    verdicts.replace(
        score_transactions(in_time_order(transactions), profiles, postcodes, rules)
    )
    return verdicts.read()


def merge_verdicts(store: CardStore, verdicts: DataFrame) -> None:
    """Upsert scored transactions into the history for the next profile refresh."""
    store.history.upsert(history_from_verdicts(verdicts))


def export_verdicts(verdicts: DataFrame, path: str) -> DataFrame:
    """Write verdicts as JSON Lines to a new directory and return the records read back from it."""
    records = verdicts.select(
        "msg_offset", "status", transaction_to_json().alias("txn_json")
    )
    records.write.json(path)
    return verdicts.sparkSession.read.schema(records.schema).json(path)
