"""Queries for transaction scoring and fraud analysis."""

from pyspark.sql import DataFrame, SparkSession

from swipebeat.jobs import fraud as fraud_jobs
from swipebeat.jobs.replay import ClosedLoopReplay
from swipebeat.models.fraud_forest import score_holdout_cases
from swipebeat.operators import backtest, fraud_reports
from swipebeat.operators.card_profiles import (
    compute_card_amount_stats,
    join_card_details,
    get_last_n_transactions,
)
from swipebeat.operators.messages import PAYLOAD_FIELDS
from swipebeat.operators.postcodes import with_distance
from swipebeat.operators.scoring import (
    link_to_last_locations,
    in_arrival_order,
    in_time_order,
    score_transactions,
)
from swipebeat.plans.card_inputs import CardInputs
from swipebeat.scratch import materialize, create_scratch_dir
from swipebeat.session import run_concurrently

VERDICT_COLUMNS = [
    "msg_offset",
    "card_id",
    "transaction_dt",
    "prev_postcode",
    "prev_dt",
    "km",
    "status",
    "reasons",
]


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with either its parsed fields or its reject reason."""
    messages = CardInputs(spark, data_dir).messages()
    valid, rejected = fraud_jobs.validate_messages(
        messages, create_scratch_dir(spark, "messages")
    )
    all_messages = valid.unionByName(rejected, allowMissingColumns=True)
    return all_messages.select("msg_offset", *PAYLOAD_FIELDS, "reject_reason")


def fraud_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill verdicts for all valid messages by scoring the feed in event-time order."""
    inputs = CardInputs(spark, data_dir)
    output_dir = create_scratch_dir(spark, "backfill")
    verdicts = fraud_jobs.backfill_verdicts(
        inputs.messages(), *inputs.lookups(), output_dir
    )
    return verdicts.select(VERDICT_COLUMNS)


def verdict_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose verdict reasons differ between arrival order and event-time order."""
    inputs = CardInputs(spark, data_dir)
    transactions = inputs.stored_transactions()
    lookups = inputs.lookups()
    return fraud_reports.diff_verdicts(
        live=score_transactions(in_arrival_order(transactions), *lookups),
        backfill=score_transactions(in_time_order(transactions), *lookups),
    )


def verdict_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each live verdict with its transaction and profile values serialized as JSON."""
    inputs = CardInputs(spark, data_dir)
    verdicts = inputs.verdicts(*inputs.lookups())
    return fraud_jobs.export_verdicts(
        verdicts, f"{create_scratch_dir(spark, 'export')}/verdicts"
    )


def fraud_closed_loop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and score the feed, refreshing profiles from earlier verdicts every four hours."""
    inputs = CardInputs(spark, data_dir)
    replay = ClosedLoopReplay(
        inputs.holders(), inputs.directory(), create_scratch_dir(spark, "replay")
    )
    verdicts = replay.run(inputs.transactions(), inputs.history())
    return verdicts.select(
        "msg_offset", "card_id", "period_start", "ucl", "status", "reasons"
    )


def fraud_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live verdicts, blocked amounts and fraud reasons by day and state."""
    inputs = CardInputs(spark, data_dir)
    profiles, directory = inputs.lookups()
    return fraud_reports.build_daily_report(
        inputs.verdicts(profiles, directory), directory
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blocked transaction counts, card counts and amounts per threshold combination."""
    inputs = CardInputs(spark, data_dir)
    stats = compute_card_amount_stats(get_last_n_transactions(inputs.history()))
    details = join_card_details(stats, inputs.members(), inputs.scores())
    cards, directory = run_concurrently(
        spark,
        lambda: materialize(details.select(*stats.columns, "score")),
        inputs.directory,
    )
    linked = link_to_last_locations(in_time_order(inputs.stored_transactions()), cards)
    return fraud_reports.sweep_thresholds(with_distance(linked, directory))


def fraud_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fraud rules, individually and combined, against the recorded statuses."""
    return backtest.evaluate_rules(_load_labelled_cases(CardInputs(spark, data_dir)))


def fraud_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud probability for later transactions with a forest trained on earlier ones."""
    return score_holdout_cases(_load_labelled_cases(CardInputs(spark, data_dir)))


def terminal_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten terminals per state by distinct cards with fraudulent transactions."""
    inputs = CardInputs(spark, data_dir)
    return fraud_reports.rank_terminals(inputs.history(), inputs.directory())


def fraud_card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards linked by fraud at the same terminal on the same day."""
    return fraud_reports.find_card_rings(CardInputs(spark, data_dir).history())


def _load_labelled_cases(inputs: CardInputs) -> DataFrame:
    return backtest.build_labelled_cases(
        inputs.stored_history(), inputs.holders(), inputs.directory()
    )
