"""Tests for fraud rules, closed-loop replay, fraud rings and the random forest model."""

from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from swipebeat.functions.rules import FraudRules
from swipebeat.jobs.replay import ClosedLoopReplay
from swipebeat.models.fraud_forest import TRAIN_BEFORE, score_holdout_cases
from swipebeat.operators.scoring import (
    in_arrival_order,
    in_time_order,
    score_transactions,
)
from swipebeat.plans import fraud
from swipebeat.plans.card_inputs import CardInputs
from tests.brute_force import ReferenceCardStore
from tests.comparing import assert_rows, collect_sorted_rows

REPLAY_COLUMNS = ["msg_offset", "card_id", "period_start", "ucl", "status", "reasons"]


def get_fraud_reasons(spark, cases, order_fn=in_arrival_order, rules=FraudRules()):
    """Score (card, amount, postcode, epoch seconds) rows and return each row's fraud reasons.

    Card profiles start at time 0 in postcode A, which is 111.19 km from postcode B.
    """
    scores = {"low": 199, "unscored": None}
    known_cards = {case[0] for case in cases} - {"new"}
    profiles_df = spark.createDataFrame(
        [(card, 100.0, scores.get(card, 200), "A", 0) for card in known_cards],
        "card_id string, ucl double, score int, postcode string, transaction_dt long",
    )
    transactions_df = spark.createDataFrame(
        [(offset << 17, *case) for offset, case in enumerate(cases)],
        "msg_offset long, card_id string, amount double, postcode string, transaction_dt long",
    )
    postcodes_df = spark.createDataFrame(
        [("A", 0.0, 0.0), ("B", 0.0, 1.0)], "postcode string, lat double, lon double"
    )
    verdicts_df = score_transactions(
        order_fn(transactions_df), profiles_df, postcodes_df, rules
    )
    rows = verdicts_df.orderBy("msg_offset").collect()
    assert all(row.status == ("FRAUD" if row.reasons else "GENUINE") for row in rows)
    return [row.reasons for row in rows]


def test_each_rule_at_its_threshold(spark):
    cases = {
        ("at limit", 100.0, "A", 3600): "",
        ("over limit", 100.01, "A", 3600): "over_ucl",
        ("low", 1.0, "A", 3600): "low_score",
        ("fast", 1.0, "B", 27): "too_fast",
        ("fast backwards", 1.0, "B", -27): "too_fast",
        ("slow enough", 1.0, "B", 28): "",
        ("same shop", 1.0, "A", 0): "",
        ("two places", 500.0, "B", 0): "over_ucl,too_fast",
        ("new", 1.0, "A", 0): "no_profile",
        ("unscored", 500.0, "nowhere", 9): "over_ucl,no_profile,unknown_postcode",
    }
    assert get_fraud_reasons(spark, cases) == list(cases.values())


def test_thresholds_are_configurable(spark):
    rules = FraudRules(min_score=201, max_km_per_second=0.25)
    assert get_fraud_reasons(spark, [("c", 1.0, "B", 400)], rules=rules) == [
        "low_score,too_fast"
    ]


def test_fraud_updates_card_location_and_ordering_determines_previous_transaction(
    spark,
):
    cases = [
        ("c", 1.0, "A", 3600),
        ("c", 1.0, "B", 3601),
        ("c", 1.0, "B", 3601),
        ("c", 1.0, "A", 3599),
    ]
    assert get_fraud_reasons(spark, cases) == ["", "too_fast", "", "too_fast"]
    assert get_fraud_reasons(spark, cases, in_time_order) == ["", "too_fast", "", ""]


def replay_sequentially(data_dir):
    reference_store = ReferenceCardStore(data_dir)
    messages_by_period = defaultdict(list)
    verdicts = []
    for message in reference_store.messages:
        period_start = int(message["received_at"].timestamp()) // 14400 * 14400
        messages_by_period[period_start].append(
            message | {"period_start": period_start}
        )
    for _, messages in sorted(messages_by_period.items()):
        for verdict in reference_store.score(messages):
            reference_store.store(verdict)
            verdicts.append(tuple(verdict[name] for name in REPLAY_COLUMNS))
    return verdicts, reference_store


def test_replay_matches_sequential_scoring(spark, medium_dir):
    expected, _ = replay_sequentially(medium_dir)
    assert_rows(fraud.fraud_closed_loop_replay(spark, medium_dir), expected)


def test_replay_resumes_after_interruption_and_persists_history(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("swipebeat.jobs.replay._PERIODS_BETWEEN_TRIMS", 2)
    inputs = CardInputs(spark, odd_dir)
    interrupted_job = ClosedLoopReplay(
        inputs.holders(), inputs.directory(), str(tmp_path)
    )
    resumed_job = ClosedLoopReplay(inputs.holders(), inputs.directory(), str(tmp_path))
    original_write = interrupted_job.verdicts.write

    def fail_after_two_periods(verdicts_df, period):
        if len(interrupted_job.verdicts.batches()) == 2:
            raise InterruptedError
        original_write(verdicts_df, period)

    monkeypatch.setattr(interrupted_job.verdicts, "write", fail_after_two_periods)
    with pytest.raises(InterruptedError):
        interrupted_job.run(inputs.transactions(), inputs.history())

    expected, reference_store = replay_sequentially(odd_dir)
    assert_rows(
        resumed_job.run(inputs.transactions(), inputs.history()).select(REPLAY_COLUMNS),
        expected,
    )
    columns = ["card_id", "transaction_dt", "amount", "status"]
    history = [
        row
        for card_history in reference_store.history.values()
        for row in card_history.values()
    ]
    assert_rows(
        resumed_job.history.read().select(columns),
        [[row[c] for c in columns] for row in history],
    )


def test_fraud_rings_match_brute_force_connected_components(spark, data_dir):
    rows = [
        row
        for card_history in ReferenceCardStore(data_dir).history.values()
        for row in card_history.values()
    ]
    fraud_rows = [
        row for row in rows if row["status"] == "FRAUD" and row["pos_id"] is not None
    ]
    cards_by_pos_day, rings = defaultdict(set), []
    for row in fraud_rows:
        cards_by_pos_day[row["pos_id"], row["transaction_dt"] // 86400].add(
            row["card_id"]
        )
    for cards in cards_by_pos_day.values():
        merged = cards.union(*(ring for ring in rings if ring & cards))
        rings = [merged, *(ring for ring in rings if not ring & cards)]
    fraud_counts = Counter(row["card_id"] for row in fraud_rows)
    expected = [
        (card, min(r), len(r), fraud_counts[card])
        for r in rings
        if len(r) > 1
        for card in r
    ]
    assert expected
    assert_rows(fraud.fraud_card_rings(spark, data_dir), expected)


def test_forest_scores_all_holdout_rows_and_meets_auc_threshold(spark, medium_dir):
    scores_df = fraud.fraud_forest_scores(spark, medium_dir).cache()
    expected = [
        (card, timestamp, row["status"])
        for card, rows in ReferenceCardStore(medium_dir).history.items()
        for timestamp, row in rows.items()
        if timestamp >= TRAIN_BEFORE.timestamp()
        and row["status"] in ("FRAUD", "GENUINE")
    ]
    assert_rows(
        scores_df.filter("fraud_probability BETWEEN 0 AND 1").drop("fraud_probability"),
        expected,
    )
    labelled_df = scores_df.withColumn(
        "label", (col("status") == "FRAUD").cast("double")
    )
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability")
    assert auc_evaluator.evaluate(labelled_df) > 0.75


def test_forest_handles_fraud_free_or_empty_training_set(spark):
    # Using an Observation makes the session unserializable, so the model must not reference it.
    spark.range(1).observe(Observation(), count("*")).collect()
    cases_df = spark.createDataFrame(
        [
            ("c", 0, "GENUINE", 1.0, 0.0, None, None),
            ("c", 2**32, "FRAUD", 1e308, 1e-9, None, None),
        ],
        "card_id string, transaction_dt long, status string, amount double, prior_ucl double, "
        "score int, km_per_second double",
    )
    assert collect_sorted_rows(score_holdout_cases(cases_df), "fraud_probability") == [
        (0.0,)
    ]
    untrained_scores_df = score_holdout_cases(cases_df.filter("transaction_dt > 0"))
    assert collect_sorted_rows(untrained_scores_df, "fraud_probability") == [(None,)]
