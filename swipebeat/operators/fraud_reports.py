"""Reports for the fraud team, built from verdicts and the transaction history."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    split,
    struct,
    when,
)

from swipebeat.functions.dates import epoch_seconds_to_date
from swipebeat.functions.rules import (
    FRAUD,
    fires,
    rule_low_score,
    rule_over_ucl,
    rule_too_fast,
    upper_control_limit,
)
from swipebeat.operators.columns import create_literal_df
from swipebeat.operators.graph import connected_components
from swipebeat.operators.ranking import top_n_per_group
from swipebeat.operators.scoring import REASONS
from swipebeat.scratch import materialize


def build_daily_report(verdicts: DataFrame, postcode_df: DataFrame) -> DataFrame:
    """Aggregate verdicts, blocked amounts and reasons by date and state (null if unknown)."""
    is_fraud = col("status") == FRAUD
    reasons = split("reasons", ",")
    return (
        verdicts.join(postcode_df.select("postcode", "state_name"), "postcode", "left")
        .groupBy(
            epoch_seconds_to_date(col("transaction_dt")).alias("txn_date"), "state_name"
        )
        .agg(
            count("*").alias("messages"),
            count_if(is_fraud).alias("frauds"),
            count_distinct(when(is_fraud, col("card_id"))).alias("fraud_cards"),
            F.sum(when(is_fraud, col("amount")).otherwise(0.0)).alias("fraud_amount"),
            *(
                count_if(array_contains(reasons, reason)).alias(reason)
                for reason in REASONS
            ),
        )
    )


def diff_verdicts(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Return messages whose live and backfill reasons differ for one feed, with both verdicts."""

    def prefix_verdict_columns(prefix: str) -> list[Column]:
        return [
            col(column).alias(f"{prefix}_{column}") for column in ("status", "reasons")
        ]

    return (
        live.select(
            "msg_offset", "card_id", "transaction_dt", *prefix_verdict_columns("live")
        )
        .join(
            backfill.select("msg_offset", *prefix_verdict_columns("backfill")),
            "msg_offset",
        )
        .filter(col("live_reasons") != col("backfill_reasons"))
    )


def sweep_thresholds(
    cases: DataFrame,
    sigmas: Sequence[int] = (2, 3, 4),
    min_scores: Sequence[int] = (150, 200, 250),
    max_kmhs: Sequence[int] = (900, 3600, 14400),
) -> DataFrame:
    """Compute the transactions, cards and amount that each threshold combination would block.

    ``cases`` are transactions with ``prev_dt``, ``km`` and their card's ``moving_average``,
    ``std_dev`` and ``score``. They are pre-aggregated by card and violated thresholds before being
    exploded across the combinations.
    """
    threshold_columns = ["sigmas", "min_score", "max_kmh"]
    gap_seconds = col("transaction_dt") - col("prev_dt")
    limits = [
        upper_control_limit(col("moving_average"), col("std_dev"), s) for s in sigmas
    ]
    violations = {
        "over": [rule_over_ucl(col("amount"), limit) for limit in limits],
        "low": [rule_low_score(col("score"), min_score) for min_score in min_scores],
        "fast": [rule_too_fast(col("km"), gap_seconds, kmh / 3600) for kmh in max_kmhs],
    }
    combinations = [
        struct(
            lit(sigma).alias("sigmas"),
            lit(min_score).alias("min_score"),
            lit(kmh).alias("max_kmh"),
            (col("over")[i] | col("low")[j] | col("fast")[k]).alias("blocks"),
        )
        for (i, sigma), (j, min_score), (k, kmh) in product(
            enumerate(sigmas), enumerate(min_scores), enumerate(max_kmhs)
        )
    ]
    blocked_totals = (
        cases.withColumns(
            {
                name: array(*map(fires, conditions))
                for name, conditions in violations.items()
            }
        )
        .groupBy("card_id", *violations)
        .agg(count("*").alias("cases"), F.sum("amount").alias("amount"))
        .select("card_id", "cases", "amount", inline(array(*combinations)))
        .filter("blocks")
        .groupBy(*threshold_columns)
        .agg(
            F.sum("cases").alias("blocked"),
            count_distinct("card_id").alias("blocked_cards"),
            F.sum("amount").alias("blocked_amount"),
        )
    )
    grid = create_literal_df(
        cases.sparkSession,
        threshold_columns,
        list(product(sigmas, min_scores, max_kmhs)),
    )
    return grid.join(blocked_totals, threshold_columns, "left").fillna(0)


def rank_terminals(
    history: DataFrame, postcode_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` terminals per state by number of cards with a fraudulent transaction."""
    is_fraud = col("status") == FRAUD
    terminal_stats = (
        history.join(postcode_df.select("postcode", "state_name"), "postcode")
        .filter(col("pos_id").isNotNull() & col("state_name").isNotNull())
        .groupBy("state_name", "pos_id")
        .agg(
            count("*").alias("transactions"),
            count_if(is_fraud).alias("frauds"),
            count_distinct(when(is_fraud, col("card_id"))).alias("fraud_cards"),
        )
        .filter(col("frauds") > 0)
    )
    order = [desc("fraud_cards"), desc("frauds"), "pos_id"]
    return top_n_per_group(terminal_stats, ["state_name"], order, n, "place").select(
        "state_name",
        "place",
        "pos_id",
        "transactions",
        "frauds",
        "fraud_cards",
        (col("frauds") / col("transactions")).alias("fraud_rate"),
    )


def find_card_rings(history: DataFrame) -> DataFrame:
    """Find cards linked, directly or transitively, by fraud at the same terminal on the same day.

    Each card is linked only to the minimum card id for its terminal and day. This gives the same
    connected components as linking every pair, with one edge per card, terminal and day.
    """
    fraud_visits = materialize(
        history.filter((col("status") == FRAUD) & col("pos_id").isNotNull())
        .groupBy(
            "pos_id",
            epoch_seconds_to_date(col("transaction_dt")).alias("day"),
            "card_id",
        )
        .agg(count("*").alias("frauds"))
    )
    hub_cards = materialize(
        fraud_visits.groupBy("pos_id", "day")
        .agg(F.min("card_id").alias("a"), count("*").alias("cards"))
        .filter(col("cards") > 1)
    )
    edges = fraud_visits.join(hub_cards, ["pos_id", "day"]).select(
        "a", col("card_id").alias("b")
    )
    card_components = materialize(
        connected_components(edges).withColumnRenamed("node", "card_id")
    )
    rings = materialize(
        card_components.groupBy("component").agg(
            F.min("card_id").alias("ring_id"), count("*").alias("ring_cards")
        )
    )
    fraud_counts = fraud_visits.groupBy("card_id").agg(F.sum("frauds").alias("frauds"))
    return (
        card_components.join(rings, "component")
        .join(fraud_counts, "card_id")
        .select("card_id", "ring_id", "ring_cards", "frauds")
    )
