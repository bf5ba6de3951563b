"""Data quality checks on the card inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from swipebeat.functions.rules import FRAUD, GENUINE, fires
from swipebeat.operators.history import validate_transaction_records
from swipebeat.scratch import materialize


def audit_card_inputs(
    records: DataFrame, cardholders: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Count, per check, the rows checked and those that would lose history or fail scoring.

    The raw ``records`` are read once and aggregated by card and member; all checks reuse that
    summary.
    """
    summary = materialize(_summarize_by_card(records, postcodes))
    registered_cards = cardholders.select(
        "card_id", struct("member_id").alias("holder")
    )
    cards_with_profile = (
        summary.filter("has_genuine").select("card_id", "has_genuine").distinct()
    )

    def sum_or_zero(column: str, condition: Column | None = None) -> Column:
        value = col(column) if condition is None else when(condition, col(column))
        return coalesce(F.sum(value), lit(0))

    line_count = sum_or_zero("lines")
    valid_count = sum_or_zero("usable_lines")
    row_count = sum_or_zero("rows")
    transaction_checks = _aggregate_checks(
        summary.join(registered_cards, "card_id", "left"),
        rejected=(line_count, line_count - valid_count),
        replaced=(line_count, valid_count - row_count),
        odd_status=(row_count, sum_or_zero("odd_statuses")),
        unknown_card=(row_count, sum_or_zero("rows", col("holder").isNull())),
        member_mismatch=(
            row_count,
            sum_or_zero("rows", col("member_id") != col("holder.member_id")),
        ),
        unknown_postcode=(row_count, sum_or_zero("unknown_postcodes")),
    )
    member_checks = _aggregate_checks(
        cardholders.join(cards_with_profile, "card_id", "left"),
        no_score=(count("*"), count_if(col("score").isNull())),
        no_profile=(count("*"), count_if(col("has_genuine").isNull())),
    )
    return transaction_checks.unionByName(member_checks)


def _summarize_by_card(records: DataFrame, postcodes: DataFrame) -> DataFrame:
    checked_columns = ("member_id", "postcode", "status")
    latest_values = [max_by(name, "line_no").alias(name) for name in checked_columns]
    is_valid = col("reject_reason").isNull()
    status = col("status")
    return (
        validate_transaction_records(records)
        .groupBy("card_id", "epoch_seconds", "reject_reason")
        .agg(count("*").alias("lines"), *latest_values)
        .join(postcodes.select("postcode", "lat"), "postcode", "left")
        .groupBy("card_id", "member_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(is_valid, col("lines"))).alias("usable_lines"),
            count_if(is_valid).alias("rows"),
            count_if(is_valid & ~fires(status.isin(GENUINE, FRAUD))).alias(
                "odd_statuses"
            ),
            count_if(is_valid & col("lat").isNull()).alias("unknown_postcodes"),
            bool_or(is_valid & (status == GENUINE)).alias("has_genuine"),
        )
    )


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            checked.alias("checked"),
            failed.alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return df.agg(array(*check_structs).alias("checks")).select(inline("checks"))
