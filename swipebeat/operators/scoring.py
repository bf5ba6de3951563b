"""Fraud scoring of typed transactions, shared by the live stream, backfills and replays.

Each transaction is compared with the card's previous one regardless of that one's verdict, so all
verdicts can be computed in parallel rather than sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    shiftright,
    struct,
    when,
)

from swipebeat.functions.dates import period_number
from swipebeat.functions.rules import (
    FRAUD,
    GENUINE,
    FraudRules,
    rule_low_score,
    rule_over_ucl,
    rule_too_fast,
)
from swipebeat.operators.columns import select_and_rename
from swipebeat.operators.postcodes import with_distance
from swipebeat.operators.sequences import NearestValues, with_nearest_values

REASONS = ["over_ucl", "low_score", "too_fast", "no_profile", "unknown_postcode"]

# Offsets are unique, so a slice holds at most 2**18 of a card's messages.
_OFFSET_SLICE_BITS = 18
_TIME_SLICE_SECONDS = 600


def previous_location_lookups() -> dict[str, NearestValues]:
    """Return the ``with_nearest_values`` lookups required by ``with_previous_location``."""
    return {"_places": NearestValues(struct("postcode", "transaction_dt"))}


def with_previous_location(df: DataFrame) -> DataFrame:
    """Unpack the result of ``previous_location_lookups`` into ``prev_postcode`` and ``prev_dt``."""
    location = get("_places", 0)
    prev_cols = {
        "prev_postcode": location["postcode"],
        "prev_dt": location["transaction_dt"],
    }
    return df.withColumns(prev_cols).drop("_places")


def in_arrival_order(transactions: DataFrame, *within: str) -> DataFrame:
    """Link materialized transactions to the card's previous one by offset, per ``within`` group."""
    keys = ["card_id", *within]
    slices = [_offset_slice()]
    with_lookups = with_nearest_values(
        transactions, keys, ["msg_offset"], slices, previous_location_lookups()
    )
    return with_previous_location(with_lookups)


def in_time_order(transactions: DataFrame) -> DataFrame:
    """Link materialized transactions to the card's previous one by event time, then by offset."""
    slices = [
        period_number(col("transaction_dt"), _TIME_SLICE_SECONDS),
        # A burst of redeliveries shares one timestamp, so each second is split further by offset.
        struct("transaction_dt", _offset_slice().alias("offsets")),
    ]
    order_by = ["transaction_dt", "msg_offset"]
    return with_previous_location(
        with_nearest_values(
            transactions, ["card_id"], order_by, slices, previous_location_lookups()
        )
    )


def link_to_last_locations(linked: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill in the previous postcode and time of each card's first transaction from ``locations``.

    The other columns of ``locations``, which has one row per card, are added to all transactions.
    """
    last_locations = locations.withColumnsRenamed(
        {"postcode": "_postcode", "transaction_dt": "_dt"}
    )
    is_first = col("prev_dt").isNull()
    prev_cols = {
        "prev_postcode": when(is_first, col("_postcode")).otherwise(
            col("prev_postcode")
        ),
        "prev_dt": coalesce("prev_dt", "_dt"),
    }
    return (
        linked.join(last_locations, "card_id", "left")
        .withColumns(prev_cols)
        .drop("_postcode", "_dt")
    )


def lookup_card_profile(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the card's ``ucl``, ``score``, ``profile_postcode`` and ``profile_dt``."""
    passthrough_cols = {name: name for name in ("card_id", "ucl", "score")}
    renamed_cols = {"postcode": "profile_postcode", "transaction_dt": "profile_dt"}
    return transactions.join(
        select_and_rename(profiles, passthrough_cols | renamed_cols), "card_id", "left"
    )


def with_fraud_verdict(df: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Add ``reasons`` and ``status``: FRAUD if a rule fires or cannot be checked, else GENUINE."""
    elapsed_seconds = col("transaction_dt") - col("prev_dt")
    prev_postcode_unknown = col("prev_dt").isNotNull() & col("prev_lat").isNull()
    conditions = {
        "over_ucl": rule_over_ucl(col("amount"), col("ucl")),
        "low_score": rule_low_score(col("score"), rules.min_score),
        "too_fast": rule_too_fast(col("km"), elapsed_seconds, rules.max_km_per_second),
        "no_profile": col("score").isNull() | col("ucl").isNull(),
        "unknown_postcode": col("lat").isNull() | prev_postcode_unknown,
    }
    reasons = concat_ws(",", *(when(conditions[reason], reason) for reason in REASONS))
    status = when(col("reasons") == "", GENUINE).otherwise(FRAUD)
    return df.withColumn("reasons", reasons).withColumn("status", status)


def score_transactions(
    linked: DataFrame,
    profiles: DataFrame,
    directory: DataFrame,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Apply the fraud rules to transactions linked by ``in_arrival_order`` or ``in_time_order``.

    A transaction without a previous one is compared with the location and time in the card's profile.
    The joins have no hints: Spark broadcasts a small side automatically, and otherwise splits the
    skewed partition of a hot card or postcode at run time.
    """
    lookup = profiles.select("card_id", "ucl", "score", "postcode", "transaction_dt")
    verdicts = with_fraud_verdict(
        with_distance(link_to_last_locations(linked, lookup), directory), rules
    )
    return verdicts.select(*linked.columns, "ucl", "score", "km", "status", "reasons")


def _offset_slice() -> Column:
    return shiftright("msg_offset", _OFFSET_SLICE_BITS)
