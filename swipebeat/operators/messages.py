"""Parse JSON transaction messages into typed columns and serialize scored transactions to JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    greatest,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    when,
)

from swipebeat.functions import json_text
from swipebeat.functions.dates import format_transaction_time, parse_transaction_time
from swipebeat.functions.numbers import finite_or_null, parse_decimal
from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.operators.validation import filter_accepted, filter_rejected

PAYLOAD_FIELDS = [
    "card_id",
    "member_id",
    "amount",
    "postcode",
    "pos_id",
    "transaction_dt",
]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into six typed fields; invalid rows keep it and get a ``reject_reason``.

    The reason is the first match among ``bad_envelope`` (no offset from the source), ``bad_json``,
    ``unknown_key`` (prevents a message from injecting its own score or limit), ``bad_field``
    (missing, null or nested), ``bad_amount`` and ``bad_date``. IDs may be quoted or unquoted and
    are parsed without loss of precision. Also supports streaming DataFrames.
    """
    payload = col("payload")
    members = col("_members")
    raw_values = {name: col("_texts")[name] for name in PAYLOAD_FIELDS}
    values = raw_values | {"amount": col("_amount"), "transaction_dt": col("_seconds")}
    has_missing_field = greatest(
        *(raw_value.isNull() for raw_value in raw_values.values())
    )
    schema_mismatch = has_missing_field | (size(members) > len(PAYLOAD_FIELDS))
    unknown_keys = array_except(map_keys(members), lit(PAYLOAD_FIELDS))
    reason = (
        when(col("msg_offset").isNull(), "bad_envelope")
        .when(members.isNull(), "bad_json")
        .when(schema_mismatch & (size(unknown_keys) > 0), "unknown_key")
        .when(
            has_missing_field | json_text.has_nested_values(payload, raw_values),
            "bad_field",
        )
        .when(values["amount"].isNull(), "bad_amount")
        .when(values["transaction_dt"].isNull(), "bad_date")
    )
    extracted = (
        messages.withColumn("_items", json_text.parse_json_items(payload))
        .withColumn("_members", json_text.extract_single_object(col("_items"), payload))
        .withColumn("_texts", json_text.extract_last_values(members, PAYLOAD_FIELDS))
    )
    typed = with_columns_evaluated_once(
        extracted,
        _amount=finite_or_null(parse_decimal(raw_values["amount"])),
        _seconds=parse_transaction_time(raw_values["transaction_dt"]),
    )
    is_valid = col("reject_reason").isNull()
    validated = with_columns_evaluated_once(typed, reject_reason=reason)
    return validated.withColumn("payload", when(~is_valid, payload)).select(
        *messages.columns,
        *(when(is_valid, value).alias(name) for name, value in values.items()),
        "reject_reason",
    )


def accepted_transactions(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed messages without their raw payload."""
    return filter_accepted(parsed).drop("payload")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the invalid parsed messages with their raw payload and reject reason."""
    return filter_rejected(parsed).drop(*PAYLOAD_FIELDS)


def parse_valid_transactions(messages: DataFrame) -> DataFrame:
    """Parse raw ``messages`` into typed transactions, dropping invalid ones."""
    return accepted_transactions(parse_messages(messages))


def transaction_to_json() -> Column:
    """Serialize a scored transaction and the profile values used to score it as one JSON line."""
    document = struct(
        "card_id",
        "member_id",
        "amount",
        "postcode",
        "pos_id",
        format_transaction_time(col("transaction_dt")).alias("transaction_dt"),
        "ucl",
        "score",
        col("prev_postcode").alias("last_postcode"),
        col("prev_dt").cast("string").alias("last_transaction_dt"),
    )
    return to_json(document, {"ignoreNullFields": "false"})
