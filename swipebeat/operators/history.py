"""The transaction history: one row per card and second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from swipebeat.functions.dates import parse_transaction_time
from swipebeat.functions.numbers import finite_or_null
from swipebeat.functions.rules import FRAUD, GENUINE
from swipebeat.operators.columns import with_columns_evaluated_once
from swipebeat.operators.keyed import latest_per_key
from swipebeat.operators.validation import filter_accepted

HISTORY_KEY = ["card_id", "transaction_dt"]
HISTORY_VALUE_COLUMNS = ["member_id", "amount", "postcode", "pos_id", "status"]


def transaction_key(card_id: Column, epoch_seconds: Column) -> Column:
    """Build a history row's composite key as a single string, for key-value stores."""
    return concat_ws("~", card_id, epoch_seconds.cast("string"))


def validate_transaction_records(records: DataFrame) -> DataFrame:
    """Parse each raw record's timestamp into ``epoch_seconds`` and add its ``reject_reason``."""
    parsed_df = with_columns_evaluated_once(
        records, epoch_seconds=parse_transaction_time(col("transaction_dt"))
    )
    reject_reason = when(col("card_id").isNull(), "no_card").when(
        col("epoch_seconds").isNull(), "bad_date"
    )
    return parsed_df.withColumn("reject_reason", reject_reason)


def history_from_records(records: DataFrame) -> DataFrame:
    """Build history rows from raw file records, keeping the last valid line per card and second."""
    return history_from_validated(validate_transaction_records(records))


def history_from_validated(validated_df: DataFrame) -> DataFrame:
    """Build history rows from the output of ``validate_transaction_records``."""
    accepted_df = filter_accepted(validated_df).withColumns(
        {
            "transaction_dt": col("epoch_seconds"),
            "amount": finite_or_null(col("amount")),
        }
    )
    return _build_history_rows(accepted_df, order="line_no", origin="history")


def history_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """Build history rows from scored messages, keeping the highest offset per card and second."""
    return _build_history_rows(verdicts, order="msg_offset", origin="live")


def filter_genuine(history: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly GENUINE."""
    return history.filter(col("status") == GENUINE)


def filter_labelled(history: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly GENUINE or FRAUD."""
    return history.filter(col("status").isin(GENUINE, FRAUD))


def _build_history_rows(records: DataFrame, order: str, origin: str) -> DataFrame:
    # Sorting by timestamp first is cheaper: timestamps rarely tie, whereas card ids share prefixes.
    latest_df = latest_per_key(records, ["transaction_dt", "card_id"], order)
    return latest_df.select(
        *HISTORY_KEY,
        transaction_key(col("card_id"), col("transaction_dt")).alias("row_key"),
        *HISTORY_VALUE_COLUMNS,
        lit(origin).alias("origin"),
    )
