"""Load transaction history, postcodes, members and credit scores into the card store."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from swipebeat.jobs.card_store import CardStore
from swipebeat.operators.card_profiles import MEMBER_COLUMNS
from swipebeat.operators.history import (
    validate_transaction_records,
    history_from_validated,
)
from swipebeat.operators.postcodes import (
    validate_postcode_records,
    build_postcode_directory,
)
from swipebeat.operators.validation import filter_rejected
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources import files
from swipebeat.sources.delimited import scan_csv_in_order
from swipebeat.sources.raw import POSTCODE_FIELDS, TRANSACTION_FIELDS

logger = logging.getLogger(__name__)

# Members who joined at or before this time are never imported.
INITIAL_WATERMARK = datetime(2010, 2, 2, tzinfo=UTC)


def load_transaction_history(
    store: CardStore, path: str, escaped: bool = False
) -> None:
    """Upsert transactions from the CSV files at ``path`` and quarantine invalid records."""
    raw_df = scan_csv_in_order(store.spark, path, TRANSACTION_FIELDS, escaped)
    validated_df = materialize(validate_transaction_records(raw_df))
    run_concurrently(
        store.spark,
        lambda: store.history.upsert(history_from_validated(validated_df)),
        lambda: store.quarantine("history").replace(
            filter_rejected(validated_df).drop("epoch_seconds")
        ),
    )


def load_postcode_directory(store: CardStore, path: str, escaped: bool = False) -> None:
    """Overwrite the postcode table from CSV files at ``path`` and quarantine invalid records."""
    raw_df = scan_csv_in_order(store.spark, path, POSTCODE_FIELDS, escaped)
    run_concurrently(
        store.spark,
        lambda: store.postcodes.replace(build_postcode_directory(raw_df)),
        lambda: store.quarantine("postcodes").replace(
            filter_rejected(validate_postcode_records(raw_df))
        ),
    )


def import_members(
    store: CardStore,
    source_df: DataFrame,
    initial_watermark: datetime = INITIAL_WATERMARK,
) -> int:
    """Upsert members who joined after the saved watermark and return the row count.

    The filter is pushed down to the source, which is read once. The watermark advances only after
    the rows are written. If a run fails in between, the retry upserts the same rows idempotently.
    """
    spark = store.spark
    log_dir = f"{store.members.path}/imports"
    last_run = {
        "run": 0,
        "mark_micros": round(initial_watermark.timestamp() * 1_000_000),
    }
    if run_files := files.list_names(spark, log_dir, "run-"):
        last_run = files.read_json(spark, f"{log_dir}/{run_files[-1]}")
    run_id = last_run["run"] + 1
    watermark_micros = last_run["mark_micros"]

    joined_at = col("member_joining_dt")
    new_members_df = materialize(
        source_df.filter(joined_at > timestamp_micros(lit(watermark_micros))).select(
            "card_id", *MEMBER_COLUMNS
        )
    )
    row_count, max_joined_micros = new_members_df.agg(
        count("*"), unix_micros(F.max(joined_at))
    ).first()
    if row_count or not store.members.exists():
        store.members.upsert(new_members_df.withColumn("import_run", lit(run_id)))
    run_metadata = {
        "run": run_id,
        "mark_micros": max_joined_micros if row_count else watermark_micros,
        "rows": row_count,
    }
    files.create_json_atomically(
        spark, f"{log_dir}/run-{run_id:010d}.json", run_metadata
    )
    logger.info("member import %d took %d rows", run_id, row_count)
    return row_count


def import_scores(store: CardStore, source_df: DataFrame) -> None:
    """Overwrite the credit scores table with a full load of ``source_df``."""
    store.scores.replace(source_df.select("member_id", col("score").cast("int")))
