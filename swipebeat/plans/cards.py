"""Queries on the transaction history and the card profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from swipebeat.functions.dates import period_start
from swipebeat.functions.rules import REFRESH_SECONDS
from swipebeat.jobs import card_profiles as profile_jobs
from swipebeat.jobs.card_store import CardStore
from swipebeat.jobs.fraud import merge_verdicts
from swipebeat.operators import backtest
from swipebeat.operators.audit import audit_card_inputs
from swipebeat.operators.card_profiles import (
    compute_card_limits,
    build_card_profiles,
    diff_profiles,
)
from swipebeat.operators.history import HISTORY_KEY, HISTORY_VALUE_COLUMNS
from swipebeat.operators.sketches import estimate_amount_quantiles
from swipebeat.plans.card_inputs import CardInputs
from swipebeat.scratch import materialize


def card_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build card profiles: spending limit, last genuine location and time, credit score and member."""
    store = CardInputs(spark, data_dir).loaded_store()
    return store.profiles.read(profile_jobs.build_profiles(store))


def card_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feed, run one refresh cycle and return the published profiles."""
    inputs = CardInputs(spark, data_dir)
    store, _ = _build_scored_store(inputs)
    version = profile_jobs.refresh_card_profiles(
        store, inputs.members(), inputs.scores()
    )
    return store.profiles.read(version)


def card_profile_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles after refreshing only the changed cards in each four-hour feed period."""
    inputs = CardInputs(spark, data_dir)
    store = inputs.loaded_store()
    profiles = store.profiles.read(profile_jobs.build_profiles(store))
    period = period_start(unix_seconds("received_at"), REFRESH_SECONDS).alias("period")
    scored = inputs.verdicts(profiles, store.postcodes.read()).select("*", period)
    updates = scored.select(
        "msg_offset", *HISTORY_KEY, *HISTORY_VALUE_COLUMNS, "period"
    )
    verdicts = materialize(updates, partition_by="period")
    for (start,) in sorted(verdicts.select("period").distinct().collect()):
        merge_verdicts(store, verdicts.filter(col("period") == start))
        profile_jobs.rebuild_changed_profiles(store, start)
    profile_jobs.count_stale_profiles(store)
    empty_profiles = profiles.limit(0).withColumn(
        "rebuilt_period", lit(None).cast("bigint")
    )
    return empty_profiles.unionByName(store.profiles.read(), allowMissingColumns=True)


def profile_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that a post-feed refresh removes or gives a new limit or last location."""
    store, old_profiles = _build_scored_store(CardInputs(spark, data_dir))
    return diff_profiles(old_profiles, compute_card_limits(store.history.read()))


def recent_genuine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of each card's ten most recent genuine transactions."""
    inputs = CardInputs(spark, data_dir)
    store = inputs.empty_store()
    store.history.upsert(inputs.history())
    return store.recent.read(profile_jobs.publish_recent_transactions(store))


def card_details_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each card's amount statistics, last transaction and holder as delimited text and reload."""
    store = CardInputs(spark, data_dir).loaded_store()
    return store.details.read(profile_jobs.stage_card_details(store))


def history_upsert_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored feed into the history and return the result with each row's source."""
    store, _ = _build_scored_store(CardInputs(spark, data_dir))
    return store.history.read().drop("row_key")


def profile_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles after updating each card's last location and time from the feed."""
    inputs = CardInputs(spark, data_dir)
    store = inputs.empty_store()
    store.profiles.replace(
        build_card_profiles(inputs.history(), inputs.members(), inputs.scores())
    )
    return store.profiles.read(
        profile_jobs.update_profile_locations(store, inputs.transactions())
    )


def transaction_travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and implied speed between a card's consecutive transactions."""
    inputs = CardInputs(spark, data_dir)
    return backtest.build_travel_legs(inputs.stored_history(), inputs.directory())


def spending_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical transaction with its card's prior limit and an over-limit flag."""
    with_limits = backtest.with_prior_limit(
        CardInputs(spark, data_dir).stored_history()
    )
    return with_limits.select(
        *HISTORY_KEY, "amount", "prior_count", "prior_ucl", "over_limit"
    )


def card_limit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each card's limit and last location versions under a four-hourly refresh."""
    return backtest.build_limit_versions(CardInputs(spark, data_dir).stored_history())


def card_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the card inputs that would drop history or break scoring."""
    inputs = CardInputs(spark, data_dir)
    return audit_card_inputs(inputs.records(), inputs.holders(), inputs.directory())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount quantiles for genuine and fraudulent transactions."""
    return estimate_amount_quantiles(CardInputs(spark, data_dir).history())


def _build_scored_store(inputs: CardInputs) -> tuple[CardStore, DataFrame]:
    """Return a store whose history includes the scored feed, and the profiles used for scoring."""
    store = inputs.empty_store()
    profiles, directory = inputs.lookups(store.history.upsert(inputs.history()))
    merge_verdicts(store, inputs.verdicts(profiles, directory))
    return store, profiles
