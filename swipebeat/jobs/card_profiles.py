"""Jobs that publish card profiles and related lookup tables."""

import logging
import time
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swipebeat.functions.rules import GENUINE, REFRESH_SECONDS, LimitPolicy
from swipebeat.jobs.card_loads import import_members, import_scores
from swipebeat.jobs.card_store import CardStore
from swipebeat.operators.card_profiles import (
    compute_card_amount_stats,
    compute_card_limits,
    build_card_profiles,
    join_card_details,
    get_last_locations,
    get_last_n_transactions,
    get_latest_genuine_rows,
    diff_profiles,
)
from swipebeat.operators.history import HISTORY_KEY
from swipebeat.operators.keyed import latest_per_key, upsert_columns
from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently
from swipebeat.sources.tables import TableVersion

logger = logging.getLogger(__name__)


def build_profiles(
    store: CardStore, policy: LimitPolicy = LimitPolicy()
) -> TableVersion:
    """Rebuild and publish all profiles from the stored history, members and scores."""
    lineage = _basis(store, policy)
    members = store.members.read()
    scores = store.scores.read()
    profiles = build_card_profiles(store.history.read(), members, scores, policy)
    version = store.profiles.replace(profiles, **lineage)
    logger.info("published card profiles, version %d", version.number)
    return version


def rebuild_changed_profiles(
    store: CardStore, period: int, policy: LimitPolicy = LimitPolicy()
) -> TableVersion:
    """Publish profiles incrementally, recomputing only the cards with new transactions.

    Recomputed cards get ``period`` as their ``rebuilt_period``. Member and score data is refreshed
    for every card. The history checkpoint is committed with the profiles, so an interrupted run
    skips no transactions. Falls back to a full rebuild if there is no current version built with
    the same ``policy``.
    """
    current_version = store.profiles.current()
    lineage = _basis(store, policy)

    def recompute_limits(history: DataFrame) -> DataFrame:
        return compute_card_limits(history, policy).withColumn(
            "rebuilt_period", lit(period).cast("long")
        )

    if (
        current_version is None
        or current_version.notes.get("policy") != lineage["policy"]
    ):
        limits = recompute_limits(store.history.read())
    else:
        changes = store.history.changed_since(current_version.notes["history_change"])
        changed_cards = materialize(changes.select("card_id").distinct())
        recent = _update_recent_transactions(
            store, policy.transactions, current_version.notes["history_change"]
        )
        recomputed = recompute_limits(
            recent.join(changed_cards, "card_id", "left_semi")
        )
        unchanged = store.profiles.read(current_version).join(
            changed_cards, "card_id", "left_anti"
        )
        limits = recomputed.unionByName(unchanged, allowMissingColumns=True).select(
            recomputed.columns
        )
    profiles = join_card_details(limits, store.members.read(), store.scores.read())
    reordered = profiles.select(
        *profiles.drop("rebuilt_period").columns, "rebuilt_period"
    )
    return store.profiles.replace(reordered, **lineage)


def count_stale_profiles(store: CardStore, policy: LimitPolicy = LimitPolicy()) -> int:
    """Count the cards a full rebuild would add, remove, or give a new limit or last location."""
    rebuilt = compute_card_limits(store.history.read(), policy)
    stale_count = diff_profiles(store.profiles.read(), rebuilt).count()
    logger.info("%d card profiles differ from a full rebuild", stale_count)
    return stale_count


def refresh_card_profiles(
    store: CardStore,
    member_source: DataFrame,
    score_source: DataFrame,
    policy: LimitPolicy = LimitPolicy(),
    incremental: bool = False,
) -> TableVersion:
    """Run one refresh cycle: import members and scores, compact the history, publish profiles.

    Profiles are published last, so a failure leaves the previous version current, and every step
    is safe to retry. The scoring stream can keep running during the refresh.
    """
    run_concurrently(
        store.spark,
        lambda: import_members(store, member_source),
        lambda: import_scores(store, score_source),
        store.history.compact,
    )
    if incremental:
        now = int(time.time())
        return rebuild_changed_profiles(store, now - now % REFRESH_SECONDS, policy)
    return build_profiles(store, policy)


def publish_recent_transactions(
    store: CardStore, n: int = LimitPolicy.transactions
) -> TableVersion:
    """Overwrite the lookup table of each card's latest ``n`` genuine transactions."""
    return store.recent.replace(get_last_n_transactions(store.history.read(), n))


def stage_card_details(
    store: CardStore, n: int = LimitPolicy.transactions
) -> TableVersion:
    """Overwrite the delimited table of per-card amount stats, last transaction and cardholder."""
    stats = compute_card_amount_stats(get_last_n_transactions(store.history.read(), n))
    details = join_card_details(stats, store.members.read(), store.scores.read())
    return store.details.replace(details)


def update_profile_locations(store: CardStore, transactions: DataFrame) -> TableVersion:
    """Upsert each card's last location and timestamp from its last message."""
    updated = upsert_columns(
        store.profiles.read(), get_last_locations(transactions), ["card_id"]
    )
    return store.profiles.replace(updated)


def _update_recent_transactions(
    store: CardStore, n: int, oldest_change: int
) -> DataFrame:
    """Incrementally update and return the stored latest ``n`` genuine transactions per card.

    New transactions are merged into the stored ones. The history is read only to backfill cards
    with a stored transaction that is no longer genuine. The table records its history checkpoint,
    so an interrupted run skips nothing. It is fully rebuilt if that checkpoint predates
    ``oldest_change``, because the changes in between may have expired.
    """
    table, history = store.limit_inputs, store.history
    version = table.current()
    metadata = {"history_change": history.last_change(), "transactions": n}

    def select_latest_genuine(df: DataFrame) -> DataFrame:
        return get_latest_genuine_rows(df, n).select(
            *HISTORY_KEY, "amount", "postcode", "status"
        )

    if (
        not version
        or version.notes["transactions"] != n
        or version.notes["history_change"] < oldest_change
    ):
        return table.read(
            table.replace(select_latest_genuine(history.read()), **metadata)
        )
    existing = table.read(version)
    changes = history.changed_since(version.notes["history_change"])
    not_genuine = changes.filter(~col("status").eqNullSafe(GENUINE))
    reclassified = existing.join(not_genuine, HISTORY_KEY, "left_semi")
    cards_to_backfill = materialize(reclassified.select("card_id").distinct())
    combined = existing.withColumn("write", lit(0)).union(
        select_latest_genuine(changes).withColumn("write", lit(1))
    )
    recent = select_latest_genuine(
        latest_per_key(combined.repartition("card_id"), HISTORY_KEY, "write")
    )
    if not cards_to_backfill.isEmpty():
        backfilled = select_latest_genuine(history.read_matching(cards_to_backfill))
        recent = recent.join(cards_to_backfill, "card_id", "left_anti").unionByName(
            backfilled
        )
    return table.read(table.replace(recent, **metadata))


def _basis(store: CardStore, policy: LimitPolicy) -> dict[str, Any]:
    """Return the history checkpoint and policy to record with a new profile version.

    Call this before reading the history, so the checkpoint is never ahead of the data read.
    """
    return {"history_change": store.history.last_change(), "policy": asdict(policy)}
