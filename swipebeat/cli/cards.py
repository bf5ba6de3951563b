"""Commands for card profiles and fraud scoring."""

from pyspark.sql import SparkSession

from swipebeat.functions.rules import FraudRules, LimitPolicy
from swipebeat.jobs import card_loads, card_profiles, fraud
from swipebeat.jobs.card_store import CardStore
from swipebeat.jobs.replay import ClosedLoopReplay
from swipebeat.operators.card_profiles import build_card_holders
from swipebeat.operators.messages import parse_valid_transactions
from swipebeat.sources.jdbc import JdbcTable
from swipebeat.streaming.feeds import read_feed_stream, read_feed_batch
from swipebeat.streaming.limits import RollingLimit
from swipebeat.streaming.scoring import FraudScoring
from swipebeat.streaming.transactions import (
    CardBursts,
    MessageCounts,
    MessageEnrichment,
    RedeliveryDeduplicator,
)


def load_history(spark: SparkSession, source: str, store: str) -> None:
    """Upsert a CSV of card transactions into the history table."""
    card_loads.load_transaction_history(CardStore(spark, store), source)


def load_postcodes(spark: SparkSession, source: str, store: str) -> None:
    """Overwrite the postcode lookup table from a CSV."""
    card_loads.load_postcode_directory(CardStore(spark, store), source)


def import_members(spark: SparkSession, database: str, store: str) -> None:
    """Incrementally import members who joined since the last import."""
    members_df = JdbcTable.from_config(database, "card_member").read(spark)
    card_loads.import_members(CardStore(spark, store), members_df)


def import_scores(spark: SparkSession, database: str, store: str) -> None:
    """Fully reload the credit scores table from the source database."""
    scores_df = JdbcTable.from_config(database, "member_score").read(spark)
    card_loads.import_scores(CardStore(spark, store), scores_df)


def build_profiles(
    spark: SparkSession,
    store: str,
    transactions: int = LimitPolicy.transactions,
    sigmas: float = LimitPolicy.sigmas,
) -> None:
    """Publish card profiles from the stored history, members and scores."""
    card_profiles.build_profiles(
        CardStore(spark, store), LimitPolicy(transactions, sigmas)
    )


def refresh_profiles(
    spark: SparkSession,
    database: str,
    store: str,
    transactions: int = LimitPolicy.transactions,
    sigmas: float = LimitPolicy.sigmas,
    incremental: bool = False,
) -> None:
    """Import members and scores, then publish new profiles. Schedule this every four hours."""
    card_profiles.refresh_card_profiles(
        CardStore(spark, store),
        JdbcTable.from_config(database, "card_member").read(spark),
        JdbcTable.from_config(database, "member_score").read(spark),
        LimitPolicy(transactions, sigmas),
        incremental,
    )


def publish_lookups(
    spark: SparkSession, store: str, transactions: int = LimitPolicy.transactions
) -> None:
    """Overwrite the lookup tables of recent genuine transactions and card details."""
    card_profiles.publish_recent_transactions(CardStore(spark, store), transactions)
    card_profiles.stage_card_details(CardStore(spark, store), transactions)


def update_locations(spark: SparkSession, messages: str, store: str) -> None:
    """Update each profile's last location and timestamp from the card's last message."""
    transactions = parse_valid_transactions(read_feed_batch(spark, messages))
    card_profiles.update_profile_locations(CardStore(spark, store), transactions)


def list_obsolete(spark: SparkSession, store: str) -> None:
    """Print the obsolete directories of a card store, which new readers no longer use."""
    for folder in CardStore(spark, store).obsolete_folders():
        print(folder)


def validate_messages(spark: SparkSession, messages: str, output: str) -> None:
    """Parse stored messages into typed transactions and quarantine invalid ones."""
    fraud.validate_messages(read_feed_batch(spark, messages), output)


def backfill(
    spark: SparkSession,
    messages: str,
    store: str,
    output: str,
    min_score: int = FraudRules.min_score,
    max_km_per_second: float = FraudRules.max_km_per_second,
    merge: bool = False,
    export: str | None = None,
) -> None:
    """Score stored messages in transaction-time order."""
    card_store = CardStore(spark, store)
    rules = FraudRules(min_score, max_km_per_second)
    verdicts_df = fraud.backfill_verdicts(
        read_feed_batch(spark, messages),
        card_store.profiles.read(),
        card_store.postcodes.read(),
        output,
        rules,
    )
    if merge:
        fraud.merge_verdicts(card_store, verdicts_df)
    if export:
        fraud.export_verdicts(verdicts_df, export)


def replay(
    spark: SparkSession,
    messages: str,
    store: str,
    output: str,
    sigmas: float = LimitPolicy.sigmas,
    min_score: int = FraudRules.min_score,
    max_km_per_second: float = FraudRules.max_km_per_second,
) -> None:
    """Replay stored messages with a profile refresh every four hours; the store is not modified."""
    card_store = CardStore(spark, store)
    rules = FraudRules(min_score, max_km_per_second)
    card_holders_df = build_card_holders(
        card_store.members.read(), card_store.scores.read()
    )
    policy = LimitPolicy(sigmas=sigmas)
    job = ClosedLoopReplay(
        card_holders_df, card_store.postcodes.read(), output, policy, rules
    )
    job.run(
        parse_valid_transactions(read_feed_batch(spark, messages)),
        card_store.history.read(),
    )


def score_live(
    spark: SparkSession,
    feed: str,
    store: str,
    output: str,
    min_score: int = FraudRules.min_score,
    max_km_per_second: float = FraudRules.max_km_per_second,
    echo_rows: int = 0,
    every: float | None = None,
) -> None:
    """Stream: score each incoming transaction for fraud and add it to the history table."""
    rules = FraudRules(min_score, max_km_per_second)
    job = FraudScoring(CardStore(spark, store), output, rules, echo_rows)
    job.run(read_feed_stream(spark, feed), every)


def count_messages(
    spark: SparkSession, feed: str, output: str, every: float | None = None
) -> None:
    """Stream: count raw and invalid messages per second."""
    MessageCounts(spark, output).run(read_feed_stream(spark, feed), every)


def enrich_messages(
    spark: SparkSession, feed: str, store: str, output: str, every: float | None = None
) -> None:
    """Stream: enrich each transaction with the card's profile and coordinates."""
    card_store = CardStore(spark, store)
    job = MessageEnrichment(
        card_store.profiles.read(), card_store.postcodes.read(), output
    )
    job.run(read_feed_stream(spark, feed), every)


def filter_redeliveries(
    spark: SparkSession, feed: str, output: str, every: float | None = None
) -> None:
    """Stream: deduplicate transactions, keeping the first delivery of each."""
    RedeliveryDeduplicator(spark, output).run(read_feed_stream(spark, feed), every)


def watch_bursts(
    spark: SparkSession,
    feed: str,
    output: str,
    gap_seconds: int = 60,
    min_messages: int = 3,
    every: float | None = None,
) -> None:
    """Stream: maintain a table of transaction bursts per card."""
    CardBursts(spark, output, gap_seconds, min_messages).run(
        read_feed_stream(spark, feed), every
    )


def roll_limits(
    spark: SparkSession, feed: str, store: str, output: str, every: float | None = None
) -> None:
    """Stream: check each amount against a rolling limit updated with every transaction."""
    RollingLimit(CardStore(spark, store).history.read(), output).run(
        read_feed_stream(spark, feed), every
    )


COMMANDS = [
    load_history,
    load_postcodes,
    import_members,
    import_scores,
    build_profiles,
    refresh_profiles,
    publish_lookups,
    update_locations,
    list_obsolete,
    validate_messages,
    backfill,
    replay,
    score_live,
    count_messages,
    enrich_messages,
    filter_redeliveries,
    watch_bursts,
    roll_limits,
]
