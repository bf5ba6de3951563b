"""Test that card streams give the same results across batch boundaries, restarts and replays."""

import json
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from swipebeat.functions.rules import LimitPolicy
from swipebeat.jobs.card_profiles import build_profiles, refresh_card_profiles
from swipebeat.operators import rolling_limit
from swipebeat.operators.messages import PAYLOAD_FIELDS
from swipebeat.operators.rolling_limit import PIECE_ROWS, roll_limits
from swipebeat.plans import cards_sql, feed_sql
from swipebeat.plans.card_inputs import CardInputs
from swipebeat.sources import files
from swipebeat.streaming import limits, scoring
from swipebeat.streaming.feeds import read_file_stream, messages_from_kafka
from swipebeat.streaming.limits import RollingLimit
from swipebeat.streaming.scoring import FraudScoring
from swipebeat.streaming.transactions import (
    CardBursts,
    MessageCounts,
    MessageEnrichment,
    RedeliveryDeduplicator,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.feeding import (
    deliver_lines,
    deliver_messages,
    fail_once,
    split_into_batches,
    run_with_restarts,
)

VERDICT_COLUMNS = ["msg_offset", "ucl", "status", "reasons"]


@pytest.fixture
def inputs(spark, odd_dir):
    return CardInputs(spark, odd_dir)


@pytest.fixture
def messages(odd_dir):
    return brute_force.read_table_rows(odd_dir, "pos_messages")


@pytest.fixture
def stream(spark, tmp_path, messages):
    def run_job(make_job):
        def deliver(batch):
            return read_file_stream(spark, deliver_messages(tmp_path / "feed", batch))

        return run_with_restarts(
            lambda: make_job(str(tmp_path / "out")), messages, deliver
        )

    return run_job


@pytest.fixture
def was_parsed(spark, monkeypatch):
    """Record whether a scoring batch is fully cached each time its rejects or verdicts are built."""
    cache_manager = spark._jsparkSession.sharedState().cacheManager()
    is_cached = []

    def record_cache_state(transform, parsed_df):
        cache = (
            cache_manager.lookupCachedData(parsed_df._jdf)
            .get()
            .cachedRepresentation()
            .cacheBuilder()
        )
        is_cached.append(cache.isCachedColumnBuffersLoaded())
        return transform(parsed_df)

    for name in ("accepted_transactions", "rejected_messages"):
        monkeypatch.setattr(
            scoring, name, partial(record_cache_state, getattr(scoring, name))
        )
    return is_cached


def verdict_rows(verdicts):
    return [[verdict[name] for name in VERDICT_COLUMNS] for verdict in verdicts]


def test_scoring_writes_verdicts_rejects_batch_sizes_and_history(
    inputs, odd_dir, messages, stream, monkeypatch
):
    monkeypatch.setattr(scoring, "COMPACT_AFTER", 1)
    store = inputs.loaded_store()
    reference = brute_force.ReferenceCardStore(odd_dir)
    build_profiles(store)
    job = stream(lambda output: FraudScoring(store, output))

    invalid_count = len(messages) - len(reference.messages)
    assert_rows(
        job.result().select(VERDICT_COLUMNS),
        verdict_rows(reference.score(reference.messages)),
    )
    assert job.rejects.read().count() == invalid_count
    totals = job.batch_sizes.read().agg(F.sum("messages"), F.sum("rejected"))
    assert totals.first() == (len(messages), invalid_count)
    assert_matches_sql(
        store.history.read().drop("row_key"), odd_dir, cards_sql.HISTORY_UPSERT_SCORED
    )


def test_scoring_recovers_from_failure_between_writes_without_data_loss(
    spark, inputs, odd_dir, messages, tmp_path, monkeypatch
):
    store = inputs.loaded_store()
    build_profiles(store)
    job = FraudScoring(store, str(tmp_path / "out"))
    feed = read_file_stream(spark, deliver_messages(tmp_path / "feed", messages))
    fail_once(monkeypatch, store.history, "upsert")
    with pytest.raises(StreamingQueryException):
        job.run(feed)
    job.run(feed)
    assert_matches_sql(
        store.history.read().drop("row_key"), odd_dir, cards_sql.HISTORY_UPSERT_SCORED
    )


def test_parsed_batch_is_cached_before_outputs_are_built(
    spark, inputs, odd_dir, messages, tmp_path, was_parsed
):
    store = inputs.loaded_store()
    reference = brute_force.ReferenceCardStore(odd_dir)
    build_profiles(store)
    # Synthetic batches: one with a blank line, then one with a duplicated null-payload message.
    deliver_lines(tmp_path / "feed", [""])
    deliver_messages(tmp_path / "feed", [messages[0] | {"payload": None}] * 2)
    job = FraudScoring(store, str(tmp_path / "out"))
    job.run(
        read_file_stream(
            spark, deliver_messages(tmp_path / "feed", messages), files_per_batch=1
        )
    )

    invalid_count = len(messages) - len(reference.messages)
    assert_rows(
        job.batch_sizes.read(),
        [(0, 0, 0), (2, 2, 1), (len(messages), invalid_count, 2)],
    )
    assert_rows(
        job.result().select(VERDICT_COLUMNS),
        verdict_rows(reference.score(reference.messages)),
    )
    assert was_parsed == [True] * 6


def test_batches_are_parsed_once_before_and_after_profile_refresh(
    spark, inputs, messages, tmp_path, was_parsed
):
    job = FraudScoring(inputs.loaded_store(), str(tmp_path / "out"))
    for batch in split_into_batches(messages, 2):
        build_profiles(job.store)
        job.run(read_file_stream(spark, deliver_messages(tmp_path / "feed", batch)))
    assert_rows(
        job.result().select("batch_id", "profile_version").distinct(), [(0, 1), (1, 2)]
    )
    assert was_parsed == [True] * 4


def test_malformed_lines_are_quarantined_verbatim_and_scoring_continues(
    spark, inputs, odd_dir, messages, tmp_path
):
    # Deliberately malformed lines: truncated JSON, a missing envelope and an invalid timestamp.
    valid_messages = brute_force.ReferenceCardStore(odd_dir).messages
    raw_payload = next(
        m["payload"]
        for m in messages
        if m["msg_offset"] == valid_messages[0]["msg_offset"]
    )
    truncated = '{"msg_offset": 1, "received_at": "2024-01-01T00:00:00Z", "payload": "{'
    malformed = [
        truncated,
        raw_payload,
        '{"msg_offset": 2, "received_at": "soon", "payload": "{}"}',
    ]
    deliver_lines(tmp_path / "feed", malformed)
    store = inputs.loaded_store()
    build_profiles(store)
    job = FraudScoring(store, str(tmp_path / "out"))
    job.run(
        read_file_stream(
            spark, deliver_messages(tmp_path / "feed", messages), files_per_batch=1
        )
    )
    quarantined = job.rejects.read().filter("reject_reason = 'bad_envelope'")
    assert_rows(quarantined.select("payload"), [(line,) for line in malformed])
    assert job.result().count() == len(valid_messages)


def test_running_stream_switches_to_rebuilt_profiles(
    spark, inputs, odd_dir, messages, tmp_path
):
    store = inputs.loaded_store()
    reference = brute_force.ReferenceCardStore(odd_dir)
    job = FraudScoring(store, str(tmp_path / "out"))
    expected = []
    (tmp_path / "feed").mkdir()
    query = job.start(
        read_file_stream(spark, str(tmp_path / "feed")), every_seconds=0.1
    )
    try:
        for batch in split_into_batches(messages, 2):
            version = build_profiles(store).number
            deliver_messages(tmp_path / "feed", batch)
            while not job.verdicts.has(version - 1):
                query.processAllAvailable()
            query.processAllAvailable()
            offsets = {message["msg_offset"] for message in batch}
            for verdict in reference.score(
                m for m in reference.messages if m["msg_offset"] in offsets
            ):
                reference.store(verdict)
                expected.append((*verdict_rows([verdict])[0], version))
    finally:
        query.stop()
    assert_rows(job.result().select(*VERDICT_COLUMNS, "profile_version"), expected)


def test_concurrent_profile_refresh_loses_no_verdicts(
    spark, inputs, odd_dir, messages, tmp_path
):
    store = inputs.loaded_store()
    reference = brute_force.ReferenceCardStore(odd_dir)
    build_profiles(store)
    for batch in split_into_batches(messages, 4):
        deliver_messages(tmp_path / "feed", batch)
    job = FraudScoring(store, str(tmp_path / "out"))
    query = job.start(
        read_file_stream(spark, str(tmp_path / "feed"), files_per_batch=1)
    )
    try:
        while query.isActive and not job.verdicts.has(3):
            refresh_card_profiles(store, inputs.members(), inputs.scores())
        query.processAllAvailable()
    finally:
        query.stop()

    ucls_by_version = {
        v.number: dict(collect_sorted_rows(store.profiles.read(v), "card_id", "ucl"))
        for v in store.profiles.versions()
    }
    verdicts = job.result().orderBy("msg_offset").collect()
    assert [row.msg_offset for row in verdicts] == [
        m["msg_offset"] for m in reference.messages
    ]
    for row in verdicts:
        assert row.ucl == ucls_by_version[row.profile_version].get(row.card_id)
        reference.store(row.asDict())
    expected = [
        (card, t, row["status"])
        for card, rows in reference.history.items()
        for t, row in rows.items()
    ]
    assert_rows(
        store.history.read().select("card_id", "transaction_dt", "status"), expected
    )


def test_message_counts(spark, odd_dir, stream):
    job = stream(lambda output: MessageCounts(spark, output))
    assert_matches_sql(job.result(), odd_dir, feed_sql.STREAM_MESSAGE_COUNTS)


def test_enrichment(inputs, odd_dir, stream):
    profiles, directory = inputs.lookups()
    job = stream(lambda output: MessageEnrichment(profiles, directory, output))
    assert_matches_sql(job.result(), odd_dir, feed_sql.STREAM_MESSAGE_ENRICHMENT)


def test_late_messages_extend_and_merge_bursts(spark, odd_dir, stream):
    job = stream(lambda output: CardBursts(spark, output))
    assert_matches_sql(job.result(), odd_dir, feed_sql.STREAM_CARD_BURSTS)


@pytest.mark.parametrize("gap", [60, 77])
def test_late_message_merges_sessions_across_midnight(spark, tmp_path, gap):
    midnight = datetime(2024, 1, 1, tzinfo=UTC)

    def make_message(offset, seconds):
        time = (midnight + timedelta(seconds=seconds)).strftime("%d-%m-%Y %H:%M:%S")
        fields = dict.fromkeys(PAYLOAD_FIELDS, 1) | {
            "transaction_dt": time,
            "postcode": offset % 3,
        }
        return {
            "msg_offset": offset,
            "received_at": midnight,
            "payload": json.dumps(fields),
        }

    job = run_with_restarts(
        lambda: CardBursts(spark, str(tmp_path / "out"), gap),
        [make_message(*args) for args in enumerate([-100, 100, -50, 50, 5000, 2])],
        lambda batch: read_file_stream(
            spark, deliver_messages(tmp_path / "feed", batch)
        ),
    )
    start = int(midnight.timestamp())
    assert_rows(job.result(), [("1", start - 100, start + 100, 5, 3, 5.0)])


def test_deduplication_keeps_first_delivery(spark, odd_dir, stream):
    valid_messages = brute_force.ReferenceCardStore(odd_dir).messages
    first_offsets = {}
    for message in valid_messages:
        first_offsets.setdefault(
            tuple(message[name] for name in PAYLOAD_FIELDS), message["msg_offset"]
        )
    job = stream(lambda output: RedeliveryDeduplicator(spark, output))
    assert len(first_offsets) < len(valid_messages)
    assert_rows(
        job.result(), [(offset, *fields) for fields, offset in first_offsets.items()]
    )


@pytest.mark.parametrize("piece_rows", [PIECE_ROWS, 9])
def test_rolling_limit_matches_reference_with_and_without_hot_key_splitting(
    inputs, odd_dir, stream, configured, monkeypatch, piece_rows
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(
        limits, "roll_limits", partial(roll_limits, piece_rows=piece_rows)
    )
    job = stream(lambda output: RollingLimit(inputs.history(), output))
    assert_rows(job.result(), brute_force.ReferenceCardStore(odd_dir).rolling_limits())


@pytest.mark.parametrize("pieces", [8, 40])
def test_stalled_rolling_window_needs_constant_passes_and_no_temp_folder(
    spark, monkeypatch, pieces
):
    fold_calls = []
    original_fold = rolling_limit._fold
    monkeypatch.setattr(
        rolling_limit,
        "_fold",
        lambda *args: fold_calls.append(1) or original_fold(*args),
    )
    monkeypatch.delattr(files, "create_temporary_folder")
    amount_expr = "double(if(id < 10, 1, 100 + id % 7)) AS amount"
    transactions_df = spark.range(pieces * 200).selectExpr(
        "id AS msg_offset", "'c' AS card_id", amount_expr
    )
    state_df = spark.sql("SELECT 'c' AS card_id, array(50d, 150d) AS amounts")
    checks = (
        roll_limits(transactions_df, state_df, LimitPolicy(), piece_rows=200)
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.over_limit for row in checks] == [False] * 10 + [True] * (
        pieces * 200 - 10
    )
    assert (
        [row.amounts for row in checks if row.amounts]
        == [checks[-1].amounts]
        == [[1.0] * 10]
    )
    assert len(fold_calls) == 2


def test_kafka_records_get_unique_order_preserving_offsets(spark):
    now = datetime(2024, 1, 1, tzinfo=UTC)
    records = spark.createDataFrame(
        [(0, 5, now, b"a"), (1, 5, now, "é".encode()), (0, 6, now, None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert_rows(
        messages_from_kafka(records),
        [(5120, now, "a"), (5121, now, "é"), (6144, now, None)],
    )
