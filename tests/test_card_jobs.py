"""Tests for loading card data and publishing profiles. All cards and members are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from swipebeat.functions.rules import LimitPolicy
from swipebeat.jobs import card_loads
from swipebeat.jobs.card_profiles import (
    build_profiles,
    count_stale_profiles,
    rebuild_changed_profiles,
    refresh_card_profiles,
)
from swipebeat.jobs.card_store import CardStore
from swipebeat.jobs.fraud import merge_verdicts
from swipebeat.operators.backtest import with_prior_limit
from swipebeat.operators.card_profiles import compute_card_limits
from swipebeat.plans import cards, cards_sql
from swipebeat.plans.card_inputs import CardInputs
from swipebeat.sources.raw import SCHEMAS
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.feeding import deliver_lines, fail_once


@pytest.fixture
def store(spark, tmp_path):
    return CardStore(spark, str(tmp_path / "store"))


def make_history(spark, **amounts_by_card):
    rows = [
        (card, time, "m", amount, f"p{time}", "t", "GENUINE")
        for card, amounts in amounts_by_card.items()
        for time, amount in enumerate(amounts)
    ]
    schema = (
        "card_id string, transaction_dt bigint, member_id string, amount double, postcode string, "
        "pos_id string, status string"
    )
    return spark.createDataFrame(rows, schema)


def members(spark, **join_year_by_card):
    rows = [
        (card, "m", year and datetime(year, 2, 2, tzinfo=UTC), None, None, "")
        for card, year in join_year_by_card.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["card_member"])


def test_card_limits_match_known_values(spark):
    history = make_history(
        spark,
        textbook=[2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0],
        twelve=[float(amount) for amount in range(1, 13)],
        single=[50.0],
        crowded_out=[1000.0] + [None] * 10,
    )
    assert_rows(
        compute_card_limits(history),
        [
            ("textbook", 11.0, "p7", 7),
            ("twelve", 7.5 + 3 * 8.25**0.5, "p11", 11),
            ("single", 50.0, "p0", 0),
            ("crowded_out", None, "p10", 10),
        ],
    )
    custom_limits = compute_card_limits(history, LimitPolicy(transactions=2, sigmas=1))
    assert custom_limits.filter("card_id = 'textbook'").first().ucl == 9.0


def test_limit_is_exact_for_constant_amounts(spark):
    history = make_history(spark, card=[0.1] * 12)
    assert compute_card_limits(history).first().ucl == 0.1
    assert {row.prior_ucl for row in with_prior_limit(history).collect()} == {None, 0.1}


def test_history_load_quarantines_invalid_rows_and_is_idempotent(store, tmp_path):
    lines = [
        "01,m,10,p,t,01-01-1970 00:00:05,GENUINE",
        ",m,10,p,t,01-01-1970 00:00:05,GENUINE",
        "01,m,10,p,t,31-02-1970 00:00:05,GENUINE",
        "01 ,m,NaN,p,t,01-01-1970 00:00:05,GENUINE",
        "01,,20,p,t,01-01-1970 00:00:05,FRAUD",
    ]
    path = deliver_lines(tmp_path / "first", lines)
    card_loads.load_transaction_history(store, path)
    card_loads.load_transaction_history(store, path)
    columns = ["row_key", "member_id", "amount", "status"]
    expected = [("01~5", None, 20.0, "FRAUD"), ("01 ~5", "m", None, "GENUINE")]
    assert_rows(store.history.read().select(columns), expected)
    quarantine = store.quarantine("history").read()
    assert collect_sorted_rows(quarantine, "reject_reason") == [
        ("bad_date",),
        ("no_card",),
    ]

    card_loads.load_transaction_history(
        store, deliver_lines(tmp_path / "correction", lines[:1])
    )
    assert_rows(
        store.history.read().select(columns),
        [("01~5", "m", 10.0, "GENUINE"), expected[1]],
    )


def test_invalid_postcode_record_does_not_overwrite_valid_record(store, tmp_path):
    lines = [
        "01234,1,1,Old,S,t",
        '01234,90,-180,"New, North",,t',
        "01234,91,0,Bad,S,t",
        ",0,0,c,S,t",
    ]
    card_loads.load_postcode_directory(store, deliver_lines(tmp_path / "in", lines))
    assert_rows(
        store.postcodes.read(), [("01234", 90.0, -180.0, "New, North", None, "t")]
    )
    assert store.quarantine("postcodes").read().count() == 2


def test_member_import_resumes_from_watermark(spark, store):
    updated_df = members(
        spark, at_mark=2010, unknown=None, a=2015, backdated=2012, b=2021
    )
    assert (
        card_loads.import_members(store, members(spark, at_mark=2010, unknown=None))
        == 0
    )
    assert card_loads.import_members(store, members(spark, a=2015)) == 1
    assert card_loads.import_members(store, updated_df) == 1
    assert card_loads.import_members(store, updated_df) == 0
    assert collect_sorted_rows(store.members.read(), "card_id", "import_run") == [
        ("a", 2),
        ("b", 3),
    ]


def test_member_import_is_idempotent_after_failure_before_watermark_save(
    spark, store, monkeypatch
):
    source = members(spark, a=2015, b=2021)
    upsert = store.members.upsert

    def upsert_then_fail(df):
        upsert(df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.members, "upsert", upsert_then_fail)
        card_loads.import_members(store, source)
    assert card_loads.import_members(store, source) == 2
    assert collect_sorted_rows(store.members.read(), "card_id", "import_run") == [
        ("a", 1),
        ("b", 1),
    ]


def test_failed_refresh_keeps_previous_profiles_and_retry_recovers(
    spark, store, odd_dir, monkeypatch
):
    inputs = CardInputs(spark, odd_dir)
    store.history.upsert(inputs.history())
    initial_version = refresh_card_profiles(
        store, inputs.members(), inputs.scores().withColumn("score", lit(1))
    )
    merge_verdicts(store, inputs.verdicts(*inputs.lookups()))

    fail_once(monkeypatch, store.scores, "replace")
    with pytest.raises(InterruptedError):
        refresh_card_profiles(store, inputs.members(), inputs.scores())
    assert store.profiles.current().number == initial_version.number

    for _ in range(2):
        refresh_card_profiles(store, inputs.members(), inputs.scores())
        assert_matches_sql(
            store.profiles.read(), odd_dir, cards_sql.CARD_PROFILE_REFRESH
        )


def test_rebuilds_only_changed_cards_and_recovers_from_failure(
    spark, odd_dir, monkeypatch
):
    inputs = CardInputs(spark, odd_dir)
    store = inputs.loaded_store()
    build_profiles(store)
    history = store.history.read()
    genuine = history.filter("card_id = 'c4' AND status = 'GENUINE'")
    (latest,) = genuine.orderBy("transaction_dt").tail(1)
    reclassified = history.filter(f"card_id = 'c5' OR row_key = '{latest.row_key}'")
    store.history.upsert(reclassified.withColumn("status", lit("FRAUD")))
    fail_once(monkeypatch, store.profiles, "_publish")
    with pytest.raises(InterruptedError):
        rebuild_changed_profiles(store, period=1)

    store.history.upsert(
        history.filter("card_id = 'c6'").withColumn("amount", lit(7.0))
    )
    store.history.compact()
    assert not any("history/changes" in folder for folder in store.obsolete_folders())
    store.scores.replace(inputs.scores().withColumn("score", lit(555)))
    rebuild_changed_profiles(store, period=2)
    profiles = store.profiles.read()
    assert collect_sorted_rows(profiles.filter("rebuilt_period = 2"), "card_id") == [
        ("c4",),
        ("c6",),
    ]
    assert profiles.filter("card_id = 'c5' OR score != 555").isEmpty()
    assert count_stale_profiles(store) == 0
    rebuild_changed_profiles(store, period=3)
    assert collect_sorted_rows(store.profiles.read()) == collect_sorted_rows(profiles)


def test_incremental_refresh_reads_history_only_for_reclassified_cards(
    spark, store, monkeypatch
):
    history = make_history(
        spark, a=[float(n) for n in range(14)], b=[1.0, 2.0], c=[3.0], d=[4.0]
    )
    store.history.upsert(history.filter("transaction_dt != 13"))
    store.members.upsert(members(spark, a=2015))
    store.scores.replace(spark.createDataFrame([("m", 300)], SCHEMAS["member_score"]))
    build_profiles(store)
    rebuild_changed_profiles(store, period=1)

    corrected = history.filter("card_id = 'b' OR amount = 13").withColumn(
        "amount", lit(9.0)
    )
    reclassified = history.filter("card_id = 'c' OR transaction_dt = 12")
    with monkeypatch.context() as patch:
        patch.setattr(
            store.history, "read", lambda: pytest.fail("the whole history was merged")
        )
        store.history.upsert(corrected)
        rebuild_changed_profiles(store, period=2)
        store.history.upsert(
            reclassified.withColumn("status", when(col("amount") > 3, "FRAUD"))
        )
        rebuild_changed_profiles(store, period=3)
    periods = store.profiles.read().select("card_id", "rebuilt_period")
    assert_rows(periods, [("a", 3), ("b", 2), ("d", None)])
    assert count_stale_profiles(store) == 0


def test_each_period_scans_only_its_own_verdicts(spark, odd_dir, monkeypatch):
    period_dfs = []

    def record_and_merge(store, verdicts):
        period_dfs.append(verdicts)
        merge_verdicts(store, verdicts)

    monkeypatch.setattr(cards, "merge_verdicts", record_and_merge)
    profiles = cards.card_profile_incremental_refresh(spark, odd_dir)
    assert len(period_dfs) > 1
    assert [count_scanned_rows(df) for df in period_dfs] == [
        df.count() for df in period_dfs
    ]
    assert_matches_sql(profiles, odd_dir, cards_sql.CARD_PROFILE_INCREMENTAL_REFRESH)
