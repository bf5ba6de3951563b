"""Tests for audience targeting, click-through rates, and the campaign job and its exports."""

import csv
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from swipebeat.jobs.campaigns import (
    CampaignFiles,
    export_artist_audiences,
    run_campaign,
)
from swipebeat.operators.audiences import Targeting
from swipebeat.operators.clickthrough import ctr_by_audience, ctr_by_matched_click
from swipebeat.plans.campaigns import cohort_artist_ranking
from swipebeat.sources import raw
from swipebeat.sources.delimited import scan_csv_positional
from swipebeat.sources.tables import SnapshotTable
from swipebeat.streaming.listening import NotificationCtr
from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeding import deliver_lines, run_with_restarts


@pytest.fixture(scope="module")
def targeting(spark):
    """Four users with one play each of artist a, and one heavy listener of artist b."""
    plays = [(f"u{n}", "a", 1) for n in range(1, 5)] + [("fan", "b", 9)]
    return Targeting.by_activity(
        spark.createDataFrame(plays, "userid string, artistid string, plays long")
    )


@pytest.fixture
def promoted(spark):
    return spark.createDataFrame([("n", "a")], raw.NOTIFICATION_ARTIST_FIELDS)


def read_csv_rows(folder):
    return [
        row
        for file in folder.glob("part-*")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_ctr_by_audience_and_by_matched_click(spark, targeting, promoted):
    clicks = spark.createDataFrame(
        [("n", "u1", None), ("n", "fan", None)], raw.CLICK_FIELDS
    )
    assert_rows(
        ctr_by_audience(targeting.audiences(), promoted, clicks),
        [("n", "a", 4, 1, 0.25)],
    )
    assert_rows(
        ctr_by_matched_click(targeting, promoted, clicks),
        [("n", "a", 1, 1, 1.0), (None, "a", 3, 0, 0.0), (None, "b", 9, 0, 0.0)],
    )


def test_late_arriving_click_updates_first_click_date(
    spark, tmp_path, targeting, promoted
):
    lines = [
        "n,u1,20231209",
        "n,fan,20231201",
        "n,u2,20231205",
        "n,u3,20231299",
        "n,u1,20231202",
        "x,u4,20231201",
    ]
    job = run_with_restarts(
        lambda: NotificationCtr(targeting, promoted, str(tmp_path / "out")),
        lines,
        lambda batch: scan_csv_positional(
            spark.readStream, deliver_lines(tmp_path / "in", batch), raw.CLICK_FIELDS
        ),
    )
    expected = [
        ("n", date(2023, 12, 2), 4, 1, 1, 0.25),
        ("n", date(2023, 12, 5), 4, 1, 2, 0.5),
    ]
    assert_rows(job.result(), expected)


def test_audience_export_ranks_ids_with_gaps_and_respects_file_count(spark, tmp_path):
    rows = [("10", "u1"), ("10", "u2"), ("10", "u3"), ("9", "u1"), ("90", "u4")]
    audiences = spark.createDataFrame(rows, "topartistid string, userid string")
    for num_files in (2, 1):
        exported = export_artist_audiences(audiences, str(tmp_path), num_files)
        assert len(list((tmp_path / "artist_audiences").glob("part-*"))) == num_files
    assert sorted(row.clusterid for row in exported.collect()) == [1, 1, 1, 4, 5]


def test_cohort_artist_ranking_is_sorted(spark, small_dir):
    keys = [
        (row.cohort, -row.plays)
        for row in cohort_artist_ranking(spark, small_dir).collect()
    ]
    assert keys == sorted(keys)


def test_campaign_report_and_exports_match_stored_assignment(spark, tmp_path):
    rand = random.Random(2).randrange
    activity = [f"u{rand(40)},0,s{rand(30)},202312{10 + rand(9)}" for _ in range(400)]
    clicks = {(f"n{rand(9)}", f"u{rand(45)}") for _ in range(150)}
    promotions = {(f"n{rand(9)}", str(rand(12))) for _ in range(60)}
    inputs = CampaignFiles(
        deliver_lines(
            tmp_path / "activity", [*activity, ",0,s1,20231210", "u1,0,s1,never"]
        ),
        deliver_lines(tmp_path / "songs", [f"s{n},{n % 12}" for n in range(28)]),
        deliver_lines(tmp_path / "clicks", [f"{n},{user},x" for n, user in clicks] * 2),
        deliver_lines(tmp_path / "promoted", map(",".join, promotions)),
    )
    output = tmp_path / "out"
    run_campaign(spark, inputs, str(output), k=2)
    report_df = run_campaign(spark, inputs, str(output), k=4)

    plays = defaultdict(Counter)
    users = defaultdict(set)
    audiences = defaultdict(set)
    for row in SnapshotTable(spark, f"{output}/assignment").read().collect():
        plays[row.cohort][row.artistid] += row.plays
        users[row.cohort].add(row.userid)
    for cohort, counts in plays.items():
        for artist in (
            artist for artist in counts if counts[artist] == max(counts.values())
        ):
            audiences[artist] |= users[cohort]
    click_counts = [
        (
            n,
            artist,
            len(audiences[artist]),
            sum((n, user) in clicks for user in audiences[artist]),
        )
        for n, artist in promotions
        if artist in audiences
    ]
    top = sorted(click_counts, key=lambda row: (-row[3] / row[2], row))[:5]

    assert len(plays) == 4
    assert_rows(
        report_df, [(rank, *row, row[3] / row[2]) for rank, row in enumerate(top, 1)]
    )
    reported_ids = [
        row["notificationid"] for row in read_csv_rows(output / "top_notifications")
    ]
    assert reported_ids == [row[0] for row in top]
    exports = {
        f.name: read_csv_rows(f)
        for f in (output / "notification_audiences").glob("id=*")
    }
    assert {
        name: sorted(tuple(r.values()) for r in rows) for name, rows in exports.items()
    } == {
        f"id={notification_id}": sorted(
            (n, u, a)
            for n, a, *_ in click_counts
            if n == notification_id
            for u in audiences[a]
        )
        for notification_id, *_ in top
    }
    assert len(read_csv_rows(output / "artist_audiences")) == sum(
        map(len, audiences.values())
    )
    quarantine = SnapshotTable(spark, f"{output}/quarantine").read()
    assert collect_sorted_rows(quarantine, "reject_reason") == [
        ("bad_date",),
        ("no_user",),
    ]
