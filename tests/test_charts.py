"""Tests for trend scores, charts and the jobs that publish them."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from swipebeat.jobs.charts import (
    DailyCharts,
    PlayStore,
    ingest_play_log,
    publish_sessions,
    publish_trending_chart,
)
from swipebeat.operators.trends import ChartSpec, compute_trend_scores, weighted_slope
from swipebeat.plans import charts_sql
from swipebeat.plans.charts import CHART_WEEK
from swipebeat.sources.delimited import scan_lines
from swipebeat.streaming.listening import DaypartLeaders
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.feeding import deliver_lines, fail_once, run_with_restarts

CHRISTMAS_SPEC = ChartSpec(date(2023, 12, 25), date(2023, 12, 25))


def make_buckets(spark, **counts_by_song):
    """Build play-count buckets for consecutive dayparts from 24 December, omitting zero counts."""
    rows = [
        (song, date(2023, 12, 24 + index // 4), index % 4 * 25, plays)
        for song, counts in counts_by_song.items()
        for index, plays in enumerate(counts)
        if plays
    ]
    return spark.createDataFrame(
        rows, "songid string, play_date date, daypart int, plays bigint"
    )


def get_trends_by_song(counts, spec):
    return {
        row.songid: row.trend for row in compute_trend_scores(counts, spec).collect()
    }


@pytest.fixture
def lines(odd_dir):
    return [
        row["raw_line"] or ""
        for row in brute_force.read_table_rows(odd_dir, "play_log")
    ]


def test_trend_scores_match_known_values(spark):
    counts = make_buckets(
        spark,
        steady=[10, 20, 30, 40],
        jumpy=[10, 40, 20, 50],
        flat=[5] * 4,
        rare=[1, 9],
    )
    no_recency_spec = replace(CHRISTMAS_SPEC, favour_recent=False)
    assert get_trends_by_song(counts, CHRISTMAS_SPEC) == pytest.approx(
        {"steady": 5.16, "jumpy": 9.121043}
    )
    assert get_trends_by_song(counts, no_recency_spec) == pytest.approx(
        {"steady": 5.16, "jumpy": 5.323636}
    )


def test_large_play_counts_do_not_overflow(spark):
    counts = make_buckets(spark, hit=[step * 10**10 for step in (1, 2, 3, 4)])
    assert compute_trend_scores(counts, CHRISTMAS_SPEC).first().slope == pytest.approx(
        4e8
    )


def test_gap_skips_only_one_chart_date_unless_stop_at_gap_is_set(spark):
    counts = make_buckets(spark, late=[1, 0, 0, 2, 3, 9, 20, 50])
    two_day_spec = replace(CHRISTMAS_SPEC, last_date=date(2023, 12, 26))
    assert collect_sorted_rows(
        compute_trend_scores(counts, two_day_spec), "chart_date"
    ) == [(date(2023, 12, 26),)]
    assert compute_trend_scores(
        counts, replace(two_day_spec, stop_at_gap=True)
    ).isEmpty()


def test_chart_spec_rejects_window_too_short_for_slope():
    with pytest.raises(ValueError, match="too short"):
        replace(CHRISTMAS_SPEC, whole_days=True)


def test_weighted_slope_matches_numpy_polyfit(spark):
    rng = random.Random(5)
    groups = [
        [(x, rng.randint(-50, 50), rng.randint(1, 99)) for x in range(6)]
        for _ in range(20)
    ]
    rows = [
        (key, *point)
        for key, points in enumerate(groups)
        for point in [*points, (9, 9, 0)]
    ]
    fits = weighted_slope(
        spark.createDataFrame(rows, "k int, x int, y long, w long"),
        ["k"],
        "x",
        "y",
        "w",
    )
    columns = [np.array(points).T for points in groups]
    slopes = [float(np.polyfit(x, y, 1, w=np.sqrt(w))[0]) for x, y, w in columns]
    assert_rows(fits, [(key, 7, 6, slope) for key, slope in enumerate(slopes)])


def test_ingest_counts_each_line_exactly_once(spark, tmp_path, odd_dir, lines):
    store = PlayStore(spark, str(tmp_path / "store"))
    first_path = deliver_lines(tmp_path / "monday", lines[:1000])
    second_path = deliver_lines(tmp_path / "tuesday", lines[1000:])
    for path in (
        first_path,
        second_path,
        f"{first_path}/",
        deliver_lines(tmp_path / "nothing", []),
    ):
        ingest_play_log(store, path)
    counts_sql = f"""WITH {charts_sql.PLAYS}
                  SELECT *, count(*) AS line_count FROM checked_lines GROUP BY ALL"""
    assert_matches_sql(store.line_counts(), odd_dir, counts_sql)
    assert all("/play_date=" in file for file in store.plays.read().inputFiles())
    quarantined = collect_sorted_rows(
        store.quarantine.read(), "raw_line", "reject_reason"
    )
    assert ("a,b,c,1", "short_line") in quarantined


def test_chart_text_is_sorted_by_date_and_position(spark, tmp_path, odd_dir, lines):
    path = deliver_lines(tmp_path / "log", lines)
    spec = replace(CHART_WEEK, length=5)
    publish_trending_chart(spark, path, str(tmp_path / "chart"), spec)
    actual = "".join(
        f.read_text("utf-8") for f in sorted((tmp_path / "chart").glob("part-*"))
    )
    expected = run_sql(
        odd_dir,
        f"""WITH {charts_sql.SONG_CHART} SELECT day(chart_date), songid FROM chart
            WHERE chart_position <= 5 ORDER BY chart_date, chart_position""",
    )
    assert actual == "".join(f"{day}\t{song}\n" for day, song in expected.fetchall())


def test_daily_chart_publish_is_idempotent_after_failure(
    spark, tmp_path, odd_dir, lines, monkeypatch
):
    store = PlayStore(spark, str(tmp_path))
    daily = DailyCharts(spark, str(tmp_path))
    ingest_play_log(store, deliver_lines(tmp_path / "log", lines))
    remaining_days_spec = replace(CHART_WEEK, first_date=date(2023, 12, 26))
    daily.publish(store, CHRISTMAS_SPEC)
    initial_files = daily.charts.read().inputFiles()

    fail_once(monkeypatch, daily.charts, "write")
    with pytest.raises(InterruptedError):
        daily.publish(store, remaining_days_spec)
    daily.publish(store, remaining_days_spec)

    charts = daily.charts.read().select(
        "chart_date", "chart_position", "songid", "trend"
    )
    assert_matches_sql(charts, odd_dir, charts_sql.TRENDING_CHART_DAILY_UPDATE)
    assert set(initial_files) < set(charts.inputFiles())


def test_later_charts_include_late_and_corrected_data(spark, tmp_path, odd_dir, lines):
    store = PlayStore(spark, str(tmp_path))
    daily = DailyCharts(spark, str(tmp_path))
    ingest_play_log(store, deliver_lines(tmp_path / "on-time", lines[:1500]))
    daily.publish(store, ChartSpec(date(2023, 12, 30), date(2023, 12, 30)))
    ingest_play_log(store, deliver_lines(tmp_path / "on-time", lines[1500:2000]))
    ingest_play_log(store, deliver_lines(tmp_path / "late", lines[2000:]))
    daily.publish(store, replace(CHART_WEEK, first_date=CHART_WEEK.last_date))
    assert_matches_sql(
        daily.charts.read(CHART_WEEK.last_date).select(
            "chart_position", "songid", "trend"
        ),
        odd_dir,
        f"""WITH {charts_sql.SONG_CHART}
            SELECT chart_position, songid, trend FROM chart WHERE day(chart_date) = 31""",
    )


def test_sessionization_handles_lf_and_crlf_line_endings(spark, tmp_path, medium_dir):
    log = [
        row["raw_line"] or ""
        for row in brute_force.read_table_rows(medium_dir, "play_log")
    ]
    deliver_lines(tmp_path / "log", log[::2])
    path = deliver_lines(tmp_path / "log", [f"{line}\r" for line in log[1::2]])
    sessions = publish_sessions(spark, path, str(tmp_path))
    assert_matches_sql(
        sessions, medium_dir, f"WITH {charts_sql.SESSIONS} FROM sessions"
    )


def test_sessionization_splits_at_exact_gap_and_excludes_invalid_plays(spark, tmp_path):
    plays = ["a,u,0", "a,u,0", ",u,9", "A,u,18", "b,u,28", "b, u,0028"]
    plays += ["a,,5", "a,u,-1", "a,u,", "a,u,12345678901"]
    path = deliver_lines(
        tmp_path / "log", [*(f"{play},0,2023-12-24" for play in plays), "a,u,3"]
    )
    assert_rows(
        publish_sessions(spark, path, str(tmp_path), gap_seconds=10),
        [("u", 1, 0, 18, 4, 3), ("u", 2, 28, 28, 1, 1), (" u", 1, 28, 28, 1, 1)],
    )


def test_daypart_leaders_count_late_records_exactly_once(
    spark, tmp_path, odd_dir, lines
):
    job = run_with_restarts(
        lambda: DaypartLeaders(spark, str(tmp_path / "out"), places=3),
        lines,
        lambda batch: scan_lines(
            spark.readStream, deliver_lines(tmp_path / "log", batch)
        ),
    )
    counts_sql = (
        f"WITH {charts_sql.BUCKETS} FROM all_buckets ORDER BY plays DESC, songid"
    )
    ranks, expected = Counter(), []
    for song, day, daypart, plays in run_sql(odd_dir, counts_sql).fetchall():
        ranks[day, daypart] += 1
        expected.append((day, daypart, ranks[day, daypart], song, plays))
    assert_rows(job.result(), [row for row in expected if row[2] <= 3])
