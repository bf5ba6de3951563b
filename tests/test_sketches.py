"""Check that estimates stay within their error bounds on data exceeding the sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql.functions import coalesce, col, lit, when

from swipebeat.operators.sketches import QUANTILES, find_heavy_hitter_songs
from swipebeat.plans import (
    campaigns,
    campaigns_sql,
    cards,
    cards_sql,
    charts,
    charts_sql,
)
from tests.comparing import run_sql


def assert_heavy_hitters(actual_df, exact_counts):
    daily_totals = Counter()
    for (day, _), plays in exact_counts.items():
        daily_totals[day] += plays
    rows = {(row.play_date, row.songid): row for row in actual_df.collect()}
    assert {
        key
        for key, plays in exact_counts.items()
        if plays >= 0.005 * daily_totals[key[0]]
    } <= set(rows)
    for key, row in rows.items():
        assert row.day_plays == daily_totals[row.play_date]
        assert exact_counts[key] >= 0.004 * row.day_plays
        assert abs(row.est_plays - exact_counts[key]) <= 0.001 * row.day_plays


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_sql = f"""WITH {charts_sql.PLAYS}
                SELECT play_date, songid, count(*) FROM valid_plays GROUP BY ALL"""
    exact_counts = {
        (day, song): plays
        for day, song, plays in run_sql(data_dir, exact_sql).fetchall()
    }
    assert_heavy_hitters(charts.approx_heavy_songs(spark, data_dir), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    borderline_song_id = when(row_id < 1500, "just in").when(row_id < 2699, "just out")
    song_id = coalesce(borderline_song_id, row_id.cast("string"))
    plays_df = spark.range(300_000).withColumns(
        {"play_date": lit(date(2023, 1, 1)), "songid": song_id}
    )
    (row,) = find_heavy_hitter_songs(plays_df).collect()
    assert row.songid == "just in"
    assert abs(row.est_plays - 1500) <= 300


def test_amount_quantiles_within_error_bounds(spark, large_dir):
    groups = run_sql(
        large_dir,
        f"""WITH {cards_sql.HISTORY}
            SELECT date_trunc('month', make_timestamp(transaction_dt * 1000000))::DATE, status,
                   list(amount ORDER BY amount)
            FROM history WHERE amount IS NOT NULL AND status IN ('FRAUD', 'GENUINE')
            GROUP BY ALL""",
    ).fetchall()
    rows = {
        row[:2]: row
        for row in cards.approx_amount_quantiles(spark, large_dir).collect()
    }
    assert len(rows) == len(groups)
    for month, status, amounts in groups:
        row, rank_tolerance = rows[month, status], 0.001 * len(amounts) + 1
        assert row.transactions == len(amounts)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_artist_reach_within_error_bounds(spark, large_dir):
    exact_sql = f"""WITH {campaigns_sql.ARTIST_PLAYS}
                SELECT artistid, play_date, sum(plays), list(userid)
                FROM artist_plays GROUP BY ALL"""
    daily_stats = {row[:2]: row[2:] for row in run_sql(large_dir, exact_sql).fetchall()}
    rows = campaigns.approx_artist_reach(spark, large_dir).collect()
    assert {row[:2]: row.plays for row in rows} == {
        key: stats[0] for key, stats in daily_stats.items()
    }
    for column, window_days in (("day_listeners", 1), ("week_listeners", 7)):
        num_within_tolerance = 0
        for row in rows:
            keys = [
                (row.artistid, row.play_date - timedelta(days=offset))
                for offset in range(window_days)
            ]
            exact_count = len(
                {
                    user
                    for key in keys
                    if key in daily_stats
                    for user in daily_stats[key][1]
                }
            )
            assert abs(row[column] - exact_count) <= max(3, 0.15 * exact_count)
            num_within_tolerance += abs(row[column] - exact_count) <= max(
                1, 0.05 * exact_count
            )
        assert num_within_tolerance >= 0.95 * len(rows)


def test_audience_overlap_within_error_bounds(spark, large_dir):
    exact_sql = f"""WITH {campaigns_sql.ARTIST_PLAYS} SELECT DISTINCT notificationid, userid
                FROM artist_plays JOIN notification_artists USING (artistid)
                WHERE notificationid IS NOT NULL"""
    listeners = defaultdict(set)
    for notification, user in run_sql(large_dir, exact_sql).fetchall():
        listeners[notification].add(user)
    rows = campaigns.approx_audience_overlap(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(listeners), 2))
    errors = []
    for id_a, id_b, jaccard in rows:
        overlap = len(listeners[id_a] & listeners[id_b])
        errors.append(
            abs(
                jaccard
                - overlap / (len(listeners[id_a]) + len(listeners[id_b]) - overlap)
            )
        )
    assert max(errors) <= 0.15
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)
