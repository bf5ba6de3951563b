"""Tests that artist recommendations follow the scoring formula and predict holdout plays."""

from collections import Counter, defaultdict

import pytest

from swipebeat.operators import spreading
from swipebeat.operators.recommendations import recommend_artists
from swipebeat.plans import campaigns, campaigns_sql
from tests.comparing import run_sql, shuffle_row_counts


def load_preferences_and_holdout_plays(data_dir):
    preferences = defaultdict(Counter)
    holdout_plays = set()
    plays = run_sql(data_dir, f"WITH {campaigns_sql.ARTIST_PLAYS} FROM artist_plays")
    for user, artist, play_date, count in plays.fetchall():
        if play_date < campaigns.TASTES_LEARNED_BEFORE:
            preferences[user][artist] += count
        else:
            holdout_plays.add((user, artist))
    return preferences, holdout_plays


def get_top_artists(scores, n):
    return sorted(scores, key=lambda artist: (-scores[artist], artist))[:n]


def test_recommends_highest_scoring_unplayed_artists(spark, odd_dir):
    preferences, holdout_plays = load_preferences_and_holdout_plays(odd_dir)
    listener_counts = Counter(
        artist for play_counts in preferences.values() for artist in play_counts
    )
    global_shares = {
        artist: count / len(preferences) for artist, count in listener_counts.items()
    }

    def compute_smoothed_shares(group):
        return {
            artist: (sum(artist in play_counts for play_counts in group) + 20 * share)
            / (len(group) + 20)
            for artist, share in global_shares.items()
        }

    recommendations = defaultdict(list)
    for row in (
        campaigns.artist_recommendations(spark, odd_dir).orderBy("place").collect()
    ):
        recommendations[row.userid].append(row)
    for user, play_counts in preferences.items():
        activity_level = play_counts.total().bit_length()
        scores = compute_smoothed_shares(
            [
                p
                for p in preferences.values()
                if p.total().bit_length() == activity_level
            ]
        )
        for favourite in get_top_artists(play_counts, 3):
            fan_shares = compute_smoothed_shares(
                [p for p in preferences.values() if favourite in get_top_artists(p, 3)]
            )
            uplift = {
                a: fan_shares[a] - global_shares[a]
                for a in global_shares
                if a != favourite
            }
            for artist in get_top_artists(uplift, 20):
                scores[artist] += max(uplift[artist], 0) / 3
        unplayed_scores = sorted(
            map(scores.get, scores.keys() - play_counts.keys()), reverse=True
        )
        assert [row.score for row in recommendations[user]] == pytest.approx(
            unplayed_scores[:10]
        )
        for rank, row in enumerate(recommendations[user], 1):
            assert row.artistid not in play_counts and row.score == pytest.approx(
                scores[row.artistid]
            )
            assert (row.place, row.played_later) == (
                rank,
                (user, row.artistid) in holdout_plays,
            )


@pytest.mark.parametrize("data_dir", ["medium_dir", "large_dir"], indirect=True)
def test_recommendations_are_personalised_with_hit_rate_near_popularity_baseline(
    spark, data_dir
):
    preferences, holdout_plays = load_preferences_and_holdout_plays(data_dir)
    listener_counts = Counter(
        artist for play_counts in preferences.values() for artist in play_counts
    )
    ranking = get_top_artists(listener_counts, len(listener_counts))
    baseline = set()
    for user, play_counts in preferences.items():
        unplayed = [
            artist
            for artist in ranking[: len(play_counts) + 10]
            if artist not in play_counts
        ]
        baseline.update((user, artist) for artist in unplayed[:10])
    recommendations = {
        row[:2] for row in campaigns.artist_recommendations(spark, data_dir).collect()
    }
    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout_plays) >= 0.8 * len(baseline & holdout_plays)
    assert len(recommendations - baseline) > 0.1 * len(recommendations)


def test_candidates_are_not_shuffled_as_individual_rows(spark, configured, monkeypatch):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5000)
    num_users = 500
    preferences_df = spark.range(num_users * 20).selectExpr(
        f"string(id % {num_users}) userid",
        "string(pmod(hash(id), 200)) artistid",
        "1L plays",
    )
    recommendations_df = recommend_artists(preferences_df.distinct())
    assert sum(shuffle_row_counts(recommendations_df)) < 20 * num_users
    assert len(recommendations_df.collect()) == 10 * num_users
