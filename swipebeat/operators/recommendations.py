"""Recommend artists that a user has not played yet.

An artist's score is its popularity (share of listeners) in the user's activity cohort, plus an
affinity term: how far its popularity among fans of the user's favourites exceeds its global
popularity. Affinity is kept only for each favourite's nearest neighbours. The best candidates are
therefore those neighbours or the top of the cohort's ranking, which avoids a user-artist cross join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    every,
    explode,
    floor,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from swipebeat.operators.audiences import activity_cohort
from swipebeat.operators.ranking import with_row_index, top_n_per_group
from swipebeat.operators.spreading import repartition_by_row_count
from swipebeat.scratch import materialize

USER_ARTIST_KEY = ["userid", "artistid"]

# Cohort rankings are joined to users in pages of this many artists.
_PAGE_SIZE = 16


@dataclass(frozen=True)
class RecommendationPolicy:
    """Recommender settings. ``doubt`` is a pseudo-count that smooths small samples to the global mean."""

    length: int = 10
    favourites: int = 3
    neighbours: int = 20
    doubt: float = 20.0


def recommend_artists(
    user_plays: DataFrame, policy: RecommendationPolicy = RecommendationPolicy()
) -> DataFrame:
    """Return each user's top unplayed artists, ranked by ``place``, from user-artist ``plays``.

    Candidates are shuffled as arrays and exploded only in the task that ranks them.
    """
    most_played = sort_array(collect_list(struct(-col("plays"), "artistid")))
    users = materialize(
        user_plays.groupBy("userid").agg(
            activity_cohort(F.sum("plays")).alias("cohort"),
            most_played["artistid"].alias("played"),
        )
    )
    # Safe to collect: there is one cohort per power of two, so at most 63.
    cohort_stats = (
        users.groupBy("cohort").agg(count("*"), F.sum(F.size("played"))).collect()
    )
    cohort_sizes = {cohort: size for cohort, size, _ in cohort_stats} or {0: 1}
    num_users = sum(cohort_sizes.values())
    num_pairs = sum(num_played for _, _, num_played in cohort_stats)
    cohort_artists = users.select("cohort", explode("played").alias("artistid"))
    popularity = materialize(
        cohort_artists.groupBy("artistid").agg(
            (count("*") / num_users).alias("everyone")
        )
    )
    ranking = _rank_cohort_artists(cohort_artists, popularity, cohort_sizes, policy)
    neighbours = _find_artist_neighbours(
        repartition_by_row_count(users, ["userid"], num_pairs), popularity, policy
    )

    exclusions = transform(
        "played", lambda artist: _candidate_struct(artist, lit(None), lit(None))
    )
    candidate_lists = (
        users.select("userid", exclusions.alias("offers"))
        .union(_popular_candidates(users, ranking, policy))
        .union(_neighbour_candidates(users, neighbours, ranking, policy))
    )
    estimated_rows = 2 * num_pairs + num_users * (
        policy.length + _PAGE_SIZE + policy.favourites * policy.neighbours
    )
    affinity = coalesce(F.round(F.sum("excess") / policy.favourites, 12), lit(0.0))
    candidates = (
        repartition_by_row_count(candidate_lists, ["userid"], estimated_rows)
        .select("userid", inline_outer("offers"))
        .groupBy(USER_ARTIST_KEY)
        .agg(
            (F.max("score") + affinity).alias("score"),
            every(isnotnull("score")).alias("new"),
        )
        .filter("new")
    )
    order_by = [desc("score"), "artistid"]
    recommendations = top_n_per_group(
        candidates, ["userid"], order_by, policy.length, "place"
    )
    return recommendations.select(*USER_ARTIST_KEY, "place", "score")


def _rank_cohort_artists(
    cohort_artists: DataFrame,
    popularity: DataFrame,
    cohort_sizes: dict[int, int],
    policy: RecommendationPolicy,
) -> DataFrame:
    """Compute the smoothed ``score`` and zero-based ``rank`` of every artist in every cohort."""
    size_map = create_map(
        *(lit(item) for entry in cohort_sizes.items() for item in entry)
    )
    smoothed_count = coalesce("count", lit(0)) + policy.doubt * col("everyone")
    scores = (
        popularity.select("*", explode(size_map).alias("cohort", "size"))
        .join(
            cohort_artists.groupBy("cohort", "artistid").count(),
            ["cohort", "artistid"],
            "left",
        )
        .select(
            "cohort",
            "artistid",
            (smoothed_count / (col("size") + policy.doubt)).alias("score"),
        )
    )
    return materialize(
        with_row_index(scores, ["cohort"], [desc("score"), "artistid"], "rank")
    )


def _explode_favourites(policy: RecommendationPolicy) -> Column:
    """Explode a user's most played artists into one row each."""
    return explode(F.slice("played", 1, policy.favourites)).alias("favourite")


def _find_artist_neighbours(
    users: DataFrame, popularity: DataFrame, policy: RecommendationPolicy
) -> DataFrame:
    """Return each favourite's top artists by ``excess`` of popularity among its fans over global."""
    favourites = users.select("played", _explode_favourites(policy))
    fan_count = col("fans")
    excess = (col("count") - fan_count * col("everyone")) / (fan_count + policy.doubt)
    cooccurrences = (
        favourites.select("favourite", explode("played").alias("artistid"))
        .filter(col("favourite") != col("artistid"))
        .groupBy("favourite", "artistid")
        .count()
        .join(popularity, "artistid")
        .join(
            favourites.groupBy("favourite").agg(count("*").alias("fans")), "favourite"
        )
        .select("favourite", "artistid", excess.alias("excess"))
        .filter(col("excess") > 0)
    )
    order_by = [desc("excess"), "artistid"]
    return materialize(
        top_n_per_group(
            cooccurrences, ["favourite"], order_by, policy.neighbours, "place"
        )
    )


def _candidate_struct(artist: Column, score: Column, excess: Column) -> Column:
    """Build a candidate array element. A null score excludes the artist from the recommendations."""
    score = score.cast("double").alias("score")
    excess = excess.cast("double").alias("excess")
    return struct(artist.alias("artistid"), score, excess)


def _popular_candidates(
    users: DataFrame, ranking: DataFrame, policy: RecommendationPolicy
) -> DataFrame:
    """Return enough cohort ranking pages to fill each user's list after excluding played artists."""
    candidates = collect_list(
        _candidate_struct(col("artistid"), col("score"), lit(None))
    ).alias("offers")
    pages = ranking.groupBy(
        "cohort", floor(col("rank") / _PAGE_SIZE).alias("page")
    ).agg(candidates)
    page_numbers = sequence(
        lit(0), floor((F.size("played") + policy.length - 1) / _PAGE_SIZE)
    )
    user_pages = users.select("userid", "cohort", explode(page_numbers).alias("page"))
    return user_pages.join(materialize(pages), ["cohort", "page"]).select(
        "userid", "offers"
    )


def _neighbour_candidates(
    users: DataFrame,
    neighbours: DataFrame,
    ranking: DataFrame,
    policy: RecommendationPolicy,
) -> DataFrame:
    """Return the neighbours of each user's favourites, with their scores in that user's cohort."""
    favourites = users.select("userid", "cohort", _explode_favourites(policy))
    join_keys = ["cohort", "favourite"]
    candidate = _candidate_struct(col("artistid"), col("score"), col("excess"))
    candidate_lists = (
        favourites.select(join_keys)
        .distinct()
        .join(neighbours, "favourite")
        .join(ranking, ["cohort", "artistid"])
        .groupBy(join_keys)
        .agg(collect_list(candidate).alias("offers"))
    )
    return favourites.join(materialize(candidate_lists), join_keys).select(
        "userid", "offers"
    )
