"""Listener cohorts, their top artists, and the resulting target audience for each artist."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, row_number

from swipebeat.scratch import materialize
from swipebeat.session import run_concurrently


def activity_cohort(plays: Column) -> Column:
    """Bucket play counts by log2: 0 for one play, 1 for 2-3, 2 for 4-7, and so on."""
    return length(F.bin(plays)) - 1


def assign_activity_cohorts(user_plays: DataFrame) -> DataFrame:
    """Return each user's total ``plays`` and activity ``cohort``."""
    totals = user_plays.groupBy("userid").agg(F.sum("plays").alias("plays"))
    return totals.withColumn("cohort", activity_cohort(col("plays")))


def count_cohort_artist_plays(cohort_plays: DataFrame) -> DataFrame:
    """Sum ``plays`` per cohort and artist."""
    return cohort_plays.groupBy("cohort", "artistid").agg(F.sum("plays").alias("plays"))


def get_top_artists(play_counts: DataFrame) -> DataFrame:
    """Return each cohort's most played artists, keeping ties. Others are dropped pre-shuffle."""
    rank = F.rank().over(Window.partitionBy("cohort").orderBy(desc("plays")))
    top_artists = play_counts.withColumn("rank", rank).filter(col("rank") == 1)
    return top_artists.select("cohort", col("artistid").alias("topartistid"), "plays")


@dataclass(frozen=True)
class Targeting:
    """Notification targeting: every member of a cohort is notified about each of its top artists.

    Attributes:
        members: ``userid``, ``cohort`` and the user's ``plays`` in that cohort.
        favourites: ``cohort``, ``topartistid`` and the cohort's ``plays`` of that artist.
        overlapping: Whether a user may be in several cohorts.
    """

    members: DataFrame
    favourites: DataFrame
    overlapping: bool = True

    @classmethod
    def by_activity(cls, user_plays: DataFrame) -> "Targeting":
        """Build targeting from activity cohorts, given ``plays`` per user and artist."""
        user_plays = materialize(user_plays)
        members = materialize(assign_activity_cohorts(user_plays))
        cohort_plays = user_plays.join(members.select("userid", "cohort"), "userid")
        top_artists = materialize(
            get_top_artists(count_cohort_artist_plays(cohort_plays))
        )
        return cls(members, top_artists, overlapping=False)

    @classmethod
    def by_assignment(cls, cohort_plays: DataFrame) -> "Targeting":
        """Build targeting from materialized artist plays with model-assigned cohorts."""
        members = cohort_plays.groupBy("userid", "cohort").agg(
            F.sum("plays").alias("plays")
        )
        return cls(
            *run_concurrently(
                cohort_plays.sparkSession,
                lambda: materialize(members),
                lambda: materialize(
                    get_top_artists(count_cohort_artist_plays(cohort_plays))
                ),
            )
        )

    def cohort_summary(self) -> DataFrame:
        """Return each cohort's top artists with its number of ``listeners``."""
        cohort_sizes = self.members.groupBy("cohort").agg(count("*").alias("listeners"))
        return self.favourites.join(cohort_sizes, "cohort")

    def audiences(self) -> DataFrame:
        """Return the distinct (``topartistid``, ``userid``) pairs across all cohorts."""
        pairs = self.members.join(self.favourites, "cohort").select(
            "topartistid", "userid"
        )
        return pairs.distinct() if self.overlapping else pairs


def assign_audience_ids(audiences: DataFrame) -> DataFrame:
    """Assign each audience a ``clusterid``: 1 plus the row count of all artists with a smaller ID.

    This equals the row's rank by artist, but uses a running total of per-artist counts to avoid
    sorting all rows in a single partition.
    """
    size = col("size")
    rank = F.sum(size).over(Window.orderBy("topartistid")) - size + 1
    audience_ids = (
        audiences.groupBy("topartistid")
        .agg(count("*").alias("size"))
        .select("topartistid", rank.alias("clusterid"))
    )
    return audiences.join(audience_ids, "topartistid").select(
        col("userid").alias("tonotifyuserid"), "topartistid", "clusterid"
    )


def rank_artists(user_plays: DataFrame) -> DataFrame:
    """Return each artist's plays, listeners, play share and dense rank per activity cohort, sorted.

    The rank is computed over a cohort's distinct play counts, which keeps the window small: n plays
    produce at most sqrt(2n) distinct counts.
    """
    user_plays = materialize(user_plays)
    members = materialize(
        assign_activity_cohorts(user_plays).select("userid", "cohort")
    )
    artist_counts = materialize(
        user_plays.join(members, "userid")
        .groupBy("cohort", "artistid")
        .agg(F.sum("plays").alias("plays"), count("*").alias("listeners"))
    )
    cohort_window = Window.partitionBy("cohort")
    play_count_ranks = (
        artist_counts.groupBy("cohort", "plays")
        .agg(F.sum("plays").alias("level_plays"))
        .select(
            "cohort",
            "plays",
            (col("plays") / F.sum("level_plays").over(cohort_window)).alias(
                "play_share"
            ),
            row_number()
            .over(cohort_window.orderBy(desc("plays")))
            .alias("artist_rank"),
        )
    )
    ranked = artist_counts.join(play_count_ranks, ["cohort", "plays"])
    return ranked.select(*artist_counts.columns, "play_share", "artist_rank").orderBy(
        "cohort", desc("plays"), "artistid"
    )
