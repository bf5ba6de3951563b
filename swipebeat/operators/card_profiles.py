"""Card profiles: spending limit, last genuine location and time, credit score and member details."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, max_by, stddev_pop, when

from swipebeat.functions.rules import AMOUNT_TOLERANCE, LimitPolicy, upper_control_limit
from swipebeat.operators.columns import select_and_rename
from swipebeat.operators.history import filter_genuine
from swipebeat.operators.keyed import latest_per_key
from swipebeat.operators.ranking import top_n_per_group

MEMBER_COLUMNS = [
    "member_id",
    "member_joining_dt",
    "card_purchase_dt",
    "country",
    "city",
]
LOCATION_COLUMNS = ["postcode", "transaction_dt"]


def get_latest_genuine_rows(history: DataFrame, n: int) -> DataFrame:
    """Return each card's latest ``n`` genuine rows, with all columns plus ``txrank``."""
    newest_first = [desc("transaction_dt")]
    return top_n_per_group(
        filter_genuine(history), ["card_id"], newest_first, n, "txrank"
    )


def get_last_n_transactions(
    history: DataFrame, n: int = LimitPolicy.transactions
) -> DataFrame:
    """Return each card's latest ``n`` genuine transactions; ``txrank`` is 1 for the latest."""
    return get_latest_genuine_rows(history, n).select(
        "card_id",
        "txrank",
        "transaction_dt",
        "member_id",
        "amount",
        "postcode",
        "pos_id",
    )


def amount_statistics(window: WindowSpec | None = None) -> tuple[Column, Column]:
    """Return the mean and population standard deviation of ``amount`` over a group or ``window``.

    If all amounts are equal, the mean is exactly that amount, avoiding floating-point error.
    """
    min_amount, max_amount, mean, stddev = (
        agg_func("amount") if window is None else agg_func("amount").over(window)
        for agg_func in (F.min, F.max, avg, stddev_pop)
    )
    return when(min_amount == max_amount, min_amount).otherwise(mean), stddev


def compute_card_amount_stats(recent_transactions: DataFrame) -> DataFrame:
    """Compute each card's recent amount statistics and its latest location and time."""
    mean, stddev = amount_statistics()
    return recent_transactions.groupBy("card_id").agg(
        mean.alias("moving_average"),
        stddev.alias("std_dev"),
        max_by("postcode", "transaction_dt").alias("postcode"),
        F.max("transaction_dt").alias("transaction_dt"),
    )


def compute_card_limits(
    history: DataFrame, policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Compute ``ucl`` and the last genuine location and time for each card with a genuine row."""
    stats = compute_card_amount_stats(
        get_latest_genuine_rows(history, policy.transactions)
    )
    ucl = upper_control_limit(col("moving_average"), col("std_dev"), policy.sigmas)
    return stats.select("card_id", ucl.alias("ucl"), *LOCATION_COLUMNS)


def build_card_holders(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the member details and credit score for each card."""
    return members.join(scores, "member_id", "left").select(
        "card_id", "score", *MEMBER_COLUMNS
    )


def join_card_details(
    cards: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Left join the card holder's score and details onto ``cards`` (null where unknown)."""
    return cards.join(build_card_holders(members, scores), "card_id", "left")


def build_card_profiles(
    history: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Build a profile for every card that has a genuine transaction."""
    return join_card_details(compute_card_limits(history, policy), members, scores)


def get_last_locations(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the location, time and ``extra_columns`` of each card's latest message by offset."""
    locations = transactions.select(
        "card_id", "msg_offset", *LOCATION_COLUMNS, *extra_columns
    )
    return latest_per_key(locations, ["card_id"], "msg_offset").drop("msg_offset")


def diff_profiles(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cards ``added``, ``removed`` or ``changed`` between two snapshots.

    A card has changed if its limit, last location or last transaction time differs.
    """

    def prefix_columns(profiles: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "ucl": f"{prefix}_ucl",
            "postcode": f"{prefix}_postcode",
            "transaction_dt": f"{prefix}_dt",
        }
        renamed_df = select_and_rename(
            profiles, {"card_id": "card_id", **column_mapping}
        )
        return renamed_df.withColumn(f"in_{prefix}", lit(True))

    def is_unchanged(field: str) -> Column:
        return col(f"old_{field}").eqNullSafe(col(f"new_{field}"))

    limit_unchanged = is_unchanged("ucl") | (
        F.abs(col("old_ucl") - col("new_ucl")) <= AMOUNT_TOLERANCE
    )
    change_kind = (
        when(col("in_new").isNull(), "removed")
        .when(col("in_old").isNull(), "added")
        .when(limit_unchanged & is_unchanged("postcode") & is_unchanged("dt"), None)
        .otherwise("changed")
    )
    value_columns = [
        f"{prefix}_{field}"
        for field in ("ucl", "postcode", "dt")
        for prefix in ("old", "new")
    ]
    return (
        prefix_columns(old_df, "old")
        .join(prefix_columns(new_df, "new"), "card_id", "full")
        .select("card_id", change_kind.alias("change_kind"), *value_columns)
        .filter(col("change_kind").isNotNull())
    )
