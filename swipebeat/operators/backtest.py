"""Point-in-time backtesting: reconstruct each card's state before each transaction.

The history is unique by card and second, so partitioning by day limits a task to 86,400 rows per
card regardless of skew. The history is read more than once, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from swipebeat.functions.dates import SECONDS_PER_DAY, period_number, period_start
from swipebeat.functions.geo import travel_speed
from swipebeat.functions.numbers import f1_score, ratio_or_zero
from swipebeat.functions.rules import (
    FRAUD,
    GENUINE,
    REFRESH_SECONDS,
    FraudRules,
    LimitPolicy,
    fires,
    ucl_from_amounts,
    rule_low_score,
    rule_over_ucl,
)
from swipebeat.operators.columns import bind_once
from swipebeat.operators.history import HISTORY_KEY, filter_genuine, filter_labelled
from swipebeat.operators.postcodes import with_distance
from swipebeat.operators.scoring import (
    previous_location_lookups,
    with_previous_location,
)
from swipebeat.operators.sequences import NearestValues, with_nearest_values

# The history contains no NaN, so NaN can mark a null amount, which still counts towards the window.
_MISSING_SENTINEL = float("nan")


def build_travel_legs(history: DataFrame, postcode_df: DataFrame) -> DataFrame:
    """Return one row for each pair of consecutive transactions on a card."""
    lookback_df = _with_card_lookbacks(
        history.select(*HISTORY_KEY, "postcode"), previous_location_lookups()
    )
    return _with_travel(lookback_df, postcode_df).filter(col("gap_seconds").isNotNull())


def with_prior_limit(
    history: DataFrame, policy: LimitPolicy = LimitPolicy()
) -> DataFrame:
    """Add the limit computed from the card's prior genuine rows, and an ``over_limit`` flag."""
    return _with_limit(_with_card_lookbacks(history, _amount_lookback(policy)), policy)


def build_limit_versions(
    history: DataFrame,
    policy: LimitPolicy = LimitPolicy(),
    refresh_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Return each limit and last location that periodic refreshes would have published.

    Each version is effective from ``valid_from`` until ``valid_to``.
    """

    def first_refresh_after(seconds: Column) -> Column:
        return period_start(seconds, refresh_seconds) + refresh_seconds

    lookups = _amount_lookback(policy) | {
        "_next": NearestValues(col("transaction_dt"), ahead=True)
    }
    amounts_with_current = array_prepend(
        "_basis", coalesce("amount", lit(_MISSING_SENTINEL))
    )
    return (
        _with_card_lookbacks(filter_genuine(history), lookups)
        .select(
            "card_id",
            first_refresh_after(col("transaction_dt")).alias("valid_from"),
            first_refresh_after(get("_next", 0)).alias("valid_to"),
            _ucl_from_lookback(
                F.slice(amounts_with_current, 1, policy.transactions), policy
            ).alias("ucl"),
            "postcode",
            "transaction_dt",
        )
        .filter(~col("valid_from").eqNullSafe(col("valid_to")))
    )


def build_labelled_cases(
    history: DataFrame,
    card_holders: DataFrame,
    postcode_df: DataFrame,
    policy: LimitPolicy = LimitPolicy(),
) -> DataFrame:
    """Return the rows labelled GENUINE or FRAUD, with the inputs the rules would have received."""
    labelled_df = filter_labelled(
        _with_card_lookbacks(
            history, previous_location_lookups() | _amount_lookback(policy)
        )
    )
    scored_df = labelled_df.join(
        card_holders.select("card_id", "score"), "card_id", "left"
    )
    cases = _with_travel(_with_limit(scored_df, policy), postcode_df)
    return cases.select(
        *HISTORY_KEY, "status", "amount", "prior_ucl", "score", "km_per_second"
    )


def evaluate_rules(cases: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each rule and for ``any_rule``.

    ``cases`` is the output of ``build_labelled_cases``.
    """
    predictions = {
        "over_ucl": fires(rule_over_ucl(col("amount"), col("prior_ucl"))),
        "low_score": fires(rule_low_score(col("score"), rules.min_score)),
        "too_fast": fires(col("km_per_second") > rules.max_km_per_second),
    }
    predictions["any_rule"] = greatest(*predictions.values())
    is_fraud = col("status") == FRAUD
    confusion_matrices = [
        struct(
            lit(name).alias("rule_name"),
            count_if(is_flagged & is_fraud).alias("true_pos"),
            count_if(is_flagged & ~is_fraud).alias("false_pos"),
            count_if(~is_flagged & is_fraud).alias("false_neg"),
            count_if(~is_flagged & ~is_fraud).alias("true_neg"),
        )
        for name, is_flagged in predictions.items()
    ]
    true_pos = col("true_pos")
    return (
        cases.agg(array(*confusion_matrices).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("precision", ratio_or_zero(true_pos, true_pos + col("false_pos")))
        .withColumn("recall", ratio_or_zero(true_pos, true_pos + col("false_neg")))
        .withColumn("f1", f1_score(col("precision"), col("recall")))
    )


def _with_card_lookbacks(
    history: DataFrame, lookups: dict[str, NearestValues]
) -> DataFrame:
    day = period_number(col("transaction_dt"), SECONDS_PER_DAY)
    return with_nearest_values(history, ["card_id"], ["transaction_dt"], [day], lookups)


def _amount_lookback(policy: LimitPolicy) -> dict[str, NearestValues]:
    amount = when(col("status") == GENUINE, coalesce("amount", lit(_MISSING_SENTINEL)))
    return {"_basis": NearestValues(amount, policy.transactions)}


def _ucl_from_lookback(lookback: Column, policy: LimitPolicy) -> Column:
    return bind_once(
        array_remove(lookback, _MISSING_SENTINEL),
        lambda amounts: ucl_from_amounts(amounts, policy.sigmas),
    )


def _with_limit(lookback_df: DataFrame, policy: LimitPolicy) -> DataFrame:
    prior_columns = {
        "prior_count": size("_basis"),
        "prior_ucl": _ucl_from_lookback(col("_basis"), policy),
    }
    over_limit = fires(rule_over_ucl(col("amount"), col("prior_ucl")))
    return (
        lookback_df.withColumns(prior_columns)
        .withColumn("over_limit", over_limit)
        .drop("_basis")
    )


def _with_travel(lookback_df: DataFrame, postcode_df: DataFrame) -> DataFrame:
    """Add the time, distance and speed since the card's previous row (null for its first row)."""
    with_prev_df = with_previous_location(lookback_df)
    current_dt = col("transaction_dt")
    prev_dt = col("prev_dt")
    return with_distance(with_prev_df, postcode_df).select(
        *with_prev_df.drop("prev_dt").columns,
        (current_dt - prev_dt).alias("gap_seconds"),
        "km",
        travel_speed(col("km"), current_dt, prev_dt).alias("km_per_second"),
    )
