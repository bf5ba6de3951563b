"""The spending limit and the three fraud rules. Rules return null if any input is null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
)

GENUINE = "GENUINE"
FRAUD = "FRAUD"

# Amounts within this tolerance are treated as equal, so floating-point error cannot flip a verdict.
AMOUNT_TOLERANCE = 1e-6

REFRESH_SECONDS = 4 * 3600


@dataclass(frozen=True)
class LimitPolicy:
    """Spending limit settings for a card.

    The limit is the mean of the latest genuine amounts plus ``sigmas`` standard deviations.
    """

    transactions: int = 10
    sigmas: float = 3.0

    def __post_init__(self) -> None:
        if self.transactions < 1:
            raise ValueError("a spending limit needs at least one transaction")


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the credit score and travel speed rules."""

    min_score: int = 200
    max_km_per_second: float = 4.0


def upper_control_limit(mean: Column, stddev: Column, sigmas: float) -> Column:
    """Return the upper control limit (UCL): the mean plus ``sigmas`` standard deviations."""
    return mean + sigmas * stddev


def ucl_from_amounts(amounts: Column, sigmas: float) -> Column:
    """Compute the upper control limit of an array of amounts; null if the array is empty."""
    # Shift by the first amount for numerical stability; identical amounts yield exactly that value.
    first_amount = get(amounts, 0)

    def accumulate(acc: Column, amount: Column) -> Column:
        offset = amount - first_amount
        return array(acc[0] + offset, acc[1] + offset * offset)

    def compute_ucl(acc: Column) -> Column:
        mean_offset, mean_sq_offset = (
            try_divide(acc[i], size(amounts)) for i in (0, 1)
        )
        stddev = sqrt(greatest(mean_sq_offset - mean_offset * mean_offset, lit(0.0)))
        return upper_control_limit(first_amount + mean_offset, stddev, sigmas)

    return aggregate(
        amounts, lit([0.0, 0.0]).cast("array<double>"), accumulate, compute_ucl
    )


def rule_over_ucl(amount: Column, ucl: Column) -> Column:
    """Check whether the amount exceeds the card's upper control limit."""
    return amount - ucl > AMOUNT_TOLERANCE


def rule_low_score(score: Column, min_score: int) -> Column:
    """Check whether the member's credit score is below ``min_score``."""
    return score < min_score


def rule_too_fast(
    distance_km: Column, gap_seconds: Column, max_km_per_second: float
) -> Column:
    """Check whether travel speed exceeds the maximum; true for any movement in zero seconds."""
    return distance_km > max_km_per_second * F.abs(gap_seconds)


def fires(rule: Column) -> Column:
    """Return the result of ``rule``, treating null as false."""
    return coalesce(rule, lit(False))
