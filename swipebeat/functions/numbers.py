"""Strict number parsing and helpers for NaN, infinity and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SMALL_INTEGER_PATTERN = r"\A[+-]?\d{1,9}\z"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double; null if malformed."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_small_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to nine digits; return null for anything else."""
    return when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("int"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_score(precision: Column, recall: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if both are 0."""
    return ratio_or_zero(2 * precision * recall, precision + recall)
