"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col, size

from swipebeat.functions import dates, geo, numbers, text, trend
from swipebeat.sources.raw import read_raw_table
from tests import brute_force


@pytest.fixture(scope="session")
def evaluate(spark):
    def apply(func, dtypes, rows):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split()))
        df = spark.createDataFrame(
            [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.select(func(*map(col, df.columns))).collect()]

    return apply


def test_transaction_times_parse_strictly_and_round_trip(evaluate):
    valid = [
        "29-02-2024 23:59:59",
        "12-03-2023 02:30:00",
        "31-12-1969 23:59:59",
        "01-01-0001 00:00:00",
    ]
    invalid = [
        "29-02-2023 00:00:00",
        "01-13-2023 00:00:00",
        "01-01-2023 24:00:00",
        "1-1-2023 1:00:00",
    ]
    invalid += [
        "01-01-2023 00:00:00\n",
        "01-01-0000 00:00:00",
        "2023-01-01 00:00:00",
        "",
        None,
    ]
    parsed = evaluate(dates.parse_transaction_time, "string", valid + invalid)
    assert parsed == [*map(brute_force.seconds, valid), *[None] * len(invalid)]
    assert (
        evaluate(dates.format_transaction_time, "bigint", parsed[: len(valid)]) == valid
    )


def test_date_parsers_require_valid_date_and_exact_format(evaluate):
    compact = [
        "20240229",
        "20230229",
        "2023121",
        "202312011",
        "2023-1-1",
        "２０２３1201",
    ]
    iso = ["2024-02-29", "2023-02-29", "2023-2-1", "2023-02-01T", "2023", " 2023-02-01"]
    expected = [date(2024, 2, 29), *[None] * 5]
    assert evaluate(dates.parse_compact_date, "string", compact) == expected
    assert evaluate(dates.parse_iso_date, "string", iso) == expected


def test_parse_decimal_rejects_non_decimal_literals(evaluate):
    values = ["+1.5e2", ".5", "5.", "1d", "0x10", "NaN", "Infinity", " 1", "1,5", ""]
    assert evaluate(numbers.parse_decimal, "string", values) == [
        150.0,
        0.5,
        5.0,
        *[None] * 7,
    ]


def test_known_distances(evaluate):
    point_pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 179.5, 0.0, -179.5),
        (0.0, 0.0, 0.0, 180.0),
    ]
    point_pairs += [(40.7, -73.9, 40.7, -73.9), (None, 0.0, 0.0, 0.0)]
    *known_km, same_point_km, null_input_km = evaluate(
        geo.great_circle_km, "double double double double", point_pairs
    )
    assert known_km == pytest.approx([111.18957696, 111.18957696, 180 * 111.18957696])
    assert (same_point_km, null_input_km) == (0.0, None)


@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 2), min_size=40)
)
def test_distance_is_symmetric_finite_and_non_negative(evaluate, point_pairs):
    reversed_pairs = [(*pair[2:], *pair[:2]) for pair in point_pairs]
    km = evaluate(
        geo.great_circle_km, "double double double double", point_pairs + reversed_pairs
    )
    assert km[: len(point_pairs)] == pytest.approx(km[len(point_pairs) :])
    assert all(math.isfinite(value) and value >= 0 for value in km)


def test_daypart_buckets_have_unequal_widths(evaluate):
    hours = [0, 6, 7, 12, 13, 18, 19, 23, 24, -1]
    assert evaluate(trend.daypart, "int", hours) == [
        0,
        0,
        25,
        25,
        50,
        50,
        75,
        75,
        75,
        75,
    ]


def test_recency_factor_upper_bounds_are_inclusive(evaluate):
    shares = [0.0, 0.4, 0.41, 0.6, 0.8, 0.81]
    assert evaluate(trend.recency_factor, "double", shares) == [1, 1, 4, 4, 8, 16]


def test_stddev_rounds_half_up_and_handles_large_values(evaluate):
    samples = [
        [10, 20, 30, 40],
        [1] * 15 + [2],
        [7],
        [5, 5, 5],
        [0, 6 * 10**9, 12 * 10**9],
    ]
    aggregates = [
        (len(s), sum(s), str(sum(value * value for value in s))) for s in samples
    ]

    def stddev(count, total, sum_of_squares):
        return trend.rounded_stddev(
            count, total, sum_of_squares.cast(trend.EXACT_INTEGER_TYPE)
        )

    assert evaluate(stddev, "bigint bigint string", aggregates) == [
        12.9,
        0.3,
        0.0,
        0.0,
        6e9,
    ]


def test_tokenization_and_stop_word_removal_match_spark_ml(spark, odd_dir):
    posts_df = (
        read_raw_table(spark, odd_dir, "social_profiles").select("tweet_text").dropna()
    )
    tokenizer = RegexTokenizer(inputCol="tweet_text", outputCol="tokens", pattern=r"\W")
    remover = StopWordsRemover(inputCol="tokens", outputCol="words")
    expected_df = remover.transform(tokenizer.transform(posts_df))
    actual_words = text.remove_stop_words(text.tokenize(col("tweet_text")))
    assert expected_df.filter(size("words") > 0).count() > 50
    assert expected_df.filter(actual_words != col("words")).isEmpty()
