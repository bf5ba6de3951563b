"""Test skew handling when one key holds a third of the rows and auto-broadcast is disabled."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    floor,
    lit,
    md5,
    spark_partition_id,
    sqrt,
    when,
)

from swipebeat.models.cohorts import PlayIndexes
from swipebeat.operators import categories, listening, spreading
from swipebeat.operators.backtest import build_labelled_cases, evaluate_rules
from swipebeat.operators.keyed import prepare_skew_join_lookup
from swipebeat.operators.listening import artist_plays
from swipebeat.operators.scoring import (
    in_arrival_order,
    in_time_order,
    score_transactions,
)
from swipebeat.scratch import materialize
from tests.comparing import physical_plan, shuffle_row_counts

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def small_tables_count_as_large(configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


def skewed_key(num_keys):
    row_id = col("id")
    return when(row_id % 3 == 0, 0).otherwise(row_id % num_keys).cast("string")


def get_skew_join_keys(df):
    """Execute ``df`` and return the key of each join in which AQE split a skewed partition."""
    df.collect()
    return re.findall(r"Join\(skew=true\) \[(\w+)#", physical_plan(df))


@pytest.fixture(scope="module")
def transactions(spark):
    return spark.range(NUM_ROWS).select(
        (col("id") * 1000).alias("msg_offset"),
        skewed_key(500).alias("card_id"),
        sqrt("id").alias("amount"),
        skewed_key(500).alias("postcode"),
        floor(col("id") / 60).alias("transaction_dt"),
    )


def test_scoring_uses_skew_joins_for_card_and_postcode(spark, transactions):
    profiles = transactions.groupBy("card_id").agg(
        avg("amount").alias("ucl"),
        lit(300).alias("score"),
        F.min("postcode").alias("postcode"),
        F.min("transaction_dt").alias("transaction_dt"),
    )
    locations = spark.range(500).selectExpr(
        "string(id) postcode", "id / 9 lat", "id / 9 lon"
    )
    sequenced_df = in_arrival_order(transactions)
    scored_df = score_transactions(
        sequenced_df, prepare_skew_join_lookup(profiles), materialize(locations)
    )
    assert sorted(get_skew_join_keys(scored_df)) == [
        "card_id",
        "postcode",
        "prev_postcode",
    ]


def test_materialize_splits_skewed_partition_into_multiple_files(spark):
    df = spark.range(NUM_ROWS, numPartitions=4).select(
        "id", skewed_key(12).alias("period")
    )
    materialized_df = materialize(df, partition_by="period")
    assert sum("/period=0/" in path for path in materialized_df.inputFiles()) > 1


def test_artist_plays_uses_skew_join_for_hot_song(spark):
    activity = spark.range(NUM_ROWS).select(
        md5(col("id").cast("string")).alias("userid"),
        skewed_key(500).alias("songid"),
        lit("20231201").alias("date_orig"),
    )
    songs = spark.range(500).selectExpr("string(id) songid", "string(id % 7) artistid")
    assert get_skew_join_keys(artist_plays(activity, songs)) == ["songid"]


def test_artist_plays_aggregates_in_bounded_partitions_without_sorting(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(listening, "FEW_CREDITS", 100)
    activity = spark.range(NUM_ROWS).select(
        md5(col("id").cast("string")).alias("userid"),
        skewed_key(500).alias("songid"),
        lit("20231201").alias("date_orig"),
    )
    songs = spark.range(500).selectExpr("string(id) songid", "string(id % 7) artistid")
    plays = artist_plays(activity, songs).withColumn("task", spark_partition_id())
    rows_per_task = Counter(row.task for row in plays.collect())
    assert rows_per_task.total() == NUM_ROWS and max(rows_per_task.values()) < 2200
    assert get_skew_join_keys(plays) == ["songid"]
    assert "Sort" not in physical_plan(plays)


def test_in_time_order_shuffles_once_and_distributes_hot_card(transactions):
    sequenced_df = in_time_order(transactions).withColumn("task", spark_partition_id())
    assert NUM_ROWS <= sum(shuffle_row_counts(sequenced_df)) < 1.1 * NUM_ROWS
    assert len({row.task for row in sequenced_df.collect() if row.card_id == "0"}) == 8


def test_rule_evaluation_shuffles_materialized_history_once(
    spark, transactions, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    history = transactions.selectExpr(
        "card_id",
        "msg_offset DIV 10 AS transaction_dt",
        "amount",
        "postcode",
        "'GENUINE' status",
    )
    cardholders = spark.range(500).selectExpr("string(id) card_id", "300 score")
    locations = spark.range(500).selectExpr(
        "string(id) postcode", "id / 9 lat", "id / 9 lon"
    )
    evaluation = evaluate_rules(
        build_labelled_cases(materialize(history), cardholders, locations)
    )
    assert NUM_ROWS <= sum(shuffle_row_counts(evaluation)) < 1.1 * NUM_ROWS


def test_indexing_shuffles_plays_only_for_users_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(categories, "BROADCAST_CATEGORIES", 100)
    plays = spark.range(NUM_ROWS).select(
        skewed_key(5000).alias("userid"),
        (col("id") % 97).cast("string").alias("artistid"),
        date_from_unix_date((col("id") % 32).cast("int")).alias("play_date"),
        lit(1).alias("plays"),
    )
    indexed_df = PlayIndexes.fit(plays).index(plays)
    assert shuffle_row_counts(indexed_df).count(NUM_ROWS) == 1
    assert not re.search(
        r"hashpartitioning\((cast\(play_date|artistid)", physical_plan(indexed_df)
    )
    assert not get_skew_join_keys(indexed_df)


def test_listening_habits_shuffle_plays_once(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
    plays = spark.range(NUM_ROWS).select(
        skewed_key(5000).alias("userid"),
        (col("id") % 97).cast("string").alias("artistid"),
        date_from_unix_date((col("id") % 32).cast("int")).alias("play_date"),
        lit(2).alias("plays"),
    )
    habits = listening.compute_listening_habits(plays)
    assert shuffle_row_counts(habits) == [NUM_ROWS]
    assert ("0", 2 * 20_008, 97, 32) in habits.collect()


def test_indexing_above_broadcast_limit_does_not_sort(spark, monkeypatch):
    monkeypatch.setattr(categories, "BROADCAST_CATEGORIES", 100)
    df = spark.range(NUM_ROWS).select("id", skewed_key(5000).alias("userid"))
    string_index = spark.range(4000).selectExpr(
        "string(id) category", "id category_index"
    )
    indexed_df = categories.apply_large_index(
        df, string_index, 4000, "userid", "number"
    )
    actual = indexed_df.collect()
    assert len(actual) == NUM_ROWS and all(
        row.number == min(int(row.userid), 4000) for row in actual
    )
    assert "Sort" not in physical_plan(indexed_df)
