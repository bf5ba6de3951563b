"""Test that skew-aware operators return the same results as their naive equivalents."""

import random

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, floor, spark_partition_id

from swipebeat.operators import categories, keyed
from swipebeat.operators.categories import (
    apply_index,
    index_to_string,
    build_string_index,
)
from swipebeat.operators.graph import connected_components
from swipebeat.operators.keyed import (
    latest_per_key,
    make_key_filter,
    upsert_columns,
    upsert_rows,
)
from swipebeat.operators.ranking import with_row_index, top_n_per_group
from swipebeat.operators.sequences import (
    NearestValues,
    find_hot_keys,
    with_nearest_values,
)
from swipebeat.scratch import materialize
from tests.comparing import assert_rows, physical_plan, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_IDS


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: one key has most of the rows, and another has mostly null values."""
    rng = random.Random(3)
    rows = []
    for time in rng.sample(range(-2000, 4000), 2500):
        key = rng.choices(["busy", "sparse", f"k{rng.randrange(40)}"], [6, 2, 1])[0]
        has_value = rng.random() < (0.02 if key == "sparse" else 0.7)
        rows.append((key, time, rng.randrange(100) if has_value else None))
    return spark.createDataFrame(rows, "key string, time bigint, value bigint").cache()


@pytest.mark.parametrize("widths", [[1], [7], [500], [600, 20]])
def test_nearest_values_cross_slice_boundaries_in_both_directions(events, widths):
    def reference_nearest_values(rows, count):
        values_by_key, values_by_time = {}, {}
        for key, time, value in rows:
            values_by_time[time] = values_by_key.get(key, [])[:count]
            values_by_key[key] = ([] if value is None else [value]) + values_by_time[
                time
            ]
        return values_by_time

    rows = sorted(events.collect(), key=lambda row: row.time)
    preceding = reference_nearest_values(rows, 4)
    following = reference_nearest_values(rows[::-1], 2)
    slices = [floor(col("time") / width) for width in widths]
    specs = {
        "behind": NearestValues(col("value"), 4),
        "ahead": NearestValues(col("value"), 2, ahead=True),
    }
    assert find_hot_keys(events, "key") == ["busy", "sparse"]
    assert_rows(
        with_nearest_values(events, ["key"], ["time"], slices, specs),
        [(*row, preceding[row.time], following[row.time]) for row in rows],
    )


def test_nearest_values_distribute_hot_key_across_partitions(events, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    slices = [floor(col("time") / 50)]
    specs = {"last": NearestValues(col("value"))}
    result_df = with_nearest_values(
        events.repartition("key"), ["key"], ["time"], slices, specs
    )
    partition_ids = [
        row[0] for row in result_df.select(spark_partition_id(), "last").collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(events, n):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("time")))
    expected = [
        row
        for row in events.withColumn("place", row_number).collect()
        if row.place <= n
    ]
    assert_rows(top_n_per_group(events, ["key"], [desc("time")], n, "place"), expected)


def test_row_index_is_contiguous_across_range_partitions(events, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    index = F.row_number().over(Window.partitionBy("key").orderBy(desc("time"))) - 1
    indexed_df = with_row_index(events, ["key"], [desc("time")], "index")
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(
        events.withColumn("index", index)
    )


def test_string_index_matches_string_indexer_and_round_trips(events):
    string_index = build_string_index(events, ["key"])
    labels = StringIndexer(inputCol="key", outputCol="index").fit(events).labels
    indexed_df = apply_index(events, string_index, {"key": "index"})
    decoded_df = index_to_string(indexed_df, string_index, "key", "index", "again")
    expected = [(label, index, label) for index, label in enumerate(labels)]
    assert_rows(decoded_df.select("key", "index", "again").distinct(), expected)


@pytest.mark.parametrize("broadcast", [2, 1000])
def test_large_index_is_independent_of_broadcast_limit(events, monkeypatch, broadcast):
    monkeypatch.setattr(categories, "BROADCAST_CATEGORIES", broadcast)
    string_index = build_string_index(events.filter("key != 'k7'"), ["key"])
    size = string_index.count()
    indexed_df = categories.apply_large_index(
        events, string_index, size, "key", "index"
    )
    assert_rows(
        indexed_df,
        apply_index(events, string_index, {"key": "index"}, {"key": size}).collect(),
    )


@pytest.mark.parametrize("pushed", [3, 2000])
def test_key_filter_uses_pushdown_for_few_keys_and_join_for_many(
    spark, monkeypatch, pushed
):
    monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", pushed)
    ids = [(key,) for key in [*EDGE_CASE_IDS, "it's"]]
    table = materialize(spark.createDataFrame([*ids, ("other",), (None,)], "k string"))
    filtered_df = make_key_filter(
        spark.createDataFrame([*ids, *ids, (None,)], "k string"), "k"
    )(table)
    assert ("PushedFilters: [In(k" in physical_plan(filtered_df)) == (pushed == 2000)
    assert_rows(filtered_df, ids)


@pytest.mark.parametrize("rows", [[], [("a", 0), ("a", 0), (None, -14400), ("", None)]])
def test_partitioned_materialize_handles_nulls_duplicates_and_empty_input(spark, rows):
    input_df = spark.createDataFrame(rows, "k string, period bigint")
    materialized_df = materialize(input_df, partition_by="period")
    assert materialized_df.dtypes == input_df.dtypes
    assert_rows(materialized_df, rows)


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, 3, "y")], "k string, n int, v string"
    )
    assert_rows(latest_per_key(df, ["k"], "n"), [("a", 2, None), (None, 3, "y")])


def test_upserts_replace_rows_or_columns_and_are_idempotent(spark):
    schema = "k string, a int, b int"
    target = spark.createDataFrame([("kept", 1, 1), ("hit", 2, 2)], schema)
    updates = spark.createDataFrame([("hit", None, 9), ("new", 8, 8)], schema)
    row_upsert_df = upsert_rows(upsert_rows(target, updates, ["k"]), updates, ["k"])
    column_upsert_df = upsert_columns(
        upsert_columns(target, updates.drop("b"), ["k"]), updates.drop("b"), ["k"]
    )
    assert_rows(row_upsert_df, [("kept", 1, 1), ("hit", None, 9), ("new", 8, 8)])
    assert_rows(column_upsert_df, [("kept", 1, 1), ("hit", None, 2), ("new", 8, None)])


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(100)]
    edges = spark.createDataFrame(
        [*chain, *star, ("p", "q"), ("q", "p"), ("x", "x")], "a string, b string"
    )
    components = (
        connected_components(edges).groupBy("component").agg(collect_list("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components.collect())
    assert actual == [
        sorted({n for edge in subgraph for n in edge})
        for subgraph in (chain, star, [("p", "q")])
    ]
