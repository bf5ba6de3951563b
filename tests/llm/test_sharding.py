from collections import Counter

import pytest

from swipebeat.llm import queries
from swipebeat.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.comparing import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    shards = make_shard_names(37)
    table = build_lookup_table(shards, 5003)
    assert set(Counter(table).values()) == {5003 // 37, 5003 // 37 + 1}
    assert build_lookup_table(shards[::-1], 5003) == table


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    shards = make_shard_names(50)
    before = build_lookup_table(shards)
    after = build_lookup_table(shards[:20] + shards[21:])
    reassigned = [
        old
        for old, new in zip(before, after, strict=True)
        if old not in (new, shards[20])
    ]
    assert len(reassigned) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abcd"), 3)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark, tmp_path):
    df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "slot", "shard", "number"
    )
    shards = make_shard_names(5)
    assigned_df = assign_shards(df, shards, table_size=101)
    table = build_lookup_table(shards, 101)
    rows = assigned_df.collect()
    assert sorted(assigned_df.columns) == sorted(df.columns)
    assert all(row.shard == table[row.slot] and row.number == "extra" for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert collect_sorted_rows(assigned_df, "doc_id", "text") == collect_sorted_rows(
        df, "doc_id", "text"
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        assigned_df, *columns
    )


def test_query_distributes_documents_without_a_shuffle(spark, large_dir):
    placement_df = queries.shard_placement(spark, large_dir)
    assert "hashpartitioning" not in physical_plan(
        placement_df
    ) and not uses_python_workers(placement_df)
    sizes = [size for _, size in placement_df.groupBy("shard").count().collect()]
    assert len(sizes) == queries.NUM_SHARDS and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), ["only"], table_size=2).isEmpty()
