import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from swipebeat.llm import queries, queries_sql
from swipebeat.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)

# Over a third of the rows share one text, and that group's highest doc_id is itself duplicated.
ROWS = [
    *edge_case_rows(),
    *((n, "popular" if n % 2 else f"text {n % 40}", "a") for n in range(100, 200)),
    (199, "popular", "b"),
    (300, "Popular", "a"),
    (301, "popular ", "a"),
]


def reference_groups():
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda n: (n is not None, n or 0), reverse=True)
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    df = with_conflicting_columns(
        documents(spark, ROWS), "digest", "winner", "group_size", "kept"
    )
    groups = reference_groups()
    assert_rows(
        find_exact_duplicates(df, counters),
        [
            (
                doc_id,
                ids[0],
                len(ids),
                rank == 0,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for text, ids in groups.items()
            for rank, doc_id in enumerate(ids)
        ],
    )
    deduplicated = drop_exact_duplicates(df, counters)
    assert deduplicated.columns == df.columns
    assert_rows(
        deduplicated.fillna("", "text").select("doc_id", "text", "digest"),
        [(ids[0], text, "extra") for text, ids in groups.items()],
    )


@pytest.mark.parametrize("chunk_rows", [16, 10_000])
def test_misra_gries_estimates_are_within_error_bound(spark, chunk_rows):
    rng = random.Random(1)
    values = [int(rng.paretovariate(0.7)) for _ in range(3000)]
    df = documents(spark, [(value,) for value in values])
    estimates = dict(misra_gries(df, "doc_id", 9, chunk_rows).collect())
    assert 0 < len(estimates) <= 9
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= estimates.get(value, 0) <= count


def test_heavy_hitter_duplicates_are_dropped_before_shuffle(spark, small_dir):
    deduplicated = drop_exact_duplicates(queries.read_corpus_table(spark, small_dir))
    plan = physical_plan(deduplicated)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert not uses_python_workers(deduplicated)


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS)
    actual = queries.exact_duplicate_groups(spark, medium_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
