import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from swipebeat.llm import queries
from swipebeat.llm.components import find_connected_components
from swipebeat.llm.pigeonring import RingMasks, find_near_duplicate_edges
from swipebeat.llm.simhash import (
    SimHashPolicy,
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text, width=3):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    )
    return reference_components(fingerprints, edges)


def reference_groups(rows, max_distance=2):
    """Return ``(doc_id, fingerprint, component_id)`` per row and the minimum id per component."""
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = brute_force_components(set(fingerprints), max_distance)
    ids_by_component = defaultdict(list)
    for row, bits in zip(rows, fingerprints, strict=True):
        ids_by_component[components[bits]] += [] if row[0] is None else [row[0]]
    min_ids = {
        component: min(doc_ids, default=None)
        for component, doc_ids in ids_by_component.items()
    }
    expected_rows = [
        (row[0], bits, min_ids[components[bits]])
        for row, bits in zip(rows, fingerprints, strict=True)
    ]
    return expected_rows, list(min_ids.values())


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    rows = [
        *edge_case_rows(5000),
        (20, "a b"),
        (21, "A  B\tc"),
        (22, "a b c d"),
        (23, "la " * 70_000),
    ]
    actual_df = documents(spark, rows).select(
        "doc_id", simhash_fingerprint(col("text"), width)
    )
    assert_rows(
        actual_df, [(row[0], reference_fingerprint(row[1], width)) for row in rows]
    )


@pytest.mark.parametrize("max_distance", range(8))
def test_pigeonring_filter_has_no_false_negatives(max_distance):
    rng = random.Random(1)
    rings = RingMasks(max_distance)
    starts = rings.add(0)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        chain_distances = [
            [(diff_bits & mask).bit_count() for mask in rings.masks[s]] for s in starts
        ]
        assert (np.array(chain_distances) <= rings.budgets).all(axis=1).any()


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 512), (2, 512), (2, 12), (3, 512)]
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, bucket_size):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        )
        for centre in centres
        for _ in range(100)
    }
    df = documents(spark, [(bits,) for bits in fingerprints]).selectExpr(
        "doc_id AS fingerprint"
    )
    edges = find_near_duplicate_edges(df, max_distance, bucket_size).collect()
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("max_distance", [1, 2, 7])
def test_bucket_splitting_terminates(max_distance):
    rings, equal_bits = RingMasks(max_distance), 0

    def key_length(start):
        return rings.key_bits(start).bit_count()

    while rings.can_split(start := min(rings.add(equal_bits), key=key_length)):
        assert key_length(start) > equal_bits.bit_count()
        equal_bits = rings.key_bits(start)


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_components_are_independent_of_per_task_edge_limit(spark, task_links):
    edges = [(n, n + 1) for n in range(150) if n != 70] + [
        (500, n) for n in range(501, 560)
    ]
    members = defaultdict(set)
    labels = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    for node, component in labels.select("node", "component").collect():
        members[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, members.values())) == set(
        reference_components(nodes, edges).values()
    )


def test_groups_and_deduplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    original = generate_text(rng, 1500)
    variants = [
        (100 + n, f"{original} {generate_text(rng, n)}", "a") for n in range(25)
    ]
    rows = [
        *edge_case_rows(2000),
        *variants,
        *((200 + n, "the same short text", None) for n in range(30)),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component", "first", "leader"
    )
    expected, representative_ids = reference_groups(rows, max_distance=3)
    assert len(representative_ids) < len({bits for _, bits, _ in expected})

    policy = SimHashPolicy(max_distance=3)
    assert_rows(find_near_duplicates(df, policy), expected)
    deduped_df = drop_near_duplicates(df, policy)
    assert deduped_df.columns == df.columns
    assert_rows(
        deduped_df.select("doc_id", "fingerprint"),
        [(doc_id, "extra") for doc_id in representative_ids],
    )


def test_query_returns_hex_fingerprints(spark, small_dir):
    expected, _ = reference_groups(
        queries.read_corpus_table(spark, small_dir).collect()
    )
    expected_hex = [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, small_dir), expected_hex)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
