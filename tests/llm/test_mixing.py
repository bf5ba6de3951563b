import math
import random
from collections import Counter, defaultdict

import pytest

from swipebeat.llm import queries
from swipebeat.llm.mixing import (
    MixPolicy,
    SourceMix,
    cyclic_weights,
    find_golden_ratio_stride,
    named_weights,
)
from tests.comparing import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)

POLICY = MixPolicy(block_words=16)


def make_corpus():
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "books", "code", "Zines", None], [12, 4, 2, 1, 3], k=200
    )
    return [
        (n, generate_text(rng, rng.randrange(1, 120)), source)
        for n, source in enumerate(sources)
    ]


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMix(documents(spark, make_corpus()), cyclic_weights((3, 1, 2)), POLICY)


def test_each_source_meets_its_target_word_count(spark):
    rows = [*make_corpus(), *edge_case_rows(3000), (900, "", "silent")]
    df = with_conflicting_columns(
        documents(spark, rows), "size", "target", "taken", "slot", "origin"
    )
    edge_case_mix = SourceMix(df, cyclic_weights((3, 1, 2)), POLICY)
    actual, (sizes, targets) = edge_case_mix.taken().collect(), reference_targets(rows)
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    sampled_words = Counter()
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5001)

    mixed_df = edge_case_mix.documents()
    assert mixed_df.columns == df.columns
    expected_copies = Counter()
    for row in actual:
        expected_copies[row.doc_id, row.size] += math.floor(
            row.taken / max(row.size, 1) + 0.5
        )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected_copies
    )


def test_blocks_have_equal_size_and_words_are_used_once_per_epoch(mix):
    spans_by_slot = defaultdict(list)
    usage_counts = Counter()
    for span in mix.spans().orderBy("position").collect():
        assert span.position == sum(
            previous.n_words for previous in spans_by_slot[span.slot]
        )
        spans_by_slot[span.slot].append(span)
        usage_counts.update(
            (span.doc_id, span.epoch, span.first_word + n) for n in range(span.n_words)
        )
    assert sorted(spans_by_slot) == list(range(len(spans_by_slot))) and set(
        usage_counts.values()
    ) == {1}
    assert all(
        len({span.source for span in spans}) == 1 for spans in spans_by_slot.values()
    )
    partial_block_sources = [
        spans[0].source
        for spans in spans_by_slot.values()
        if sum(s.n_words for s in spans) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))


def test_every_schedule_prefix_approximates_target_proportions(mix):
    schedule = mix.schedule().orderBy("slot").collect()
    totals = Counter(row.source_no for row in schedule)
    running_counts = Counter()
    for prefix_length, row in enumerate(schedule, 1):
        assert row.block == running_counts[row.source_no]
        running_counts[row.source_no] += 1
        assert all(
            abs(running_counts[s] - prefix_length * n / len(schedule)) < 4
            for s, n in totals.items()
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, mix):
    reordered_df = documents(spark, make_corpus()[::-1], 1)
    weights = cyclic_weights((3, 1, 2))
    spans = collect_sorted_rows(mix.spans())
    assert (
        collect_sorted_rows(SourceMix(reordered_df, weights, POLICY).spans()) == spans
    )
    assert (
        collect_sorted_rows(
            SourceMix(reordered_df, weights, MixPolicy(block_words=16, seed=1)).spans()
        )
        != spans
    )


def test_unweighted_sources_are_excluded_and_epochs_are_capped(spark):
    code_only_mix = SourceMix(
        documents(spark, make_corpus()), named_weights({"code": 1}), POLICY
    )
    copies = Counter(row.doc_id for row in code_only_mix.documents("slot").collect())
    assert copies == {
        doc_id: 2 for doc_id, _, source in make_corpus() if source == "code"
    }


@pytest.mark.parametrize("cells", [1, 2, 6, 1024, 30_030, 10**12])
def test_golden_ratio_stride_is_coprime_with_cell_count(cells):
    assert math.gcd(find_golden_ratio_stride(cells), cells) == 1


def test_mixing_uses_no_python_workers(mix):
    assert not uses_python_workers(mix.taken())


def test_text_column_is_shuffled_once(spark, small_dir, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(
        queries.build_weighted_mix(
            queries.read_corpus_table(spark, small_dir)
        ).documents()
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "text#" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_empty_table(spark):
    assert SourceMix(documents(spark, []), cyclic_weights((3, 1, 2))).taken().isEmpty()
