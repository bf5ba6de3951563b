import random
import re
from collections import Counter

import pytest

from swipebeat.llm import queries
from swipebeat.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    VoteModel,
    evaluate_quality,
    compute_text_signals,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return *counts, len(repeated_positions), failed


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "b\r\n", "#|", " ", "\n"]
    random_rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(80)]
    rows = [
        *edge_case_rows(),
        *random_rows,
        (200, "la " * 20_000),
        (201, "la " * 5),
        (202, "la " * 6),
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, rows), "tokens", "votes", "kept", *COUNT_COLUMNS
        )
    )
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert_rows(evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_vote_model_recovers_true_rule_accuracies():
    rng = random.Random(2)
    good_accuracies = (0.98, 0.95, 0.92, 0.99, 0.94)
    bad_accuracies = (0.9, 0.6, 0.8, 0.3, 0.7)
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.75 else BAD
        accuracies = good_accuracies if true_label == GOOD else bad_accuracies
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = VoteModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(good_accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(bad_accuracies, abs=0.03)


def test_tolerates_single_bad_vote_but_drops_junk(spark):
    rng = random.Random(3)
    clean = [(n, generate_text(rng, 90)) for n in range(100)]
    unpunctuated = [
        (n, generate_text(rng, 90).replace(".", "")) for n in range(100, 106)
    ]
    junk = [
        (n, generate_text(rng, 90).replace(" ", "$$$ ") + "$$$")
        for n in range(200, 220)
    ]
    evaluated_rows = evaluate_quality(
        documents(spark, clean + unpunctuated + junk)
    ).collect()
    assert {row.doc_id for row in evaluated_rows if row.kept} == set(range(106))
    assert all(BAD in row.votes for row in evaluated_rows if row.doc_id >= 100)


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    clean_df = documents(
        spark, [(n, generate_text(rng, 10 + 7 * n)) for n in range(60)]
    )
    assert evaluate_quality(clean_df).filter("kept").count() == 60


def test_verdicts_agree_with_unseen_labels(spark, medium_dir):
    verdicts = queries.quality_rule_verdicts(spark, medium_dir).filter(
        "NOT base_failed"
    )
    rows = verdicts.join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_signals_use_no_python_workers(spark, small_dir):
    assert not uses_python_workers(
        compute_text_signals(queries.read_corpus_table(spark, small_dir))
    )
