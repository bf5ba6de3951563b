import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipebeat.llm import queries
from swipebeat.llm.samples import SampleLimits, sample_labelled_texts
from swipebeat.llm.toxicity import (
    REJECT_THRESHOLD,
    ClassLanguageModels,
    ToxicityModel,
    ToxicityPolicy,
    drop_toxic,
    score_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
SUFFIXES = ["o", "as", "ing", "et"]


def make_corpus(seed, suffixes):
    """Generate a corpus in which every fifth document contains two synthetic insults."""
    rng = random.Random(seed)
    rows = []
    for doc_id in range(200):
        insults = [
            f"grumk{rng.choice(suffixes)}," for _ in range(2 * (doc_id % 5 == 0))
        ]
        rows.append(
            (
                doc_id,
                " ".join([generate_text(rng, 100), *insults, generate_text(rng, 20)]),
            )
        )
    return rows


def fit_model(spark, policy):
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    train_df = with_conflicting_columns(
        documents(spark, make_corpus(1, SUFFIXES)), "label"
    )
    return ToxicityModel.fit(
        train_df, spark.createDataFrame(labels, LABEL_SCHEMA), policy
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, ToxicityPolicy())


def test_probabilities_match_reference_and_sum_to_one():
    counts = {b"abc": (5, 0), b"abd": (1, 2), b"xbc": (0, 1), b"xyc": (2, 0)}

    def smooth(ngram, ngram_counts, backoff_prob):
        context_counts = [
            count
            for key, count in ngram_counts.items()
            if count and key[:-1] == ngram[:-1]
        ]
        discounted = max(ngram_counts.get(ngram, 0) - 0.75, 0)
        return (
            (discounted + 0.75 * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def reference_probability(ngram, toxic):
        prob = 1 / 256
        for length in (1, 2):
            continuations = Counter(
                key[1:] for key in {key[-length - 1 :] for key in counts}
            )
            prob = smooth(ngram[-length:], continuations, prob)
        if toxic:
            prob = smooth(
                ngram,
                {key: sum(class_counts) for key, class_counts in counts.items()},
                prob,
            )
        return smooth(
            ngram,
            {key: class_counts[toxic] for key, class_counts in counts.items()},
            prob,
        )

    ngrams = np.array([int.from_bytes(ngram) for ngram in counts])
    policy = ToxicityPolicy(order=3, shared_order=2)
    models = ClassLanguageModels(ngrams, np.array(list(counts.values())).T, policy)
    for context in (b"ab", b"xb", b"xy", b"qb", b"qq"):
        candidates = [context + bytes([byte]) for byte in range(256)]
        actual = models.probabilities(
            np.array([int.from_bytes(ngram) for ngram in candidates])
        )
        assert np.allclose(
            actual,
            [
                [reference_probability(ngram, toxic) for ngram in candidates]
                for toxic in (0, 1)
            ],
        )
        assert np.allclose(actual.sum(axis=1), 1)


@pytest.mark.parametrize("shared_order, endings", [(7, SUFFIXES), (2, ["ula", "ish"])])
def test_drops_insults_including_unseen_suffixes_at_low_shared_order(
    spark, shared_order, endings
):
    test_df = with_conflicting_columns(
        documents(spark, make_corpus(2, endings)), "score"
    )
    filtered_df = drop_toxic(
        test_df, fit_model(spark, ToxicityPolicy(shared_order=shared_order))
    )
    assert filtered_df.columns == test_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        test_df.filter("doc_id % 5 != 0"), "doc_id"
    )


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = generate_text(random.Random(3), 20_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, long_text + " grumko" * 200])
    )
    assert clean_score < REJECT_THRESHOLD <= toxic_score


def test_edge_case_scores_are_low_and_depend_only_on_text(spark, model):
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, edge_case_rows()), "score"), model
    ).collect()
    assert len(scored) == len(edge_case_rows())
    for row in scored:
        assert 0 <= row.score < REJECT_THRESHOLD
        assert row.score == pytest.approx(
            model.scores(pa.array([row.text], pa.string()))[0]
        )


@pytest.mark.parametrize(
    "labels", [[], [(6, 0), (7, 0)], [(1, 0), (2, 1), (4, 0), (6, 0), (7, 0)]]
)
def test_fits_usable_model_with_few_or_no_labels(spark, labels):
    df = documents(spark, edge_case_rows(100))
    fitted_model = ToxicityModel.fit(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert 0 < fitted_model.scores(pa.array(["anything"]))[0] < 0.5
    assert drop_toxic(documents(spark, []), fitted_model).isEmpty()


def test_samples_respect_limits_regardless_of_partitioning(spark):
    rows = [(n, f"text {n:05d}") for n in range(300)] + [
        (7, f"more {n}") for n in range(100)
    ]
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS label")
    row_limited = sample_labelled_texts(
        documents(spark, rows), labels, (0, 1), SampleLimits(20, 10_000)
    )
    assert sorted(row_limited.groupBy("label").count().collect()) == [(0, 20), (1, 20)]
    byte_limited = [
        collect_sorted_rows(
            sample_labelled_texts(df, labels, (0, 1), SampleLimits(200, 95)),
            "label",
            "text",
        )
        for df in (documents(spark, rows), documents(spark, rows[::-1], 1))
    ]
    assert byte_limited[0] == byte_limited[1]
    assert all(
        85 < sum(len(t) for c, t in byte_limited[0] if c == label) <= 95
        for label in (0, 1)
    )


def test_query_ranks_held_out_toxic_documents_first(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scores.join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == c]) for c in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.3).mean() > 0.8 and (clean_scores >= 0.3).mean() < 0.03
