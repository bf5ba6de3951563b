import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from swipebeat.llm import queries
from swipebeat.llm.hash_arrays import Shard
from swipebeat.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)

START, END = " start", " end"


class ReferenceLanguageModel:
    """Pure-Python reference implementation of the modified Kneser-Ney n-gram model."""

    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in ngram_counts.elements())
        self.levels = []
        for _ in range(order):
            count_freqs, discounts = Counter(ngram_counts.values()), FALLBACK_DISCOUNTS
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                discounts = estimates if min(estimates) > 0 else discounts
            discounted_counts = {}
            contexts = defaultdict(lambda: [0, 0])
            for ngram, count in ngram_counts.items():
                discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
                contexts[ngram[:-1]][0] += count
                contexts[ngram[:-1]][1] += count - discounted_counts[ngram]
            self.levels.insert(0, (discounted_counts, dict(contexts)))
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        prob = 1 / (len(self.words) + 1)
        for length, (discounted_counts, contexts) in enumerate(self.levels, 1):
            total, backoff_mass = contexts.get(ngram[-length:-1], (1, 1))
            prob = (
                discounted_counts.get(ngram[-length:], 0) + backoff_mass * prob
            ) / total
        return prob

    def scores(self, text):
        ngrams = self.grams(text)
        denominator = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), unigram_score, score


def generate_skewed_texts(seed, count):
    """Generate texts in which a few words are very frequent and most are rare."""
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(200)))
        for _ in range(count)
    ]


def assert_scores(actual, expected):
    def sort_rows(rows):
        return sorted((repr(tuple(row[:3])), row[3:]) for row in rows)

    assert sort_rows(actual) == [
        (key, pytest.approx(scores)) for key, scores in sort_rows(expected)
    ]


@pytest.mark.parametrize(
    "order, max_mapped_bytes", [(1, 2**30), (3, 2**30), (3, 0), (5, 2**30)]
)
def test_scores_match_reference_with_and_without_memory_mapping(
    spark, order, max_mapped_bytes
):
    train_rows = [*enumerate(generate_skewed_texts(1, 150), 100), *edge_case_rows(2000)]
    rows = [*train_rows, *enumerate(generate_skewed_texts(2, 20), 1000)]
    model = LanguageModel.fit(
        documents(spark, train_rows), order, max_mapped_bytes=max_mapped_bytes
    )
    reference = ReferenceLanguageModel([row[1] for row in train_rows], order)
    scored = model.score(
        with_conflicting_columns(documents(spark, rows), "score"), max_mapped_bytes
    )
    assert model.train_tokens == reference.words.total()
    assert tuple(estimate_discounts(model.tables[-1])[1:]) != FALLBACK_DISCOUNTS
    assert_scores(
        scored.drop("perplexity").collect(),
        [(row[0], *reference.scores(row[1])) for row in rows],
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(generate_skewed_texts(1, 50), 3)
    for context in [(START, START), ("w1", "w1"), ("w1", "unseen"), ("unseen", "w2")]:
        vocab = [*model.words, "unseen"]
        assert sum(
            model.probability((*context, word)) for word in vocab
        ) == pytest.approx(1)


def test_text_larger_than_task_buffer_is_fully_counted(spark):
    df = documents(spark, [(1, "a b " * 1_100_000)])
    (row,) = LanguageModel.fit(df, 2).score(df).collect()
    assert row.n_tokens == row.n_known == 2_200_001
    word_log_prob, end_log_prob = (
        math.log10(count / 2_200_005) for count in (1_100_001, 2)
    )
    assert row.unigram_score == pytest.approx(
        2_200_000 * word_log_prob + end_log_prob, rel=1e-9
    )
    assert row.perplexity == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    "size, tail_bits", [(0, 32), (1, 64), (20_000, 32), (20_000, 64)]
)
def test_shard_lookup_matches_only_stored_hashes(size, tail_bits):
    rng = np.random.default_rng(1)
    hashes, missing_hashes = (
        np.sort(rng.integers(0, 2**64, n, np.uint64)) for n in (size, 5000)
    )
    rows = rng.integers(1, 30, (size, 2)).astype(float)
    shard = Shard.of(hashes, rows, tail_bits)
    assert np.array_equal(shard.find(hashes[::-1]), rows[::-1])
    assert not shard.find(missing_hashes).any()


def test_saved_model_reloads_and_is_not_overwritten(spark, tmp_path):
    df = documents(spark, enumerate(generate_skewed_texts(3, 10)))
    model_dir = str(tmp_path / "my model")
    model = LanguageModel.fit(df, 2, model_dir)
    assert LanguageModel.load(spark, model_dir) == model
    assert not model.tables[0].read(0).arrays["tails"].flags.owndata
    with pytest.raises(FileExistsError):
        LanguageModel.fit(df, 2, model_dir)


def test_query_excludes_held_out_rows_from_training(spark, small_dir):
    rows = queries.read_corpus_table(spark, small_dir).collect()
    held_out = {
        row.doc_id: zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows
    }
    reference = ReferenceLanguageModel(
        [row.text for row in rows if not held_out[row.doc_id]], 3
    )
    actual = queries.language_model_scores(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == held_out
    assert {row.train_tokens for row in actual} == {reference.words.total()}
    assert_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        [(row.doc_id, *reference.scores(row.text)) for row in rows],
    )


def test_empty_table(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]
