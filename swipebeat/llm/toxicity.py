"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic texts.

The models are byte-level within each word. The highest-order n-grams are counted per class, and
both models back off to the same continuation counts, pooled across classes, which smooth rare
expressions. The toxic class is smaller and reserves more probability mass for backoff, which would
make any unseen word look toxic. It therefore backs off to the pooled counts of the same order
first, so that only n-grams observed in toxic texts can raise a text's score.

Even toxic texts consist mostly of ordinary words, so the toxic model is a mixture: it draws a word
from its own counts with probability ``toxic_word_rate`` and otherwise from the non-toxic model.
Without this, topic and language would outweigh the few words that matter. The per-word
log-likelihood ratio is calibrated to a probability by Platt scaling, fitted on out-of-fold scores.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from swipebeat.llm.fitting import minimise_lbfgs, sigmoid
from swipebeat.llm.samples import SampleLimits, sample_labelled_texts
from swipebeat.llm.word_arrays import (
    SPACE,
    Words,
    lengths_to_offsets,
    make_translation_table,
    concat_ranges,
    sum_segments,
)
from swipebeat.llm.workers import map_chunks, iter_chunk_slices
from swipebeat.shipping import ship_library

ORDINARY, TOXIC = 0, 1
REJECT_THRESHOLD = 0.3

_STRIP_PUNCTUATION_TABLE = make_translation_table(string.punctuation)
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityPolicy:
    """Model settings. N-grams have up to ``order`` bytes; those up to ``shared_order`` are pooled.

    A lower ``shared_order`` gives more weight to new variants of known insults, at the cost of more
    noise from rare words. ``sample`` also bounds the size of the broadcast model, which has at most
    one n-gram per byte and order.
    """

    order: int = 8
    shared_order: int = 7
    discount: float = 0.75
    toxic_word_rate: float = 0.002
    folds: int = 5
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=16 << 20)

    def __post_init__(self) -> None:
        if not 1 <= self.shared_order < self.order <= 8 or self.folds < 2:
            raise ValueError(
                "the orders must be 1 <= shared_order < order <= 8, and folds >= 2"
            )
        if not (0 < self.discount <= 1 and 0 < self.toxic_word_rate < 1):
            raise ValueError("discount and toxic_word_rate must lie between 0 and 1")


@dataclass(frozen=True)
class _Spelling:
    """Byte n-grams of a batch's distinct words, packed into integers with the last byte lowest."""

    grams: np.ndarray
    gram_bounds: np.ndarray
    word_numbers: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Spelling":
        words = Words.of(texts, _STRIP_PUNCTUATION_TABLE)
        word_ids, unique_hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(unique_hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        # Left-pad each word with spaces as initial context; the trailing space is predicted too.
        lengths = words.lengths[occurrence_idx] + 1
        padded_offsets = lengths_to_offsets(lengths + order - 1)
        positions = concat_ranges(padded_offsets[:-1] + order - 1, lengths)
        symbols = np.full(padded_offsets[-1], SPACE, np.uint8)
        symbols[positions] = words.data[
            concat_ranges(words.starts[occurrence_idx], lengths)
        ]
        ngrams = np.zeros(len(positions), np.int64)
        for lag in range(order):
            ngrams |= symbols[positions - lag].astype(np.int64) << 8 * lag
        return cls(ngrams, lengths_to_offsets(lengths), word_ids, words.bounds)


class _BackoffLevel:
    """Discounted n-gram probabilities and per-context backoff weights for one order.

    ``ngrams`` must be sorted. ``counts`` has one row per class, or a single row shared by both.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discount: float):
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)

        def apply_discount(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            totals = np.bincount(context_idx, row)
            num_types = np.bincount(context_idx, row > 0)
            backoff = np.where(
                totals > 0, discount * num_types / np.maximum(totals, 1), 1
            )
            return (
                np.maximum(row - discount, 0) / np.maximum(totals, 1)[context_idx],
                backoff,
            )

        probs, backoff = map(np.array, zip(*map(apply_discount, counts), strict=True))
        if len(counts) > 1:
            pooled_probs, pooled_backoff = apply_discount(counts.sum(axis=0))
            probs[TOXIC] += backoff[TOXIC, context_idx] * pooled_probs
            backoff[TOXIC] *= pooled_backoff
        self._grams, self._contexts = ngrams, contexts
        # Unseen n-grams and contexts get index -1, which selects the padding column added here.
        self._shares = np.pad(probs, ((0, 0), (0, 1))).astype(np.float32)
        self._left = np.pad(backoff, ((0, 0), (0, 1)), constant_values=1).astype(
            np.float32
        )

    def interpolate(self, ngrams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        probs = self._shares[:, _find_sorted_indices(self._grams, ngrams)]
        return (
            probs
            + self._left[:, _find_sorted_indices(self._contexts, ngrams >> 8)]
            * lower_probs
        )


class ClassLanguageModels:
    """Both language models, built from sorted n-grams and one row of counts per class."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, policy: ToxicityPolicy):
        seen = counts.any(axis=0)
        ngrams, counts = ngrams[seen], counts[:, seen]
        self._policy = policy
        self._levels = [_BackoffLevel(ngrams, counts, policy.discount)]
        for length in range(policy.order - 1, 0, -1):
            if length <= policy.shared_order:
                counts = counts.sum(axis=0, keepdims=True)
            ngrams, suffix_idx = _unique_suffixes(ngrams, length)
            counts = np.array([np.bincount(suffix_idx, row > 0) for row in counts])
            self._levels.insert(0, _BackoffLevel(ngrams, counts, policy.discount))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last byte given its context."""

        def compute_probs(length: int, longer_ngrams: np.ndarray) -> np.ndarray:
            if not length:
                return np.full(len(longer_ngrams), 1 / 256)
            suffixes, suffix_idx = _unique_suffixes(longer_ngrams, length)
            lower_probs = compute_probs(length - 1, suffixes)
            return self._levels[length - 1].interpolate(suffixes, lower_probs)[
                :, suffix_idx
            ]

        return compute_probs(len(self._levels), ngrams)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean per-word log-likelihood under the non-toxic and toxic models."""
        encoded = _Spelling.of(texts, self._policy.order)
        byte_log_probs = np.log(self.probabilities(encoded.grams))
        ordinary_ll, raw_toxic_ll = (
            sum_segments(logp, encoded.gram_bounds) for logp in byte_log_probs
        )
        rate = self._policy.toxic_word_rate
        toxic_ll = np.logaddexp(
            np.log(rate) + raw_toxic_ll, np.log1p(-rate) + ordinary_ll
        )
        word_counts = np.maximum(np.diff(encoded.text_bounds), 1)
        return tuple(
            sum_segments(logp[encoded.word_numbers], encoded.text_bounds) / word_counts
            for logp in (ordinary_ll, toxic_ll)
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the per-word toxic log-likelihood ratio, scaled and compressed with arcsinh."""
        ordinary_ll, toxic_ll = self.log_likelihoods(texts)
        return np.arcsinh((toxic_ll - ordinary_ll) / self._policy.toxic_word_rate)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts from 0 to 1. Each text is scored independently and without truncation.

    A null text, or one without words, has zero evidence and scores ``sigmoid(intercept)``. A model
    trained on a single class, or on no data, gives every text the same score, which is low unless
    that class was the toxic one.
    """

    models: ClassLanguageModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        policy: ToxicityPolicy = ToxicityPolicy(),
    ) -> "ToxicityModel":
        """Train on ``sample_labelled_texts``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
        spark = documents.sparkSession
        ship_library(spark)
        label_df = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        sample = sample_labelled_texts(
            documents, label_df, (ORDINARY, TOXIC), policy.sample
        )
        sample = sample.select(
            "text", "label", pmod("draw", lit(policy.folds)).alias("fold")
        )
        ngrams, counts = _count_ngrams(sample, policy)
        total_counts = counts.sum(axis=0)

        broadcast_counts = spark.sparkContext.broadcast((ngrams, counts))

        def score_fold(fold: pa.Table) -> pa.Table:
            ngrams, counts = broadcast_counts.value
            train_counts = counts.sum(axis=0) - counts[fold["fold"][0].as_py()]
            models = ClassLanguageModels(ngrams, train_counts, policy)
            texts = fold["text"]
            evidence = [
                models.evidence(texts[chunk])
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            return pa.table(
                {"evidence": np.concatenate(evidence), "label": fold["label"]}
            )

        scored = sample.groupBy("fold").applyInArrow(
            score_fold, "evidence double, label int"
        )
        scored = scored.toArrow().sort_by(
            [("evidence", "ascending"), ("label", "ascending")]
        )
        broadcast_counts.unpersist()
        calibration = _fit_platt_scaling(
            np.asarray(scored["evidence"]), np.asarray(scored["label"]) == TOXIC
        )
        return cls(ClassLanguageModels(ngrams, total_counts, policy), *calibration)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.slope * self.models.evidence(texts) + self.intercept)

    def score(self, text: Column) -> Column:
        """Return a Column that applies ``scores`` to ``text``."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_chunks(
            text,
            lambda texts: pa.array(broadcast_model.value.scores(texts)),
            "double",
            _CHUNK_BYTES,
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, keeping all rows, including duplicates."""
    return documents.withColumn("score", model.score(col("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return documents.where(model.score(col("text")) < threshold)


def _count_ngrams(
    sample: DataFrame, policy: ToxicityPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted distinct n-grams and their counts by fold and class."""
    cells = range(2 * policy.folds)
    sums = [
        F.sum(when(col("cell") == cell, col("count")).otherwise(0)) for cell in cells
    ]
    table = (
        sample.select("text", (2 * col("fold") + col("label")).alias("cell"))
        .mapInArrow(
            partial(_count_partition_ngrams, policy.order),
            "gram long, cell long, count long",
        )
        .groupBy("gram")
        .agg(
            *(total.cast("int").alias(f"cell{cell}") for cell, total in enumerate(sums))
        )
        .toArrow()
        .sort_by("gram")
    )
    ngrams, *counts = map(np.asarray, table.columns)
    return ngrams, np.stack(counts).reshape(policy.folds, 2, len(ngrams))


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.asarray(batch["cell"])
        for cell in np.unique(cells):
            texts = batch["text"].filter(cells == cell)
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                encoded = _Spelling.of(texts[chunk], order)
                word_freqs = np.repeat(
                    np.bincount(encoded.word_numbers), np.diff(encoded.gram_bounds)
                )
                ngram_ids, ngrams = pd.factorize(encoded.grams)
                counts = np.bincount(ngram_ids, word_freqs).astype(np.int64)
                yield pa.record_batch(
                    {
                        "gram": ngrams,
                        "cell": np.full(len(ngrams), cell),
                        "count": counts,
                    }
                )


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve using Platt's smoothed targets."""
    positives = int(is_toxic.sum())
    negatives = int((~is_toxic).sum())
    base_log_odds = float(np.log((positives + 0.1) / (negatives + 0.9)))
    if not positives or not negatives:
        return 0.0, base_log_odds
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Optimise the log of the slope so that the score is monotonically increasing in evidence.
        log_slope, intercept = params
        scaled = np.exp(log_slope) * evidence
        errors = sigmoid(scaled + intercept) - targets
        loss = np.sum(
            np.logaddexp(0, scaled + intercept) - targets * (scaled + intercept)
        )
        gradient = np.array([np.sum(errors * scaled) + log_slope, errors.sum()])
        return loss + log_slope**2 / 2, gradient

    log_slope, intercept = minimise_lbfgs(
        loss_and_gradient, np.array([0.0, base_log_odds])
    )
    return float(np.exp(log_slope)), float(intercept)


def _unique_suffixes(ngrams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``length``-byte suffixes and each n-gram's index into them."""
    suffixes = ngrams & ((1 << 8 * length) - 1) if length < 8 else ngrams
    return np.unique(suffixes, return_inverse=True)


def _find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, queries, side="right") - 1
    return (
        np.where(sorted_values[indices] == queries, indices, -1)
        if len(sorted_values)
        else indices
    )
