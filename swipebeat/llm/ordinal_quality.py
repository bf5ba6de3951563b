"""A quality classifier for ordinal ratings, using cumulative-link regression (McCullagh, 1980).

One weight vector over hashed text features gives each text a latent score, and ordered thresholds
split that scale into grades: ``P(grade >= k) = sigmoid(score - threshold[k - 1])``. All grades
share the weights, so rare grades benefit from common ones and the probabilities are monotonic.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipebeat.llm.fitting import minimise_lbfgs, sigmoid
from swipebeat.llm.samples import SampleLimits, sample_labelled_texts
from swipebeat.llm.word_arrays import (
    Words,
    extend_hashes,
    make_translation_table,
    sum_segments,
)
from swipebeat.llm.workers import map_chunks

_CASE_PRESERVING_TABLE = make_translation_table(lower=False)
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()-",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint64,
)
_FEATURES_TYPE = "array<struct<slot:int,value:float>>"


@dataclass(frozen=True)
class OrdinalPolicy:
    """Training settings for ``2 ** hash_bits`` weights. ``sample`` limits the rows per grade."""

    hash_bits: int = 18
    ridge: float = 0.02
    max_steps: int = 80
    sample: SampleLimits = SampleLimits(rows=5000, text_bytes=8 << 20)


def hashed_features(texts: pa.Array, hash_bits: int) -> pa.ListArray:
    """Return each text's sparse ``slot, value`` features, valued at ``sqrt(count / word_count)``.

    Each word contributes three features: the word itself, the classes of its first and last
    characters, and whether the bigram ending at it occurs once, twice or more often in the text.
    """
    words = Words.of(texts, _CASE_PRESERVING_TABLE)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    bigram_ids, _ = pd.factorize(
        extend_hashes(extend_hashes(prev_hashes, hashes), text_ids)
    )
    bigram_counts = np.minimum(np.bincount(bigram_ids), 3).astype(np.uint64)[bigram_ids]
    repetition = 2 * bigram_counts + (hashes == prev_hashes)
    word_shapes = (
        _BYTE_TO_CHAR_CLASS[words.data[words.starts]] << 8
        | _BYTE_TO_CHAR_CLASS[words.data[words.ends - 1]]
    )

    feature_groups = [
        hashes,
        extend_hashes(word_shapes, 1),
        extend_hashes(repetition, 2),
    ]
    keys = np.concatenate(
        [text_ids << hash_bits | group >> (64 - hash_bits) for group in feature_groups]
    )
    unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
    row_indices = unique_keys >> hash_bits
    feature_indices = unique_keys & ((1 << hash_bits) - 1)
    values = np.sqrt(counts / words.counts[row_indices])
    entries = pa.StructArray.from_arrays(
        [feature_indices.astype(np.int32), values.astype(np.float32)], ["slot", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), entries
    )


class _SparseFeatureMatrix:
    """The output of ``hashed_features`` as a CSR matrix with one row per text."""

    def __init__(self, features: pa.ListArray):
        feature_indices, values = features.flatten().flatten()
        self._slots = np.asarray(feature_indices, np.intp)
        self._values = np.asarray(values)
        self._bounds = np.asarray(features.offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum_segments(weights[self._slots] * self._values, self._bounds)

    def transposed_times(self, per_row: np.ndarray, width: int) -> np.ndarray:
        per_entry = np.repeat(per_row, np.diff(self._bounds))
        return np.bincount(self._slots, per_entry * self._values, width)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with shared weights and increasing thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        grades: int,
        policy: OrdinalPolicy = OrdinalPolicy(),
    ) -> "OrdinalModel":
        """Fit on ``sample_labelled_texts``; ``ratings`` has ``doc_id`` and a zero-based ``grade``.

        Spark computes the sample's features and only those are collected, so driver memory does not
        grow with the corpus. A grade without ratings gets a small probability, and with no ratings
        at all the grades are equally likely.
        """
        if grades < 2:
            raise ValueError("an ordinal model needs at least two grades")
        labels = ratings.select("doc_id", col("grade").alias("label"))
        featurise = partial(hashed_features, hash_bits=policy.hash_bits)
        sample = (
            sample_labelled_texts(documents, labels, range(grades), policy.sample)
            .select(
                "label",
                "draw",
                map_chunks(col("text"), featurise, _FEATURES_TYPE).alias("found"),
            )
            .toArrow()
            .sort_by([("label", "ascending"), ("draw", "ascending")])
        )
        num_features = 1 << policy.hash_bits
        sample_labels = np.asarray(sample["label"], np.intp)
        cumulative_probs = np.cumsum(np.bincount(sample_labels, minlength=grades) + 1)[
            :-1
        ] / (len(sample_labels) + grades)
        thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        if not len(sample_labels):
            return cls(np.zeros(num_features), thresholds)
        matrix = _SparseFeatureMatrix(sample["found"].combine_chunks())
        initial_params = np.concatenate(
            [np.zeros(num_features), thresholds[:1], np.log(np.diff(thresholds))]
        )
        fitted_params = minimise_lbfgs(
            partial(
                _compute_loss_and_gradient,
                matrix,
                sample_labels,
                num_features,
                policy.ridge,
            ),
            initial_params,
            policy.max_steps,
        )
        return cls(
            fitted_params[:num_features],
            _decode_thresholds(fitted_params[num_features:]),
        )

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return each text's tail probabilities ``P(grade >= k)`` for ``k >= 1``."""
        features = hashed_features(texts, len(self.weights).bit_length() - 1)
        has_words = np.asarray(features.value_lengths()) > 0
        scores = np.where(
            has_words, _SparseFeatureMatrix(features).times(self.weights), -np.inf
        )
        return sigmoid(scores[:, None] - self.thresholds)


def grade_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept``, replacing columns of those names.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
    ``min_probability``. Every row, including duplicates, is graded on its full text. A text that is
    null or has no words gets the lowest grade with probability 1.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be 1 to {len(model.thresholds)}")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        tail_probs = broadcast_model.value.tails(texts)
        expected_grade = tail_probs.sum(axis=1)
        tail_probability = tail_probs[:, min_grade - 1]
        return pa.StructArray.from_arrays(
            [expected_grade, tail_probability], ["mean", "tail"]
        )

    prediction = map_chunks(
        col("text"), predict_batch, "struct<mean:double,tail:double>"
    )
    return documents.withColumns(
        {
            "expected_grade": prediction["mean"],
            "tail_probability": prediction["tail"],
            "kept": prediction["tail"] >= min_probability,
        }
    )


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps into monotonically increasing thresholds."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _compute_loss_and_gradient(
    matrix: _SparseFeatureMatrix,
    rated: np.ndarray,
    width: int,
    ridge: float,
    point: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised negative log-likelihood and its gradient."""
    weights = point[:width]
    threshold_params = point[width:]
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    # Add one featureless pseudo-observation per grade to keep the thresholds finite and distinct.
    labels = np.concatenate([rated, np.arange(len(cutpoints) - 1)])
    scores = np.concatenate([matrix.times(weights), np.zeros(len(cutpoints) - 1)])
    low = cutpoints[labels] - scores
    high = cutpoints[labels + 1] - scores

    # Factor sigmoid(high) - sigmoid(low) into a product so its logarithm is numerically stable.
    gap_factor = -np.expm1(low - high)
    loss = np.sum(np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor))
    grad_gap = np.exp(low - high) / gap_factor
    grad_low = sigmoid(low) + grad_gap
    grad_high = -sigmoid(-high) - grad_gap

    grad_weights = matrix.transposed_times(-(grad_low + grad_high)[: len(rated)], width)
    grad_cutpoints = np.bincount(labels, grad_low, len(cutpoints)) + np.bincount(
        labels + 1, grad_high, len(cutpoints)
    )
    grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(threshold_params[1:])]
    )
    penalty = ridge * np.sum(weights**2) / 2
    return loss + penalty, np.concatenate(
        [grad_weights + ridge * weights, grad_threshold_params]
    )
