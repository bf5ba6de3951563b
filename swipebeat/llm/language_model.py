"""An unpruned, interpolated modified Kneser-Ney word model (Chen and Goodman, 1998).

A text is tokenised into words, with A-Z lowercased, followed by one end token. Each n-gram order is
stored in one ``HashTable`` and counted in one pass over the corpus, highest order first. Each order
needs sums over the *distinct* n-grams of the next higher order, so each occurrence of such an
n-gram is weighted by the inverse of its occurrence count. Every statistic is then a plain sum keyed
by the n-gram's own hash, which avoids the skew of grouping all successors of a frequent word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from swipebeat.llm.hash_arrays import BLOCK_SCHEMA, HashTable
from swipebeat.llm.table_lookups import MAX_MAPPED_BYTES, CorpusPass, LookupFn, Chunk
from swipebeat.llm.word_arrays import (
    Words,
    lengths_to_offsets,
    extend_hashes,
    concat_ranges,
    sum_segments,
)
from swipebeat.scratch import create_scratch_dir
from swipebeat.sources import files

SHARD_TEXT_BYTES = 16 << 20
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Table columns: an n-gram's occurrence count, its continuation count (distinct preceding tokens),
# and the total count and total discount of the n-grams that have it as their context. The
# highest-order table has only the first column.
_OCCURRENCES, _CONTINUATIONS, _FOLLOWING, _DISCOUNTED = range(4)

_START, _END = np.uint64(1), np.uint64(2)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram language model in which ``tables[n - 1]`` holds the n-grams of order ``n``."""

    tables: Sequence[HashTable]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        max_mapped_bytes: int = MAX_MAPPED_BYTES,
    ) -> "LanguageModel":
        """Count all n-grams in the full ``text`` of every row, treating null as empty.

        The model is written to ``folder``, which must not exist yet and must be accessible to all
        executors. The default is a scratch directory that lasts as long as the application. Each
        shard corresponds to at most ``shard_text_bytes`` of the corpus, which bounds task memory.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = documents.sparkSession
        texts = documents.select("text")
        if folder and files.exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        folder = files.qualify_path(
            spark, folder or create_scratch_dir(spark, "language-model")
        )
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard_bits = max(3, (text_bytes // shard_text_bytes).bit_length())

        tables: list[HashTable] = []
        for length in range(order, 0, -1):
            higher_order_table = tables[0] if tables else None
            table = HashTable(
                f"{folder}/order={length}",
                columns=4 if higher_order_table else 1,
                shard_bits=shard_bits,
                tail_bits=64 if length == 1 else 32,
            )
            blocks = _build_count_pass(table, length, higher_order_table).over(
                texts, max_mapped_bytes
            )
            tables.insert(0, table.build(blocks, _round_counts, _compute_ngram_stats))
        files.create_json_atomically(
            spark, f"{folder}/model.json", {"tables": list(map(asdict, tables))}
        )
        return cls(tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model from ``folder``, either written there by a completed ``fit`` or copied."""
        folder = files.qualify_path(spark, folder)
        table_metadata = enumerate(
            files.read_json(spark, f"{folder}/model.json")["tables"], 1
        )
        return cls(
            [
                HashTable(**table | {"folder": f"{folder}/order={n}"})
                for n, table in table_metadata
            ]
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(_NgramStats(*self.tables[0].summary).occurrences)

    def score(
        self, documents: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Score each document: ``doc_id, n_tokens, n_known, unigram_score, score, perplexity``.

        ``score`` is the log10 probability of the full text, with all out-of-vocabulary words mapped
        to one unknown token. ``unigram_score`` is a baseline using add-one smoothed unigram counts.

        A null or empty text consists of only the end token. Duplicate rows and null ids are scored
        normally, and other columns are ignored. A model trained on an empty corpus assigns
        probability 1 to every text.
        """
        lengths = range(1, len(self.tables) + 1)
        scoring_pass = CorpusPass(
            self.tables,
            partial(_get_lookup_hashes, lengths),
            self._score,
            _SCORES_SCHEMA,
        )
        input_df = documents.select(col("doc_id").cast("long"), "text")
        scores = scoring_pass.over(input_df, max_mapped_bytes)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score(
        self, pieces: Iterator[tuple[Chunk, Sequence[LookupFn]]]
    ) -> Iterator[pa.RecordBatch]:
        unigram_stats = _NgramStats(*self.tables[0].summary)
        discounts_by_order = [estimate_discounts(table) for table in self.tables]
        for piece, lookups in pieces:
            ngrams, offsets = _grams(piece["text"], len(self.tables))
            probability = 1 / (unigram_stats.distinct + 1)
            context_count = unigram_stats.counts
            context_discount = unigram_stats.discounted(discounts_by_order[0])
            for hashes, lookup, discounts in zip(
                ngrams, lookups, discounts_by_order, strict=True
            ):
                rows = lookup(hashes)
                if hashes is ngrams[0]:
                    occurrences = rows[:, _OCCURRENCES]
                counts = _get_adjusted_counts(rows)
                smoothed_counts = (
                    counts
                    - _lookup_discounts(counts, discounts)
                    + context_discount * probability
                )
                probability = np.where(
                    context_count > 0,
                    smoothed_counts / np.maximum(context_count, 1),
                    probability,
                )
                if hashes is not ngrams[-1]:
                    context_count, context_discount = np.roll(
                        rows[:, _FOLLOWING:], 1, axis=0
                    ).T
            add_one_probability = (occurrences + 1) / (
                unigram_stats.occurrences + unigram_stats.distinct + 1
            )
            is_predicted = ngrams[0] != _START
            yield pa.record_batch(
                {
                    "doc_id": pa.chunked_array(piece["doc_id"]).combine_chunks(),
                    "n_tokens": np.diff(offsets) - 1,
                    "n_known": sum_segments(occurrences > 0, offsets),
                    "unigram_score": sum_segments(
                        np.log10(add_one_probability) * is_predicted, offsets
                    ),
                    "score": sum_segments(
                        np.log10(probability) * is_predicted, offsets
                    ),
                }
            )


@dataclass(frozen=True)
class _NgramStats:
    """Totals over a table's n-grams, and the counts of counts for 1 to 4."""

    distinct: float
    occurrences: float
    counts: float
    once: float
    twice: float
    thrice: float
    four_times: float

    def discounted(self, discounts: np.ndarray) -> float:
        return discounts[1:] @ (
            self.once,
            self.twice,
            self.distinct - self.once - self.twice,
        )


def estimate_discounts(table: HashTable) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    stats = _NgramStats(*table.summary)
    counts_of_counts = np.array(
        [stats.once, stats.twice, stats.thrice, stats.four_times]
    )
    if counts_of_counts.all():
        count = np.arange(1, 4)
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = (
            count - (count + 1) * ratio * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _grams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each position, per order, and the text offsets.

    Each text begins with a start token, which is never predicted and pads the contexts after it.
    """
    words = Words.of(texts)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    ngrams = []
    for _ in range(order):
        ngrams.append(
            extend_hashes(np.roll(ngrams[-1], 1), tokens) if ngrams else tokens
        )
        ngrams[-1][offsets[:-1]] = _START
    return ngrams, offsets


def _get_lookup_hashes(lengths: Sequence[int], piece: Chunk) -> list[np.ndarray]:
    ngrams, _ = _grams(piece["text"], max(lengths))
    return [ngrams[length - 1] for length in lengths]


def _build_count_pass(
    table: HashTable, length: int, higher_order_table: HashTable | None
) -> CorpusPass:
    """Build the pass that counts n-grams of ``length`` for ``table``, given the next order up."""

    def count_highest_order(piece: Chunk) -> tuple[np.ndarray, np.ndarray]:
        (hashes,) = _get_lookup_hashes([length], piece)
        return hashes, (hashes != _START)[:, None]

    def count_lower_order(
        piece: Chunk, lookup: LookupFn
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, higher_order_hashes = _get_lookup_hashes([length, length + 1], piece)
        higher_order_rows = lookup(higher_order_hashes)
        counts = _get_adjusted_counts(higher_order_rows)
        is_predicted = hashes != _START
        weight = is_predicted / np.maximum(higher_order_rows[:, _OCCURRENCES], 1)
        # The (n+1)-gram at position i has the n-gram at i as suffix and that at i - 1 as context.
        context_count = np.roll(weight * counts, -1)
        context_discount = np.roll(
            weight * _lookup_discounts(counts, estimate_discounts(higher_order_table)),
            -1,
        )
        return hashes, np.column_stack(
            [is_predicted, weight, context_count, context_discount]
        )

    def count_partition(
        pieces: Iterator[tuple[Chunk, Sequence[LookupFn]]],
    ) -> Iterator[pa.RecordBatch]:
        count_ngrams = count_lower_order if higher_order_table else count_highest_order
        return table.blocks(count_ngrams(piece, *lookups) for piece, lookups in pieces)

    lookup_tables = [higher_order_table] if higher_order_table else []
    return CorpusPass(
        lookup_tables,
        partial(_get_lookup_hashes, [length + 1]),
        count_partition,
        BLOCK_SCHEMA,
    )


def _get_adjusted_counts(rows: np.ndarray) -> np.ndarray:
    """Return occurrence counts for the highest order and continuation counts for lower orders."""
    return rows[:, min(_CONTINUATIONS, rows.shape[1] - 1)]


def _lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, 3).astype(np.intp)]


def _round_counts(rows: np.ndarray) -> np.ndarray:
    """Round off floating-point error in the weighted sums so that equal rows compare equal."""
    rows[:, :_DISCOUNTED] = np.rint(rows[:, :_DISCOUNTED])
    rows[:, _DISCOUNTED:] = rows[:, _DISCOUNTED:].astype(np.float32)
    return rows


def _compute_ngram_stats(rows: np.ndarray) -> list[float]:
    counts = _get_adjusted_counts(rows)
    counts_of_counts = [np.count_nonzero(counts == count) for count in range(1, 5)]
    return [
        np.count_nonzero(counts),
        rows[:, _OCCURRENCES].sum(),
        counts.sum(),
        *counts_of_counts,
    ]
