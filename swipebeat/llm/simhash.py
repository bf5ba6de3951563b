"""Near-duplicate detection by SimHash (Charikar, 2002) with pigeonring filtering.

Documents are linked when their fingerprints are within a small Hamming distance, and each connected
component forms a cluster. Documents with the same fingerprint are collapsed into one node before
the search, so a text with millions of copies costs no more to search than a unique one.

A null or empty text has fingerprint zero, which is matched like any other. Duplicate rows and
duplicate ids are treated as separate documents and linked only by their text. Null ids sort last.
Empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from swipebeat.llm.components import MAX_EDGES_PER_TASK, find_connected_components
from swipebeat.llm.pigeonring import BUCKET_SIZE, find_near_duplicate_edges
from swipebeat.llm.rows import (
    fetch_rows,
    join_salted,
    row_key,
    salt_column,
    collect_salts,
)
from swipebeat.llm.word_arrays import (
    SPACE,
    Words,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from swipebeat.llm.workers import map_chunks
from swipebeat.scratch import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashPolicy:
    """Settings for SimHash deduplication.

    ``bucket_size`` and ``task_links`` limit the work per task and never affect the clusters.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = BUCKET_SIZE
    task_links: int = MAX_EDGES_PER_TASK


def simhash_fingerprint(
    text: Column, shingle_words: int = SimHashPolicy.shingle_words
) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64. Repeated shingles count each time, and a text with fewer words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_chunks(text, partial(_compute_fingerprint_batch, shingle_words), "long")


def find_near_duplicates(
    documents: DataFrame, policy: SimHashPolicy = SimHashPolicy()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each document.

    ``component_id`` is the smallest id in the document's cluster. Other input columns are ignored.
    """
    fingerprints = _materialize_fingerprints(documents, policy)
    nodes = _cluster_fingerprints(fingerprints, policy).withColumnRenamed(
        "salts", "document_salts"
    )
    nodes = materialize(
        nodes.select("*", salt_column(documents.sparkSession, col("fingerprint")))
    )
    representatives = nodes.groupBy("component").agg(
        F.min("first").alias("leader"), collect_salts()
    )
    node_representatives = join_salted(nodes, representatives, "component").select(
        "fingerprint", "leader", col("document_salts").alias("salts")
    )
    return join_salted(fingerprints, node_representatives, "fingerprint").select(
        col("row_key.id").alias("doc_id"),
        "fingerprint",
        col("leader.row_key.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, policy: SimHashPolicy = SimHashPolicy()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns."""
    nodes = _cluster_fingerprints(_materialize_fingerprints(documents, policy), policy)
    representatives = nodes.groupBy("component").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    return fetch_rows(documents, row_key("text"), representatives).select("row.*")


def _materialize_fingerprints(documents: DataFrame, policy: SimHashPolicy) -> DataFrame:
    keyed = documents.select(
        row_key("text").alias("row_key"),
        simhash_fingerprint(col("text"), policy.shingle_words).alias("fingerprint"),
        salt_column(documents.sparkSession, monotonically_increasing_id()),
    )
    return materialize(keyed)


def _cluster_fingerprints(fingerprints: DataFrame, policy: SimHashPolicy) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document, ``salts`` and ``component``."""
    sort_key = struct(isnull("row_key.id").alias("unnamed"), "row_key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), collect_salts()
        )
    )
    edges = find_near_duplicate_edges(nodes, policy.max_distance, policy.bucket_size)
    labels = find_connected_components(edges, policy.task_links).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled = nodes.join(labels, "fingerprint", "left")
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    in_word = words.data != SPACE
    single_spaced = words.data[in_word | np.roll(in_word, 1)].tobytes()
    offsets = lengths_to_offsets(words.lengths + 1)

    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    digests = (
        xxh64_intdigest(single_spaced[start:end], HASH_SEED) for start, end in spans
    )
    hashes = np.fromiter(digests, np.uint64, len(first_words))

    bounds = lengths_to_offsets(shingle_counts)
    majority = np.zeros((len(texts), 64), bool)
    for bit in range(32):
        # Count this bit in both the low and high 32-bit halves of each hash with a single sum.
        bit_counts = sum_segments((hashes >> bit) & np.uint64(1 << 32 | 1), bounds)
        majority[:, bit::32] = (
            bit_counts.view("<u4").reshape(-1, 2) > shingle_counts[:, None] // 2
        )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
