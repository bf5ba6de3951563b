"""Hamming distance search over 64-bit fingerprints (Qin and Xiao, "Pigeonring", VLDB 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d``
bits, there is a start segment from which every chain of ``l`` consecutive segments contains at most
``l * d / m`` differing bits. Short chains, whose budget is below one bit, must match exactly and
serve as the shuffle key. Longer chains prune a bucket's candidates before the full comparison.

A bucket that is too large for one task is split before comparison. Its members share the key bits
and can differ only in the rest, so a new ring over those bits splits it without losing any edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
)

from swipebeat.llm.components import union_sets
from swipebeat.operators.columns import isin_large
from swipebeat.scratch import materialize
from swipebeat.shipping import ship_library

FINGERPRINT_BITS = 64
# Above this distance, bucket keys are so short that nearly every pair is a candidate.
MAX_DISTANCE = 7
BUCKET_SIZE = 512

_BUCKET_KEY = ["start", "key"]


class RingMasks:
    """Chain bitmasks for all active rings: ``masks[start][l - 1]`` covers ``l`` segments."""

    def __init__(self, max_distance: int):
        self.segments = 2 * max_distance + 1
        self.budgets = [
            length * max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]
        self.masks: list[list[int]] = []

    def add(self, fixed_mask: int) -> list[int]:
        """Add a ring over the bits outside ``fixed_mask`` and return its start indices."""
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1
        ]
        ring = [
            sum(free_bits[segment :: self.segments]) for segment in range(self.segments)
        ]
        for start in range(self.segments):
            chains = accumulate(ring[start:] + ring[:start], or_)
            self.masks.append([fixed_mask | chain for chain in chains])
        return list(range(len(self.masks) - self.segments, len(self.masks)))

    def key_bits(self, start: int) -> int:
        """Return the mask of bits that must match for a pair to share a bucket at ``start``."""
        return self.masks[start][self.budgets.count(0) - 1]

    def can_split(self, start: int) -> bool:
        """Check that the key leaves a free bit per segment. If not, its buckets are small anyway."""
        return FINGERPRINT_BITS - self.key_bits(start).bit_count() >= self.segments


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` connecting fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must have a ``fingerprint`` column of distinct, non-null longs. The edges form
    the same connected components as the full set of matching pairs, but each bucket emits fewer
    edges than it has members: every member is linked to the smallest fingerprint in its component
    within the bucket. ``bucket_size`` limits the work per bucket and does not affect connectivity.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE} and bucket_size at least 2"
        )
    ship_library(fingerprints.sparkSession)
    rings = RingMasks(max_distance)
    pending = fingerprints.select("fingerprint", lit(-1).alias("start"))
    to_split = {-1: 0}
    finalized = []
    while to_split:
        next_starts = {start: rings.add(bits) for start, bits in to_split.items()}
        entries = _assign_buckets(pending, next_starts, rings)
        splittable = isin_large(
            "start", list(filter(rings.can_split, range(len(rings.masks))))
        )
        sizes = entries.filter(splittable).groupBy(_BUCKET_KEY).count()
        oversized = materialize(
            sizes.filter(col("count") > bucket_size).select(_BUCKET_KEY)
        )
        starts = sorted(oversized.agg(collect_set("start")).first()[0])
        to_split = {start: rings.key_bits(start) for start in starts}
        if to_split:
            flagged = materialize(_flag_oversized_buckets(entries, oversized))
            pending = flagged.filter("crowded")
            entries = flagged.filter("crowded IS NULL")
        finalized.append(entries.select(*_BUCKET_KEY, "fingerprint"))
    # Sort the members so that a retried task produces the same edges.
    buckets = (
        reduce(DataFrame.union, finalized)
        .groupBy(_BUCKET_KEY)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(
        _find_edges_in_buckets, np.array(rings.masks, np.uint64), rings.budgets
    )
    return buckets.select("start", "members").mapInArrow(find_edges, "a long, b long")


def _assign_buckets(
    pending: DataFrame, next_starts: dict[int, list[int]], rings: RingMasks
) -> DataFrame:
    """Assign each fingerprint to one bucket per start index of its next ring."""
    start_map = create_map(
        *(lit(part) for pair in next_starts.items() for part in pair)
    )
    key_bits = np.array(
        [rings.key_bits(start) for start in range(len(rings.masks))], np.uint64
    )
    mask = lit(key_bits.view(np.int64).tolist())[col("start")]
    exploded = pending.select(
        "fingerprint", explode(start_map[col("start")]).alias("start")
    )
    return exploded.withColumn("key", col("fingerprint").bitwiseAND(mask))


def _flag_oversized_buckets(
    entries: DataFrame, oversized: DataFrame, num_salts: int = 256
) -> DataFrame:
    """Flag entries in oversized buckets, using a salted join because these keys are skewed."""
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    flags = oversized.select(
        *_BUCKET_KEY, all_salts.alias("salt"), lit(True).alias("crowded")
    )
    salted = entries.withColumn("salt", pmod(F.hash("fingerprint"), lit(num_salts)))
    return salted.join(flags, [*_BUCKET_KEY, "salt"], "left").drop("salt")


def _find_edges_in_buckets(
    masks: np.ndarray, budgets: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges by comparing members ``gap`` positions apart, vectorized over a batch's buckets."""
    for batch in batches:
        sizes = np.asarray(batch["members"].value_lengths(), np.int64)
        members = np.asarray(batch["members"].flatten())
        bits = members.view(np.uint64)
        start = np.repeat(np.asarray(batch["start"]), sizes)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(members))
        active = np.arange(len(members))
        for gap in range(1, sizes.max(initial=0)):
            active = active[active + gap < bucket_end[active]]
            left = active
            diff_bits = bits[active] ^ bits[active + gap]
            for chain in range(budgets.count(0), len(budgets) - 1):
                in_budget = (
                    np.bitwise_count(diff_bits & masks[start[left], chain])
                    <= budgets[chain]
                )
                left = left[in_budget]
                diff_bits = diff_bits[in_budget]
            matches = left[np.bitwise_count(diff_bits) <= budgets[-1]]
            union_sets(roots, matches, matches + gap)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch({"a": members[roots[non_roots]], "b": members[non_roots]})
