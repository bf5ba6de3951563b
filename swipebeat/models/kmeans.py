"""K-means for several values of k at once.

Each iteration scans the points once for all k and returns one row per cluster, whereas Spark ML's
estimator builds, caches and scans its own vectors for each k. Initialization uses k-means|| with
the same random draws as that estimator, so the same seed gives the same clusters.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    rand,
    sequence,
    spark_partition_id,
    transform,
)

from swipebeat.scratch import cached, materialize
from swipebeat.shipping import ship_library

MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_INIT_ROUNDS = 2
_LOCAL_MAX_ITERATIONS = 30

# Maps each k to an array with one row per cluster.
_ArraysByK = dict[int, np.ndarray]


class Clusters(NamedTuple):
    """Cluster centres with each cluster's row count, total weight and weighted squared error."""

    centres: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    errors: np.ndarray


def fit_kmeans(
    ordered_df: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k_values: Sequence[int],
    seed: int,
) -> dict[int, Clusters]:
    """Fit at most k clusters for each k in ``k_values``.

    ``ordered_df`` must be non-empty and come from ``repartition_deterministically``.
    """
    if min(k_values) < 2:
        raise ValueError("k must be at least 2")
    spark = ordered_df.sparkSession
    ship_library(spark)
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    with cached(ordered_df):
        points = ordered_df.select(
            [col(name).cast("double") for name in (weight_col, *feature_cols)]
        )
        packed = points.mapInArrow(
            _pack_blocks, "content binary, rows bigint, size bigint"
        )
        id_cols = {
            "task": spark_partition_id(),
            "block_no": monotonically_increasing_id(),
        }
        blocks = materialize(packed.withColumns(id_cols))
        first_point = (
            points.select(*feature_cols)._jdf.javaRDD().takeSample(False, 1, seed)[0]
        )
    centres = _init_centres(
        blocks, [first_point.getAs(name) for name in feature_cols], k_values, seed
    )
    unconverged = list(centres)
    for _ in range(MAX_ITERATIONS):
        for k, sums in _aggregate_blocks(
            blocks, {k: centres[k] for k in unconverged}, _PointBlock.sums
        ).items():
            previous = centres[k].copy()
            has_weight = sums[:, 0] > 0
            centres[k][has_weight] = sums[has_weight, 1:] * (1 / sums[has_weight, :1])
            if np.linalg.norm(centres[k] - previous, axis=1).max() <= TOLERANCE:
                unconverged.remove(k)
        if not unconverged:
            break
    stats = _aggregate_blocks(blocks, centres, _PointBlock.errors)
    return {k: Clusters(centres[k], *stats[k].T) for k in centres}


class _PointBlock:
    """A block of weighted points with per-cluster aggregations; ``points`` has a row per axis."""

    def __init__(self, weights: np.ndarray, points: np.ndarray) -> None:
        self.weights, self.points = weights, points
        self.low = points.min(axis=1)
        self.high = points.max(axis=1)

    def sums(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's total weight followed by its weighted coordinate sums."""
        candidates = self._rivals(centres)
        if len(candidates) == 1:
            return np.outer(np.arange(len(centres)) == candidates[0], self._whole)
        return _sum_by_cluster(self.nearest(centres)[0], self._weighted, len(centres))

    def errors(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's row count, total weight and weighted sum of squared distances."""
        assignments, costs = self.nearest(centres)
        terms = [np.ones_like(costs), self.weights, self.weights * costs]
        return _sum_by_cluster(assignments, terms, len(centres))

    def costs(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's row count and unweighted sum of squared distances."""
        assignments, costs = self.nearest(centres)
        return _sum_by_cluster(assignments, [np.ones_like(costs), costs], len(centres))

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre index (lowest on ties) and its squared distance."""
        first, *others = self._rivals(centres)
        costs = self._squared_distances(centres[first])
        assignments = np.full(len(costs), first)
        for index in others:
            distances = self._squared_distances(centres[index])
            np.putmask(assignments, distances < costs, index)
            np.minimum(costs, distances, out=costs)
        return assignments, costs

    def _rivals(self, centres: np.ndarray) -> np.ndarray:
        """Return the indexes of the candidate centres left after bounding-box pruning.

        A centre is pruned if the centre nearest the box's midpoint is closer throughout the box.
        """
        reference = centres[
            ((centres - (self.low + self.high) / 2) ** 2).sum(axis=1).argmin()
        ]
        corners = np.where(centres > reference, self.high, self.low)
        centre_dist, reference_dist = (
            ((corners - target) ** 2).sum(axis=1) for target in (centres, reference)
        )
        return np.flatnonzero(centre_dist <= reference_dist)

    def _squared_distances(self, centre: np.ndarray) -> np.ndarray:
        return sum(
            (axis - coordinate) ** 2
            for axis, coordinate in zip(self.points, centre, strict=True)
        )

    @cached_property
    def _weighted(self) -> list[np.ndarray]:
        return [self.weights, *(axis * self.weights for axis in self.points)]

    @cached_property
    def _whole(self) -> np.ndarray:
        return np.array([term.sum() for term in self._weighted])


def _sum_by_cluster(
    assignments: np.ndarray, terms: Sequence[np.ndarray], num_clusters: int
) -> np.ndarray:
    """Sum ``terms`` by cluster. Sorted points tend to form same-cluster runs, summed first."""
    run_starts = np.append(0, np.flatnonzero(assignments[1:] != assignments[:-1]) + 1)
    run_sums = [np.add.reduceat(term, run_starts) for term in terms]
    return np.array(
        [np.bincount(assignments[run_starts], sums, num_clusters) for sums in run_sums]
    ).T


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of weights and coordinates into one blob, so scans avoid per-row decoding."""
    for batch in batches:
        block = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if not np.isfinite(block).all() or block[0].min() < 0:
            raise ValueError(
                "points need finite coordinates and finite weights of 0 or more"
            )
        content = pa.compress(block.tobytes(), asbytes=True)
        yield pa.record_batch(
            {"content": [content], "rows": [len(batch)], "size": [block.nbytes]}
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_PointBlock, pa.StructScalar]]:
    """Yield each deserialized block with its source record."""
    for batch in batches:
        for record in batch.to_struct_array():
            content = pa.decompress(
                record["content"].as_buffer(), record["size"].as_py()
            )
            values = np.frombuffer(content).reshape(-1, record["rows"].as_py())
            yield _PointBlock(values[0], values[1:]), record


def _aggregate_blocks(
    blocks: DataFrame,
    centres: _ArraysByK,
    agg_func: Callable[[_PointBlock, np.ndarray], np.ndarray],
) -> _ArraysByK:
    """Sum ``agg_func`` over all blocks for the centres of each k, in a single scan."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block, _ in _unpack_blocks(batches):
            totals = {
                k: totals.get(k, 0) + agg_func(block, centres[k]) for k in centres
            }
        for k, k_totals in totals.items():
            columns = {
                "k": [k] * k_totals.size,
                "cell": np.arange(k_totals.size),
                "total": k_totals.ravel(),
            }
            yield pa.record_batch(columns)

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "k bigint, cell bigint, total double"
    )
    table = np.array(sorted(partial_sums.groupBy("k", "cell").sum("total").collect()))
    return {
        k: table[table[:, 0] == k, 2].reshape(len(k_centres), -1)
        for k, k_centres in centres.items()
    }


def _init_centres(
    blocks: DataFrame, first_point: list[float], k_values: Sequence[int], seed: int
) -> _ArraysByK:
    """Run k-means|| from ``first_point``: sample about 2k distant points twice and reduce to k."""
    candidates = {k: np.array([first_point]) for k in k_values}
    for step in range(_INIT_ROUNDS):
        sampled = _sample_candidates(blocks, candidates, seed ^ (step << 16))
        for _, k, points in sorted(sampled.collect()):
            distinct = dict.fromkeys(map(tuple, candidates[k].tolist() + points))
            candidates[k] = np.array(list(distinct))
    return {
        k: _reduce_candidates(
            candidates[k], totals[:, 0], k, blocks.sparkSession._jvm.java.util.Random(0)
        )
        for k, totals in _aggregate_blocks(
            blocks, candidates, _PointBlock.costs
        ).items()
    }


def _sample_candidates(blocks: DataFrame, centres: _ArraysByK, seed: int) -> DataFrame:
    """Sample about 2k points for each k, weighted by squared distance to the nearest centre."""
    costs = {
        k: totals[:, 1].sum()
        for k, totals in _aggregate_blocks(blocks, centres, _PointBlock.costs).items()
    }

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, record in _unpack_blocks(batches):
            block_no = record["block_no"].as_py()
            random_values = record["chances"].values.to_numpy()
            for k, cost in costs.items():
                is_sampled = random_values * cost < 2 * k * block.nearest(centres[k])[1]
                if points := block.points.T[is_sampled].tolist():
                    yield pa.record_batch(
                        {"block_no": [block_no], "k": [k], "points": [points]}
                    )

    schema = "block_no bigint, k bigint, points array<array<double>>"
    return _with_random_values(blocks, seed).mapInArrow(sample_partition, schema)


def _with_random_values(blocks: DataFrame, seed: int) -> DataFrame:
    """Add a uniform random value per point, seeded by ``seed ^ task`` for each task's blocks.

    ``rand`` adds the partition ID to its seed, so the partition ID supplies the low bits.
    """
    num_partitions = 1 << blocks.agg(F.max("task")).first()[0].bit_length()
    low_bits = seed % num_partitions
    repartitioned = blocks.repartitionById(
        num_partitions, col("task").bitwiseXOR(low_bits)
    )
    random_values = transform(sequence(lit(1), "rows"), lambda _: rand(seed - low_bits))
    return repartitioned.sortWithinPartitions("block_no").withColumn(
        "chances", random_values
    )


def _reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: Any
) -> np.ndarray:
    """Reduce a few weighted candidates to at most ``k`` centres by k-means++ and Lloyd's method."""
    if len(candidates) <= k:
        return candidates
    block = _PointBlock(weights, candidates.T)
    centres = candidates[:k].copy()
    sampling_weights = weights
    for index in range(k):
        cumulative = sampling_weights.cumsum()
        centres[index] = candidates[
            cumulative.searchsorted(rng.nextDouble() * cumulative[-1])
        ]
        sampling_weights = weights * block.nearest(centres[: index + 1])[1]
    assignments = None
    for _ in range(_LOCAL_MAX_ITERATIONS):
        previous = assignments
        assignments = block.nearest(centres)[0]
        for index, sums in enumerate(block.sums(centres)):
            if sums[0]:
                centres[index] = sums[1:] * (1 / sums[0])
            else:
                centres[index] = candidates[rng.nextInt(len(candidates))]
        if np.array_equal(assignments, previous):
            break
    return centres
