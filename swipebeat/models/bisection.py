"""Bisecting k-means on materialised points, implemented with DataFrame aggregations.

Each iteration scans all points once and returns one row per cluster. This avoids building and
caching vectors, which dominates Spark ML's run time on large, low-dimensional datasets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, count, expr, lit

MAX_ITERATIONS = 20

_ROOT_INDEX = 1
_SPLIT_PERTURBATION = 1e-4


class _Cluster(NamedTuple):
    centre: list[float]
    rows: int
    divisible: bool


@dataclass(frozen=True)
class Bisection:
    """A binary tree of cluster ``centres``, in which node n has children 2n and 2n + 1."""

    axes: Sequence[str]
    centres: dict[int, list[float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        feature_cols: Sequence[str],
        weight_col: str,
        k: int,
        seed: int,
    ) -> "Bisection":
        """Split ``points`` level by level into at most ``k`` clusters.

        Requires at least one point and non-negative coordinates. Child centres are initialised with
        the same perturbations as in Spark ML, so the same seed gives the same clusters.
        """
        if k < 2:
            raise ValueError("k must be at least 2")
        rng = points.sparkSession._jvm.java.util.Random(seed)
        leaves = cls(feature_cols, {})._measure(points, weight_col)
        tree = cls(feature_cols, {_ROOT_INDEX: leaves[_ROOT_INDEX].centre})
        level = [_ROOT_INDEX]
        while level:
            divisible = [node for node in level if leaves[node].divisible]
            largest = sorted(divisible, key=lambda node: -leaves[node].rows)[
                : k - len(leaves)
            ]
            child_centres = {}
            for node in largest if len(largest) < len(divisible) else divisible:
                centre = np.array(leaves[node].centre)
                noise = np.array([rng.nextDouble() for _ in feature_cols])
                perturbation = _SPLIT_PERTURBATION * np.linalg.norm(centre) * noise
                child_centres[2 * node] = (centre - perturbation).tolist()
                child_centres[2 * node + 1] = (centre + perturbation).tolist()
            for _ in range(MAX_ITERATIONS if child_centres else 0):
                leaves = cls(feature_cols, tree.centres | child_centres)._measure(
                    points, weight_col
                )
                previous_centres = child_centres
                child_centres = {
                    n: leaves[n].centre
                    for n in child_centres
                    if {n, n ^ 1} <= leaves.keys()
                }
                if child_centres == previous_centres:
                    break
            tree, level = cls(feature_cols, tree.centres | child_centres), sorted(
                child_centres
            )
        return tree

    def clusterCenters(self) -> list[np.ndarray]:
        """Return the centres ordered by cluster index. Named to match the Spark ML API."""
        return [np.array(self.centres[node]) for node in self._leaves()]

    def cluster(self) -> Column:
        """Return each point's zero-based cluster index, following the nearer child at each split."""
        return array_position(lit(self._leaves()), expr(self._leaf_of_point())) - 1

    def _leaves(self, node: int = _ROOT_INDEX) -> list[int]:
        if 2 * node not in self.centres:
            return [node]
        return self._leaves(2 * node) + self._leaves(2 * node + 1)

    def _leaf_of_point(self, node: int = _ROOT_INDEX) -> str:
        left, right = 2 * node, 2 * node + 1
        if left not in self.centres:
            return str(node)
        projection_sql = " + ".join(
            f"(`{name}` - {(a + b) / 2!r}D) * {b - a!r}D"
            for name, a, b in zip(
                self.axes, self.centres[left], self.centres[right], strict=True
            )
        )
        return f"if({projection_sql} > 0, {self._leaf_of_point(right)}, {self._leaf_of_point(left)})"

    def _measure(self, points: DataFrame, weight_col: str) -> dict[int, _Cluster]:
        means_sql = ", ".join(
            f"sum(double(`{name}`) * `{weight_col}`) / sum(`{weight_col}`)"
            for name in self.axes
        )
        divisible_sql = " OR ".join(
            f"min(`{name}`) < max(`{name}`)" for name in self.axes
        )
        by_leaf = points.groupBy(expr(self._leaf_of_point()).alias("leaf"))
        stats_df = by_leaf.agg(
            expr(f"array({means_sql})"), count("*"), expr(divisible_sql)
        )
        return {leaf: _Cluster(*stats) for leaf, *stats in stats_df.collect()}
