"""Decision trees and random forests for high-cardinality categorical features.

Spark ML spends time quadratic in a feature's cardinality on every node and keeps the model in one
JVM. Here the model is a table of nodes, grown as in Panda et al., "PLANET" (VLDB 2009). Rows with
the same categories are first aggregated into one *cell*. A node with many cells is split using
label counts that Spark aggregates per category. Once a node is small enough, a single task grows
its whole subtree (*branch*). Both strategies choose the same splits.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from swipebeat.models.branches import (
    LEAF,
    TreeParams,
    grow_subtree,
    split_node,
    walk_branch,
)
from swipebeat.scratch import materialize
from swipebeat.shipping import ship_library

NODE_SCHEMA = (
    "tree_no int, place int, branch int, feature int, left array<int>, weights array<long>, "
    "gain double"
)

_NODE_KEY = ["tree_no", "place"]
# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = list(accumulate(1 / (math.e * math.factorial(k)) for k in range(12)))


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as a materialized table with ``NODE_SCHEMA``.

    A node tests whether its ``feature`` is among the categories in ``left``, or is a ``LEAF``.
    ``weights`` counts its training rows by label, ``gain`` is its impurity decrease, and ``branch``
    is the position (``place``) of the root of the subtree its task grew. Nodes flagged ``crowded``
    were split individually by distributed aggregation and lie in the first ``crowded_levels``.
    """

    learner: TreeParams
    labels: int
    nodes: DataFrame
    crowded_levels: int

    @classmethod
    def grow(cls, df: DataFrame, num_labels: int, params: TreeParams) -> "Trees":
        """Train on a non-empty DataFrame of ``categories``, a zero-based ``label`` and a ``key``.

        Bootstrap sampling hashes the key, so the trees do not depend on partitioning or retries.
        """
        ship_library(df.sparkSession)
        cells = materialize(_aggregate_cells(df, num_labels, params))
        levels, small_node_cells = [], []
        while True:
            weights_by_node = _aggregate_category_weights(cells, num_labels).groupBy(
                _NODE_KEY
            )
            level = materialize(
                weights_by_node.applyInArrow(
                    lambda node: split_node(node, params), NODE_SCHEMA
                )
            )
            levels.append(level.withColumn("crowded", lit(True)))
            child_cells = materialize(_route_to_children(cells, level, "inner"))
            node_sizes = child_cells.groupBy(_NODE_KEY).count()
            large_nodes = materialize(
                node_sizes.filter(col("count") > params.task_cells)
            )
            if large_nodes.isEmpty():
                break
            small_node_cells.append(
                child_cells.join(large_nodes, _NODE_KEY, "left_anti")
            )
            cells = child_cells.join(large_nodes, _NODE_KEY, "left_semi")
        subtrees = (
            reduce(DataFrame.unionByName, small_node_cells, child_cells)
            .groupBy(_NODE_KEY)
            .applyInArrow(
                lambda subtree_cells: grow_subtree(subtree_cells, params), NODE_SCHEMA
            )
            .withColumn("crowded", lit(False))
        )
        nodes = materialize(reduce(DataFrame.unionByName, levels, subtrees))
        return cls(params, num_labels, nodes, len(levels))

    def cut(self, depth: int) -> "Trees":
        """Truncate the trees, as if they had been trained with at most ``max_depth=depth``."""
        if depth >= self.learner.max_depth:
            return self
        leaf_values = {"feature": lit(LEAF), "left": array(), "gain": lit(0.0)}
        nodes = self.nodes.filter(_node_depth() <= depth).withColumns(
            {
                c: when(_node_depth() == depth, value).otherwise(col(c))
                for c, value in leaf_values.items()
            }
        )
        return replace(
            self, learner=replace(self.learner, max_depth=depth), nodes=nodes
        )

    def votes(self, df: DataFrame) -> DataFrame:
        """Sum all trees' ``votes`` per label for each distinct ``categories``, and materialize.

        Joins route each cell to its subtree. Cells are then salted into blocks of bounded size,
        and the subtree is replicated to each block.
        """
        ship_library(df.sparkSession)
        cells = _assign_to_roots(df.select("categories").distinct(), self.learner)
        for _ in range(self.crowded_levels):
            cells = _route_to_children(cells, self.nodes.filter("crowded"), "left")
        cells = materialize(cells.withColumnRenamed("place", "branch"))
        subtree_key = ["tree_no", "branch"]
        num_blocks = ceil(count("*") / self.learner.task_cells).alias("blocks")
        block_counts = materialize(cells.groupBy(subtree_key).agg(num_blocks))
        salt = pmod(xxhash64("categories"), col("blocks"))
        all_salts = explode(sequence(lit(0), col("blocks") - 1))
        salted_cells = (
            cells.join(block_counts, subtree_key)
            .withColumn("block", salt)
            .drop("blocks")
        )
        replicated_nodes = (
            self.nodes.join(block_counts, subtree_key)
            .withColumn("block", all_salts)
            .drop("blocks")
        )
        tree_votes = (
            salted_cells.groupBy(*subtree_key, "block")
            .cogroup(replicated_nodes.groupBy(*subtree_key, "block"))
            .applyInArrow(walk_branch, "categories array<int>, votes array<long>")
        )
        return materialize(
            tree_votes.groupBy("categories").agg(_elementwise_sum("votes", self.labels))
        )

    def numbered(self) -> DataFrame:
        """Return the nodes with ``node_no`` and ``left_child``, numbered breadth-first from 0.

        The right child is ``left_child + 1``. ``depth`` and ``nodes`` describe the whole tree.
        """
        nodes = self.nodes.withColumn("stretch", shiftright("place", 16))
        is_split = (col("feature") != LEAF).cast("int")
        tree_window = Window.partitionBy("tree_no")
        bucket_stats = nodes.groupBy("tree_no", "stretch").agg(
            count("*").alias("size"),
            F.sum(is_split).alias("splits"),
            F.max(_node_depth()).alias("deepest"),
        )
        offsets = bucket_stats.select(
            "tree_no",
            "stretch",
            F.max("deepest").over(tree_window).alias("depth"),
            F.sum("size").over(tree_window).cast("int").alias("nodes"),
            *(
                (F.sum(name).over(tree_window.orderBy("stretch")) - col(name)).alias(
                    f"{name}_before"
                )
                for name in ("size", "splits")
            ),
        )
        bucket_window = Window.partitionBy("tree_no", "stretch").orderBy("place")
        node_no = col("size_before") + row_number().over(bucket_window) - 1
        left_child = (
            2 * (col("splits_before") + F.sum(is_split).over(bucket_window)) - 1
        )
        return nodes.join(offsets, ["tree_no", "stretch"]).select(
            *self.nodes.columns,
            "depth",
            "nodes",
            node_no.cast("int").alias("node_no"),
            when(is_split == 1, left_child).cast("int").alias("left_child"),
        )

    def importances(self) -> dict[int, float]:
        """Return each split feature's share of the impurity decrease, averaged over the trees."""
        splits = self.nodes.filter(col("feature") != LEAF)
        gains = splits.groupBy("tree_no", "feature").agg(F.sum("gain").alias("gain"))
        share = col("gain") / F.sum("gain").over(Window.partitionBy("tree_no"))
        totals = dict(
            gains.withColumn("share", share).groupBy("feature").sum("share").collect()
        )
        return {
            feature: total / sum(totals.values()) for feature, total in totals.items()
        }


def _aggregate_cells(df: DataFrame, num_labels: int, params: TreeParams) -> DataFrame:
    """Aggregate each tree's sample into label ``weights`` per combination of categories."""
    uniform = pmod(xxhash64(lit(params.seed), "tree_no", "key"), 2**32) / 2**32
    sample_count = lit(1)
    if params.trees > 1:
        # Force one row into every sample, or a very small input could leave a tree with no rows.
        is_min_key = col("key") == df.agg(F.min("key")).first()[0]
        poisson_count = sum(
            (col("draw") >= threshold).cast("int") for threshold in _POISSON_CDF
        )
        sample_count = greatest(poisson_count, is_min_key.cast("int"))
    weights = [
        F.sum(when(col("label") == label, col("times")).otherwise(0))
        for label in range(num_labels)
    ]
    return (
        _assign_to_roots(df, params)
        .withColumn("draw", uniform)
        .withColumn("times", sample_count)
        .filter("times > 0")
        .groupBy(*_NODE_KEY, "categories")
        .agg(array(*weights).alias("weights"))
    )


def _assign_to_roots(df: DataFrame, params: TreeParams) -> DataFrame:
    tree_no = explode(lit(list(range(params.trees)))).alias("tree_no")
    return df.select("*", tree_no, lit(0).alias("place"))


def _aggregate_category_weights(cells: DataFrame, num_labels: int) -> DataFrame:
    """Sum label weights into one row per node, feature and category, regardless of node size."""
    exploded = cells.select(
        *_NODE_KEY, posexplode("categories").alias("feature", "category"), "weights"
    )
    return exploded.groupBy(*_NODE_KEY, "feature", "category").agg(
        _elementwise_sum("weights", num_labels)
    )


def _route_to_children(cells: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Route cells to a child of their node; a left join leaves those without a split unchanged."""
    splits = nodes.filter(col("feature") != LEAF).select(*_NODE_KEY, "feature", "left")
    goes_left = array_contains("left", get("categories", "feature")).cast("int")
    child = coalesce(2 * col("place") + 2 - goes_left, "place")
    return (
        cells.join(splits, _NODE_KEY, how)
        .withColumn("place", child)
        .select(cells.columns)
    )


def _elementwise_sum(name: str, length: int) -> Column:
    return array(*(F.sum(col(name)[i]) for i in range(length))).alias(name)


def _node_depth() -> Column:
    return F.length(F.bin(col("place") + 1)) - 1
