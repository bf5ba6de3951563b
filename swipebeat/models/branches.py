"""Task-level decision tree routines: split a node, grow a bounded subtree, or traverse one.

A split sends a subset of one feature's categories to the left child. Candidate splits come from
sorting the node's categories by the proportion of each label in turn and trying every cut point.
For binary labels this finds the optimal subset (Breiman et al., 1984). The side with more weight
goes right, along with any category not seen at the node during training.

``place`` is a node's heap index: the root is 0, and node ``p`` has children ``2p + 1`` and
``2p + 2``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEAF = -1
# Votes are integers so that their sum does not depend on the order of the trees.
VOTES_PER_TREE = 2**32

# The sorted (node, category) keys of one feature, and the label weights for each key.
_Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeParams:
    """Parameters for a Gini decision tree, or a random forest if ``trees`` is greater than 1.

    Each tree in a forest is trained on a bootstrap sample, and each of its nodes considers a random
    subset of sqrt(n) features. ``sample_rows``, disabled by default, trains on a deterministic
    sample of that many rows. ``task_cells`` limits the work per task and does not affect the
    resulting trees.
    """

    max_depth: int
    trees: int = 1
    min_leaf_rows: int = 1
    seed: int = 0
    sample_rows: int | None = None
    task_cells: int = 250_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 30:
            raise ValueError("max_depth must be 0 to 30")
        if min(self.trees, self.min_leaf_rows, self.task_cells) < 1:
            raise ValueError("trees, min_leaf_rows and task_cells start at 1")


@dataclass(frozen=True)
class _Splits:
    """Node splits sorted by heap index, with the sorted (node, category) keys that go left."""

    places: np.ndarray
    features: np.ndarray
    left: np.ndarray

    def children(self, node_idx: np.ndarray, categories: np.ndarray) -> np.ndarray:
        keys = _pairs(
            node_idx, categories[np.arange(len(node_idx)), self.features[node_idx]]
        )
        goes_left = np.searchsorted(self.left, keys, "right") - np.searchsorted(
            self.left, keys
        )
        return 2 * self.places[node_idx] + 2 - goes_left


def split_node(counts: pa.Table, params: TreeParams) -> pa.Table:
    """Find one node's best split from its label ``weights`` per ``feature`` and ``category``."""
    tree_no = counts["tree_no"][0].as_py()
    node_id = counts["place"][0].as_py()
    feature = np.asarray(counts["feature"])
    category = np.asarray(counts["category"], np.int64)
    weights = _list_array_to_matrix(counts["weights"])
    histograms = [
        _build_histogram(category[feature == f], weights[feature == f])
        for f in np.unique(feature)
    ]
    _, node = _split_level(histograms, np.array([node_id]), tree_no, node_id, params)
    return node


def grow_subtree(cells: pa.Table, params: TreeParams) -> pa.Table:
    """Grow the subtree rooted at a node from the ``categories`` and label ``weights`` of its cells."""
    tree_no = cells["tree_no"][0].as_py()
    root_id = cells["place"][0].as_py()
    categories, weights = _list_array_to_matrix(
        cells["categories"]
    ), _list_array_to_matrix(cells["weights"])
    cell_node_ids = np.full(len(cells), root_id)
    levels = []
    while len(cell_node_ids):
        node_ids, node_idx = np.unique(cell_node_ids, return_inverse=True)
        histograms = [
            _build_histogram(_pairs(node_idx, column), weights)
            for column in categories.T
        ]
        splits, level = _split_level(histograms, node_ids, tree_no, root_id, params)
        levels.append(level)
        is_active = splits.features[node_idx] != LEAF
        categories, weights = categories[is_active], weights[is_active]
        cell_node_ids = splits.children(node_idx[is_active], categories)
    return pa.concat_tables(levels)


def walk_branch(cells: pa.Table, nodes: pa.Table) -> pa.Table:
    """Return each cell's ``categories`` and ``votes``, the scaled label proportions of its leaf."""
    nodes = nodes.sort_by("place")
    left_lists = nodes["left"].combine_chunks()
    left_keys = _pairs(
        np.asarray(left_lists.value_parent_indices()), np.asarray(left_lists.flatten())
    )
    splits = _Splits(
        np.asarray(nodes["place"], np.int64), np.asarray(nodes["feature"]), left_keys
    )
    categories = _list_array_to_matrix(cells["categories"])
    node_idx = np.zeros(len(cells), np.int64)
    active = np.arange(len(cells))
    while len(active := active[splits.features[node_idx[active]] != LEAF]):
        child_ids = splits.children(node_idx[active], categories[active])
        node_idx[active] = np.searchsorted(splits.places, child_ids)
    weights = _list_array_to_matrix(nodes["weights"])
    votes = np.rint(VOTES_PER_TREE * _shares(weights)).astype(np.int64)
    return pa.table(
        {
            "categories": _matrix_to_list_array(categories),
            "votes": _matrix_to_list_array(votes[node_idx]),
        }
    )


def _split_level(
    histograms: Sequence[_Histogram],
    node_ids: np.ndarray,
    tree_no: int,
    root_id: int,
    params: TreeParams,
) -> tuple[_Splits, pa.Table]:
    """Return the best splits for ``node_ids`` and the corresponding rows of the nodes table."""
    keys, weights = histograms[0]
    _, totals = _build_histogram(keys >> 32, weights)
    candidates = [
        _find_best_splits(histogram, totals, params.min_leaf_rows)
        for histogram in histograms
    ]
    gains = np.stack([gain for gain, _ in candidates], axis=1)
    if params.trees > 1:
        gains *= _sample_features(node_ids, len(histograms), tree_no, params.seed)
    gains[node_ids >= 2**params.max_depth - 1] = 0
    features = np.where(gains.any(axis=1), gains.argmax(axis=1), LEAF)
    selected_keys = [
        left[features[left >> 32] == i] for i, (_, left) in enumerate(candidates)
    ]
    left = np.sort(np.concatenate(selected_keys))
    offsets = np.searchsorted(left >> 32, np.arange(len(node_ids) + 1))
    columns = {
        "tree_no": np.full(len(node_ids), tree_no, np.int32),
        "place": node_ids.astype(np.int32),
        "branch": np.full(len(node_ids), root_id, np.int32),
        "feature": features.astype(np.int32),
        "left": pa.ListArray.from_arrays(offsets, left.astype(np.int32)),
        "weights": _matrix_to_list_array(totals),
        "gain": gains.max(axis=1),
    }
    return _Splits(node_ids, features, left), pa.table(columns)


def _find_best_splits(
    histogram: _Histogram, totals: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best Gini gain for one feature, and the keys that go left."""
    keys, weights = histogram
    node_idx, rank = keys >> 32, np.arange(len(keys))
    starts = np.searchsorted(node_idx, np.arange(len(totals)))
    preceding_totals = (np.cumsum(totals, axis=0) - totals)[node_idx]
    best_gain = np.zeros(len(totals))
    goes_left = np.zeros(len(keys), bool)
    for proportion in _shares(weights).T:
        order = np.lexsort((proportion, node_idx))
        low = np.cumsum(weights[order], axis=0) - preceding_totals
        high = totals[node_idx] - low
        low_rows = low.sum(axis=1)
        high_rows = high.sum(axis=1)
        # In this form the Gini gain is exactly zero when both sides have the same label proportions.
        squared_distance = np.square(_shares(low) - _shares(high)).sum(axis=1)
        gain = squared_distance * low_rows * high_rows / (low_rows + high_rows)
        gain[np.minimum(low_rows, high_rows) < min_rows] = 0
        max_gain = np.maximum.reduceat(gain, starts)
        cut = np.minimum.reduceat(
            np.where(gain == max_gain[node_idx], rank, len(rank)), starts
        )[node_idx]
        on_smaller_side = (rank <= cut) == (low_rows <= high_rows)[cut]
        improved = (max_gain > best_gain)[node_idx]
        goes_left[order[improved]] = on_smaller_side[improved]
        best_gain = np.maximum(best_gain, max_gain)
    return best_gain, keys[goes_left]


def _sample_features(
    node_ids: np.ndarray, num_features: int, tree_no: int, seed: int
) -> np.ndarray:
    """Return a mask of each node's candidate features, hash-based so it is the same in any task."""
    salts = np.random.SeedSequence([seed % 2**64, tree_no]).generate_state(
        num_features, np.uint64
    )
    hashes = node_ids.astype(np.uint64)[:, None] + salts
    for _ in range(3):
        hashes = (hashes ^ hashes >> np.uint64(32)) * (salts | np.uint64(1))
    return hashes.argsort(axis=1).argsort(axis=1) < math.ceil(math.sqrt(num_features))


def _pairs(node_idx: np.ndarray, category: np.ndarray) -> np.ndarray:
    return node_idx.astype(np.int64) << 32 | category


def _build_histogram(keys: np.ndarray, weights: np.ndarray) -> _Histogram:
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(weights[order], starts)


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)


def _list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    width = len(lists[0]) if len(lists) else 0
    return np.asarray(lists.combine_chunks().flatten()).reshape(len(lists), width)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
