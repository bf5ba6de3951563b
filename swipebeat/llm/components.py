"""Connected components using distributed graph contraction and single-task union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swipebeat.operators.graph import contract_graph, resolve_components
from swipebeat.shipping import ship_library

MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the id of a member node.

    The graph is contracted with joins at least once, until at most ``max_task_edges`` edges remain.
    A single task resolves the remainder, which avoids a long tail of nearly empty iterations.
    """
    ship_library(edges.sparkSession)
    remaining_edges, merges = contract_graph(edges, max_task_edges)
    local_components = remaining_edges.repartition(1).mapInArrow(
        _find_local_components, "node long, component long"
    )
    return resolve_components([*merges, local_components])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets containing ``left[i]`` and ``right[i]``, updating ``roots`` in place.

    ``roots`` maps each item to the smallest member of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
