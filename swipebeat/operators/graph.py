"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from swipebeat.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by an edge ``(a, b)`` with its ``component``.

    The label is one of the component's nodes. In each step, every node merges into the node with
    the lowest hash among itself and its neighbours. This shrinks any graph, including long chains,
    by a constant factor on average. It needs only aggregations and joins, so no adjacency list is
    ever collected.
    """
    _, mappings = contract_graph(edges, max_edges=0)
    return resolve_components(mappings)


def contract_graph(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph to at most ``max_edges`` edges; return them and each step's node mapping."""
    edges = _deduplicate_edges(edges)
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > max_edges:
        mapping = _choose_representatives(edges, step=len(mappings))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )
    return edges, mappings


def resolve_components(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-step mappings to give each original ``node`` its final ``component``."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = _relabel(mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(step), endpoint).alias("priority"), col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(df.columns)
