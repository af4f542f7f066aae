"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from feedloom.operators.skew import salted_join
from feedloom.workspace import Materialize


def connected_components(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each ``node`` to its component ``label``, given undirected ``(node, neighbour)`` edges.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours,
    then merges nodes with the same label. The graph shrinks by a constant factor on average, so
    even a long chain converges in a logarithmic number of iterations. Nodes that have only
    self-loops are excluded.
    """
    graph = materialize(_symmetrize_edges(edges))
    merges = []
    while not graph.isEmpty():
        candidate = explode(array("node", "neighbour")).alias("candidate")
        # Reuse each hash for two iterations: a hub takes the lowest label in its neighbourhood in
        # the first, and that label propagates to all its neighbours in the second.
        priority = struct(xxhash64("candidate", lit(len(merges) // 2)), "candidate")
        min_label = min_by("candidate", priority).alias("label")
        labels = materialize(
            graph.select("node", candidate).groupBy("node").agg(min_label)
        )
        merges.append(labels)
        graph = materialize(_symmetrize_edges(_relabel(graph, labels)))

    if not merges:
        return graph.select(
            "node", struct(lit(0).alias("level"), "node").alias("label")
        )
    return _compose_merges(merges, materialize)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(inline(array(forward, reverse))).distinct()


def _relabel(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their labels, swapping them after each join."""
    edges = graph.filter(col("node") < col("neighbour"))
    for _endpoint in range(2):
        labelled = salted_join(edges, labels, ["node"], keys_from=graph)
        edges = labelled.select(
            col("neighbour").alias("node"), col("label").alias("neighbour")
        )
    return edges


def _compose_merges(merges: list[DataFrame], materialize: Materialize) -> DataFrame:
    """Resolve the original nodes' labels by composing the merges, last (and smallest) first."""
    resolved = None
    for level, labels in reversed(list(enumerate(merges))):
        # A label with no later merge identifies a complete component.
        final_label = struct(lit(level).alias("level"), col("label").alias("node"))
        if resolved is not None:
            labels = salted_join(
                labels, resolved.toDF("label", "later"), ["label"], "left"
            )
            final_label = coalesce("later", final_label)
        resolved = labels.select("node", final_label.alias("label"))
    return materialize(resolved)
