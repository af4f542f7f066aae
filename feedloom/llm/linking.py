"""Group linked documents into connected components, each identified by its smallest node."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.binding import register_module_by_value
from feedloom.operators.components import connected_components
from feedloom.operators.skew import salted_join
from feedloom.workspace import Materialize

LINKS_PER_TASK = 500_000


class DisjointSets:
    """Union-find that uses the smallest member of each set as its representative."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, member: int) -> int:
        parents = self.parents
        while (parent := parents.setdefault(member, member)) != member:
            parents[member] = member = parents[parent]
        return member

    def unite(self, first: int, second: int) -> None:
        min_root, max_root = sorted((self.find(first), self.find(second)))
        self.parents[max_root] = min_root


def find_connected_components(links: DataFrame, store: Materialize) -> DataFrame:
    """Return each ``node`` and its ``component``, given materialized ``(node, neighbour)`` links.

    Each task first reduces its own links to star graphs, about ``LINKS_PER_TASK`` at a time, which
    removes cycles and shortens paths. The stars are then contracted across the cluster.
    """
    star_links = links.mapInArrow(_contract_links, "node long, neighbour long")
    node_labels = connected_components(star_links, store)
    component_ids = node_labels.groupBy("label").agg(F.min("node").alias("component"))
    return store(
        salted_join(node_labels, component_ids, ["label"]).select("node", "component")
    )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find, n_links = DisjointSets(), 0
    for batch in batches:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["neighbour"].to_pylist()
        ):
            union_find.unite(node, neighbour)
        n_links += len(batch)
        if n_links >= LINKS_PER_TASK:
            yield from _emit_star_links(union_find)
            union_find, n_links = DisjointSets(), 0
    yield from _emit_star_links(union_find)


def _emit_star_links(union_find: DisjointSets) -> Iterator[pa.RecordBatch]:
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            {"node": nodes, "neighbour": [union_find.find(node) for node in nodes]}
        )


register_module_by_value(__name__)
