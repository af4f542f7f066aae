"""Group near-duplicate documents using MinHash LSH, odd sketches and an exact Jaccard check.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the smallest node (the pivot) of each of its LSH buckets. This
   connects even a very large group of near-duplicates with a linear number of comparisons.
3. In each bucket, the nodes that are still unconnected are compared, so that no link is missed.

Comparisons run in tiles of bounded size, first on sketches and then, for the pairs that pass, on
the full shingle sets. A tile emits only links between nodes that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import sizes_to_offsets, map_groups, slice_text_batches
from feedloom.llm.corpus import (
    KEY_BYTES,
    join_lookup,
    row_key,
    text_or_empty,
    exclude_keys,
)
from feedloom.llm.linking import DisjointSets, find_connected_components
from feedloom.llm.odd_sketch import Similarity
from feedloom.operators.skew import salted_join
from feedloom.workspace import Materialize, materialize, scratch

# A tile compares two blocks of about this many nodes.
BLOCK_NODES = 256
_TILE_KEYS = ["bucket", "row_block", "column_block"]
_LINKS_SCHEMA = "node long, neighbour long"
_SKETCHES_SCHEMA = """
    doc_id long, content long, n_shingles long, set_hash binary, bands array<long>, odd array<long>
"""


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their word shingle sets, with A-Z lowercased, meet the similarity
    threshold. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is ``kept``. A null or blank text has no shingles and no links. A row with a null
    ``doc_id`` has no links either; it is kept, with a null component. Duplicate rows get the same
    result. Different texts with the same ``doc_id`` are compared separately, and documents linked
    to any of them may end up in one component.
    """
    return _build_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as ``kept``."""
    duplicates = _build_duplicate_groups(docs, similarity).filter("NOT kept")
    return exclude_keys(docs, row_key(), duplicates.select(struct("doc_id", "content")))


def _build_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.select("key.*", "text")
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch(docs.sparkSession) as write_scratch:
        sketches = write_scratch(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCHES_SCHEMA)
        )
        n_files = max(
            len(sketches.inputFiles()),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        def store(df: DataFrame) -> DataFrame:
            """Coalesce and materialize ``df``, which needs at most one file per input task."""
            return write_scratch(df.coalesce(n_files))

        representative = F.min(
            struct(col("doc_id").alias("node"), "content", "bands", "odd")
        )
        by_set = (
            sketches.filter(is_linkable)
            .groupBy("set_hash")
            .agg(representative.alias("first"))
        )
        nodes = store(by_set.select("set_hash", "first.*"))

        components = _find_components(nodes, texts, similarity, store)
        set_components = nodes.join(components, "node", "left").select(
            "set_hash", coalesce("component", "node").alias("component")
        )
        doc_components = salted_join(
            sketches.drop("bands", "odd"), set_components, ["set_hash"], "left"
        )
        component = when(is_linkable, col("component")).otherwise(col("doc_id"))
        result_columns = {
            "component_id": component,
            "kept": component.eqNullSafe(col("doc_id")),
        }
        return materialize(
            doc_components.withColumns(result_columns).drop("set_hash", "component")
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, store: Materialize
) -> DataFrame:
    bucket_members = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    pivots = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = pivots.filter("n > 1").drop("n")
    non_pivots = store(
        salted_join(bucket_members, pivots, ["bucket"]).filter("node != pivot")
    )

    # Most nodes share no bucket. Materialize the sketches and texts of the remaining nodes once.
    candidates = non_pivots.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    sketches = store(nodes.join(candidates, "node", "left_semi").drop("set_hash"))
    candidate_keys = sketches.select("node", "content")
    size_bytes = sketches.count() * KEY_BYTES
    texts = texts.withColumnRenamed("doc_id", "node")
    texts = store(
        join_lookup(
            texts, candidate_keys, ["node", "content"], "left_semi", size_bytes
        ).distinct()
    )

    def find_links(groups: DataFrame) -> DataFrame:
        return _find_links_in_tiles(
            store(_assign_tiles(store(groups))), sketches, texts, similarity, store
        )

    pivot_links = find_links(_group_by_pivot(non_pivots))
    with_components = non_pivots.join(
        find_connected_components(pivot_links, store), "node", "left"
    )
    component = coalesce("component", "node")
    bucket_groups = with_components.select(
        "bucket", "band", "node", component.alias("component"), component.alias("side")
    )
    return find_connected_components(
        pivot_links.unionByName(find_links(bucket_groups)), store
    )


def _group_by_pivot(non_pivots: DataFrame) -> DataFrame:
    """Build a group per pivot: the pivot on one side, the rest of all its buckets on the other."""
    node = explode(array("node", "pivot")).alias("node")
    groups = non_pivots.select(col("pivot").alias("bucket"), node).distinct()
    side = (col("node") == col("bucket")).cast("long")
    return groups.withColumns({"band": lit(0), "component": col("node"), "side": side})


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Replicate nodes into tiles so that any two on different sides of a bucket share a tile.

    The largest side gets its own blocks, which are never compared with each other. The cost of a
    very large component plus a few other nodes is therefore linear in its size.
    """
    side_counts = groups.groupBy("bucket", "side").agg(count("*").alias("n"))
    layouts = side_counts.groupBy("bucket").agg(
        F.max(struct("n", "side"))["side"].alias("largest_side"),
        ceil(F.max("n") / BLOCK_NODES).alias("large_blocks"),
        ceil((F.sum("n") - F.max("n")) / BLOCK_NODES).alias("mixed_blocks"),
    )
    with_layouts = salted_join(groups, layouts.filter("mixed_blocks > 0"), ["bucket"])
    is_large = col("side") == col("largest_side")
    n_large = col("large_blocks")
    n_mixed = col("mixed_blocks")
    node_hash = xxhash64("node")
    block = when(is_large, n_mixed + pmod(node_hash, n_large)).otherwise(
        pmod(node_hash, n_mixed)
    )
    n_paired_blocks = when(is_large, n_mixed).otherwise(n_mixed + n_large)
    block_pairs = with_layouts.withColumn("block", block).withColumn(
        "other", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    return block_pairs.select(
        *groups.columns,
        "block",
        least("block", "other").alias("row_block"),
        greatest("block", "other").alias("column_block"),
    )


def _find_links_in_tiles(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    store: Materialize,
) -> DataFrame:
    """Return the verified ``(node, neighbour)`` links within the tiles."""
    schema = tiles.select(
        *_TILE_KEYS, "node", "component", array("node").alias("partners")
    ).schema
    with_sketches = salted_join(tiles, sketches, ["node"])
    candidates = map_groups(
        with_sketches, _TILE_KEYS, partial(_filter_candidate_pairs, similarity), schema
    )
    # Rebalance so tiles run at full shuffle parallelism and only their small outputs are coalesced.
    with_texts = salted_join(store(candidates.hint("rebalance")), texts, ["node"])
    links = map_groups(
        with_texts,
        _TILE_KEYS,
        partial(_verify_candidate_pairs, similarity),
        _LINKS_SCHEMA,
    )
    return store(links.hint("rebalance"))


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = list(similarity.shingle_sets(batch["text"]))
        bands, odd_sketches = similarity.fold(
            np.stack([similarity.samples(shingles) for shingles in shingle_sets])
        )
        columns = {
            "doc_id": batch["doc_id"],
            "content": batch["content"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_hash": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "bands": _as_lists(bands),
            "odd": _as_lists(odd_sketches),
        }
        yield pa.record_batch(columns)


def _filter_candidate_pairs(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return the tile's nodes from pairs that pass the sketch filter, with their ``partners``."""
    side = tile["side"].to_numpy()
    block = tile["block"].to_numpy()
    rows = np.flatnonzero(block == tile["row_block"][0].as_py())
    columns = np.flatnonzero(block == tile["column_block"][0].as_py())
    odd_sketches = _as_matrix(tile["odd"]).view(np.uint64)
    hamming_distances = np.bitwise_count(
        odd_sketches[rows, None] ^ odd_sketches[columns]
    ).sum(axis=2)
    row_indices, column_indices = np.nonzero(
        similarity.may_be_similar(hamming_distances)
    )
    left = rows[row_indices]
    right = columns[column_indices]

    # A pair that shares an earlier band is compared in that band's bucket.
    earlier_bands = _as_matrix(tile["bands"])[:, : tile["band"][0].as_py()]
    should_compare = (side[left] != side[right]) & (
        (left < right) | (block[left] != block[right])
    )
    left = left[should_compare]
    right = right[should_compare]
    is_first_shared_band = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
    left = left[is_first_shared_band]
    right = right[is_first_shared_band]
    if not len(left):
        return None

    offsets = sizes_to_offsets(np.bincount(left, minlength=len(tile))).astype(np.int32)
    partners = pa.ListArray.from_arrays(offsets, tile["node"].to_numpy()[right])
    with_partners = tile.select([*_TILE_KEYS, "node", "component"]).append_column(
        "partners", partners
    )
    return with_partners.take(np.union1d(left, right))


def _verify_candidate_pairs(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Compare full shingle sets, skipping pairs that are already in the same component."""
    nodes = tile["node"].to_pylist()
    components = dict(zip(nodes, tile["component"].to_pylist()))
    shingle_sets: dict[int, list[np.ndarray]] = {}
    for batch in slice_text_batches([tile]):
        for node, shingles in zip(
            batch["node"].tolist(), similarity.shingle_sets(batch["text"])
        ):
            shingle_sets.setdefault(node, []).append(shingles)

    union_find, links = DisjointSets(), []
    for node, partners in zip(nodes, tile["partners"].to_pylist()):
        for partner in partners:
            if union_find.find(components[node]) != union_find.find(
                components[partner]
            ) and any(
                similarity.is_similar(a, b)
                for a in shingle_sets[node]
                for b in shingle_sets[partner]
            ):
                links.append((node, partner))
                union_find.unite(components[node], components[partner])
    endpoints = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch(list(endpoints), ["node", "neighbour"])


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


register_module_by_value(__name__)
