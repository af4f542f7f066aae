"""Pack documents into fixed-length training sequences, splitting only those that do not fit.

Usage: ``assemble_sequences(pack_pieces(tokenize_into_pieces(docs, tokenizer_file)))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import (
    sizes_to_offsets,
    broadcast_with_class,
    slice_text_batches,
)
from feedloom.llm.bin_completion import complete_bins
from feedloom.llm.corpus import doc_id, text_or_empty
from feedloom.llm.word_memo import WordMemo
from feedloom.workspace import materialize

SEQUENCE_LENGTH = 2048
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class _Encoder(WordMemo):
    def compute(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append an EOS token, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and
    ``ids``, the token IDs as little-endian 32-bit integers. A null or empty text yields one piece
    containing only ``eos_token_id``. ``doc_id`` is only passed through, so rows with null or
    duplicate IDs also produce pieces.
    """
    encoder = broadcast_with_class(docs.sparkSession, _Encoder(tokenizer_file))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = encoder.value.apply(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
            n_tokens = np.diff(doc_offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(row_indices)) - sizes_to_offsets(n_pieces)[row_indices]
            )
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * capacity, capacity
            )
            byte_offsets = pa.py_buffer(
                (sizes_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, byte_offsets, pa.py_buffer(token_ids)],
                ),
            }
            yield pa.record_batch(columns)

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = 16_384,
    max_completions: int = 50_000,
) -> DataFrame:
    """Bin-pack rows into sequences, assigning each a ``sequence_id`` and a contiguous ``offset``.

    A ``length`` outside 1 to ``capacity`` fails the job. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. A full piece is its own sequence
    and is not shuffled. The rest are hash-partitioned into shards of about ``shard_pieces`` rows,
    each with the corpus's length distribution, so sharding adds less than one sequence in
    thousands. Each shard is packed by bin completion, which returns its best packing so far after
    ``max_completions`` completions. Pieces of equal length are placed in input order.
    """
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit(f"Every piece needs a length from 1 to {capacity}."))
    )
    # Materialize so that the generated IDs stay stable across task retries.
    numbered_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"),
            validated_length.alias("length"),
            struct("*").alias("row"),
        )
    )
    full_pieces = numbered_pieces.filter(length == capacity).select(
        "row", col("number").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    partial_pieces = numbered_pieces.filter(length < capacity)
    n_shards = max(math.ceil(partial_pieces.count() / shard_pieces), 1)
    shards = partial_pieces.withColumn("shard", pmod(xxhash64("number"), lit(n_shards)))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("number"), capacity, max_completions)

    # Shards are small but slow to pack, so repartition explicitly to stop AQE coalescing by size.
    repartitioned = shards.repartition(n_shards, "shard")
    packed = repartitioned.groupBy("shard").applyInArrow(pack_shard, full_pieces.schema)
    return packed.unionByName(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_shard(shard: pa.Table, capacity: int, max_completions: int) -> pa.Table:
    """Bin-pack the shard's rows by length. A sequence's ID is the ``number`` of its first row."""
    lengths = shard["length"].to_numpy()
    bins = complete_bins(lengths.tolist(), capacity, max_completions)
    slot_lengths = np.concatenate(bins)
    row_indices = np.empty(len(slot_lengths), np.int64)
    row_indices[np.argsort(slot_lengths, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    pieces_per_bin = [len(bin_items) for bin_items in bins]
    bin_starts = np.repeat(sizes_to_offsets(pieces_per_bin)[:-1], pieces_per_bin)
    token_offsets = sizes_to_offsets(slot_lengths)[:-1]
    return pa.table(
        {
            "row": shard["row"].take(row_indices),
            "sequence_id": shard["number"].take(row_indices[bin_starts]),
            "offset": token_offsets - token_offsets[bin_starts],
        }
    )


register_module_by_value(__name__)
