"""A Bloom filter of stored ids, persisted as a table so it does not have to fit on one node."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from feedloom.operators.entries import filter_non_null_ids
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from feedloom.workspace import new_scratch_path

# Each id sets one bit in each of the eight words of one block. A full block uses under two
# bytes per id and has a false positive rate of about 0.3%.
_WORD_COLUMNS = tuple(f"word{i}" for i in range(8))
_IDS_PER_BLOCK = 40
_MIN_BLOCKS = 256
_BLOCKS_PER_FILE = 2_000_000
_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("n_blocks", "block", "n_ids", *_WORD_COLUMNS)
)


class KeyFilter:
    """A scalable split-block Bloom filter of ids, with no false negatives.

    The filter consists of layers, each identified by its block count. When the largest is full, a
    larger one is created, so adding ids does not rescan existing ones. It uses under four bytes
    per id. Each doubling adds about 0.3% to the false positive rate, so rebuild the filter after
    about five doublings.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.blocks = ParquetTable(spark, path, _SCHEMA, key=["n_blocks", "block"])

    def add(self, df: DataFrame) -> None:
        """Add the ``id`` column of newly stored rows, and save the filter."""
        ids = filter_non_null_ids(df).select("id")
        n_blocks, total_blocks = self._assign_layers(ids.count())
        updates = ids.select(
            n_blocks.cast("bigint").alias("n_blocks"),
            _block_index(n_blocks).alias("block"),
            lit(1).alias("n_ids"),
            *[mask.alias(word) for word, mask in _bit_masks().items()],
        )
        merged = (
            self.blocks.read()
            .unionByName(updates)
            .groupBy(*self.blocks.key)
            .agg(
                F.sum("n_ids").alias("n_ids"),
                *[bit_or(word).alias(word) for word in _WORD_COLUMNS],
            )
        )
        self.blocks.replace(
            merged.repartition(total_blocks // _BLOCKS_PER_FILE + 1, "block")
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Return each distinct ``id`` with a ``maybe_stored`` flag, using only the saved filter."""
        layers = list(self._layers()) or [_MIN_BLOCKS]
        all_bits_set = reduce(
            and_,
            [col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()],
        )
        return (
            filter_non_null_ids(df)
            .select("id")
            .distinct()
            .withColumn("n_blocks", explode(lit(layers).cast("array<bigint>")))
            .withColumn("block", _block_index(col("n_blocks")))
            .join(self.blocks.read(), self.blocks.key, "left")
            .groupBy("id")
            .agg((count_if(all_bits_set) > 0).alias("maybe_stored"))
        )

    def _layers(self) -> dict[int, int]:
        """Collect the id count per layer. Each layer doubles the filter, so the result is small."""
        return dict(
            self.blocks.read().groupBy("n_blocks").agg(F.sum("n_ids")).collect()
        )

    def _assign_layers(self, n_new: int) -> tuple[Column, int]:
        """Return a column assigning each new id to a layer, and the resulting total block count."""
        layers = self._layers() or {max(2 * n_new // _IDS_PER_BLOCK, _MIN_BLOCKS): 0}
        largest = max(layers)
        free_capacity = largest * _IDS_PER_BLOCK - layers[largest]
        if n_new <= max(free_capacity, 0):
            return lit(largest), sum(layers)
        new_layer = sum(layers) + 2 * (n_new - free_capacity) // _IDS_PER_BLOCK + 1
        fits_in_largest = pmod(xxhash64(lit("layer"), "id"), lit(n_new)) < free_capacity
        return (
            when(fits_in_largest, largest).otherwise(new_layer),
            sum(layers) + new_layer,
        )


def _block_index(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _bit_masks() -> dict[str, Column]:
    """Return the id's single-bit mask for each word, positioned by six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), "id")
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORD_COLUMNS))
    ]
    return {
        word: call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORD_COLUMNS, bit_positions)
    }


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter from the stored ids and probe it with each polled id."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "key-filter")
    KeyFilter(spark, path).add(dataset["stored_articles"])
    return KeyFilter(spark, path).probe(dataset["feed_entries"])
