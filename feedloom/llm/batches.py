"""Helpers for the operators that run Python over Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.functions.binding import register_module_by_value
from feedloom.operators.skew import get_shuffle_partitions

SLICE_BYTES = 4 << 20
_RESULT_ROWS = 4096


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    """Like ``applyInArrow`` on integer keys, but sends many small groups to Python per batch."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tobytes(), batch.slice(start, end - start)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for _key, chunks in groupby(split_by_key(batches), itemgetter(0)):
            first, *rest = (chunk for _key, chunk in chunks)
            if result := func(pa.concat_batches([first, *rest]) if rest else first):
                results.append(result)
                n_rows += len(result)
            if n_rows >= _RESULT_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    # Rows are small but slow to process, so fix the partition count to prevent AQE coalescing.
    partitioned_df = df.repartition(get_shuffle_partitions(df), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object with its class, so executors don't need the package."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)


register_module_by_value(__name__)
