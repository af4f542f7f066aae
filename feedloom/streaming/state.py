"""State tables and sinks for streams with skewed keys.

Spark's ``dropDuplicates`` and keyed state functions send all rows for a key to one task. Jobs
therefore keep state in streaming aggregations, which combine rows before the shuffle, or in the
tables below, which they update with skew-resistant operators. The tables are written once per
batch, so replaying a batch is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from feedloom import files
from feedloom.operators.dedup import last_per_key
from feedloom.schemas import quoted
from feedloom.sources.tables import empty_dataframe
from feedloom.sources.versions import VersionStore


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream and add ``is_new``, true in the batch where a group first appears.

    In a streaming query, ``current_timestamp`` is the batch timestamp, so it identifies the batch.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*agg_exprs, is_new)


class BatchLog:
    """An append-only Parquet table with one write-once ``batch=<n>`` partition per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch to a staging path and commit it by rename, unless already committed."""
        batch_path = f"{self.folder}/batch={batch_id}"
        if not files.exists(self.spark, batch_path):
            staging_path = f"{self.folder}/_staged-{uuid.uuid4().hex}"
            df.select(*map(quoted, self.schema.names)).write.parquet(staging_path)
            files.rename(self.spark, staging_path, batch_path)

    def read(self) -> DataFrame:
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        return _read_parquet(self.spark, paths, self.schema).drop("batch")


class UpsertTable:
    """A keyed, merge-on-read table stored as one Parquet folder of changed rows per batch.

    Every ``compact_every`` batches a full snapshot is written instead, so a read never opens
    more than that many folders. The table is tied to one stream's checkpoint: keep or delete
    the two together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.compact_every = compact_every
        self._columns = [quoted(name) for name in StructType.fromDDL(schema).names]
        self._stored_schema = f"{schema}, _batch_id bigint"
        self._snapshots = VersionStore(spark, f"{folder}/snapshots")
        self._changes = VersionStore(spark, f"{folder}/changes")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        ``matching`` holds some or all key columns, and filters the table with a semi join before
        the deduplication shuffle.
        """
        paths = self._paths(before)
        df = _read_parquet(self.spark, paths, self._stored_schema)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(paths) > 1:
            df = last_per_key(df, self.key, ["_batch_id"])
        return df.select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, one per key. A replayed batch overwrites its earlier attempt."""
        latest_versions = (self._snapshots.newest(), self._changes.newest())
        if any(version and version.number > batch_id for version in latest_versions):
            raise RuntimeError(
                f"{self._changes.folder} is ahead of the stream's saved progress."
            )
        df = df.select(*self._columns, lit(batch_id).cast("bigint").alias("_batch_id"))
        destination = self._changes
        if (batch_id + 1) % self.compact_every == 0:
            # Evaluate the input only once, since it may come from Spark's state store.
            existing_df = _read_parquet(
                self.spark, self._paths(batch_id), self._stored_schema
            )
            df = last_per_key(df.unionByName(existing_df), self.key, ["_batch_id"])
            destination = self._snapshots
        destination.write(df.write.format("parquet"), batch_id)

    def _paths(self, before: int | None) -> list[str]:
        upper_bound = float("inf") if before is None else before
        snapshot = next(
            (v for v in self._snapshots.newest_first() if v.number < upper_bound), None
        )
        paths = [snapshot.path] if snapshot else []
        for delta in self._changes.newest_first():
            if snapshot and delta.number < snapshot.number:
                break
            if delta.number < upper_bound:
                paths.append(delta.path)
        return paths


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )
