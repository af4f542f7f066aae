"""Keyed tables that jobs append to, backed by a Parquet directory or the Spark catalog."""

from __future__ import annotations

import secrets
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedloom import files
from feedloom.operators.dedup import first_per_key
from feedloom.schemas import ARTICLES, quoted
from feedloom.sources.replaceable import ReplaceableFolder

_STAGING_ATTEMPT = "mapreduce.job.application.attempt.id"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).filter("false")


class Table(ABC):
    """Base class for single-writer keyed tables. The key defaults to the first column."""

    def __init__(
        self, spark: SparkSession, schema: StructType | str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key or self.columns[:1])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows. Call again after a write instead of reusing the result."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, selecting only the table's columns."""

    def append_new(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append the first row for each key not already in the table. Keys must not be null.

        This is idempotent, and a retry completes a partially written append.
        Without ``order_by``, rows with the same key are assumed to be exact duplicates.
        """
        incoming = df.select(*map(quoted, dict.fromkeys([*self.columns, *order_by])))
        if order_by:
            deduped = first_per_key(incoming, self.key, order_by)
        else:
            deduped = incoming.dropDuplicates(self.key)
        # An anti join cannot broadcast its left side. The semi join can broadcast the incoming
        # keys if they are small enough, so the table's keys are scanned but not shuffled.
        incoming_keys = df.select(*self.key).distinct()
        existing_keys = (
            self.read().select(*self.key).join(incoming_keys, self.key, "left_semi")
        )
        self.append(deduped.join(existing_keys, self.key, "left_anti"))

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, self.columns))


class ParquetTable(Table):
    """A table backed by a Parquet directory. A missing directory is treated as empty.

    Optional ``base`` rows are included in reads but never copied or modified. This lets a job
    run on top of a snapshot while writing only its new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = ARTICLES,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        base: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, schema, key)
        self.path = path
        self.partition_by = list(partition_by)
        self.base = base
        self._folder = ReplaceableFolder(spark, path)

    def written(self) -> DataFrame:
        """Return the rows in the table's own files, excluding ``base``."""
        location = self._folder.location
        if not files.exists(self.spark, location):
            return empty_dataframe(self.spark, self.schema)
        return self._own_columns(self.spark.read.schema(self.schema).parquet(location))

    def read(self) -> DataFrame:
        if self.base is None or self._folder.was_replaced():
            return self.written()
        return self._own_columns(
            self.written().unionByName(self.base, allowMissingColumns=True)
        )

    def append(self, df: DataFrame) -> None:
        writer = self._writer(self._own_columns(df)).option(
            _STAGING_ATTEMPT, _new_attempt_id()
        )
        writer.save(self._folder.location, mode="append")
        self._folder.settle()

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Columns may be added but not dropped."""
        missing_columns = set(self._stored_columns()) - set(df.columns)
        if missing_columns:
            raise ValueError(
                f"Replacing {self.path} would lose the columns {sorted(missing_columns)}."
            )
        self._folder.replace(self._writer(df))
        self.schema = df.schema

    def _stored_columns(self) -> list[str]:
        location = self._folder.location
        if not files.list_visible_names(self.spark, location):
            return self.columns
        return self.columns + self.spark.read.parquet(location).columns

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Don't repartition by the partition columns: a load touches few partitions and may be skewed.
        writer = df.write.format("parquet")
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


class BucketedTable(Table):
    """A catalog table bucketed by its key, recommended for very large article tables.

    Deduplicating a batch of any size against the table shuffles only the batch. Use at least as
    many buckets as the session has shuffle partitions, and configure a metastore so that the
    table definition persists across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        buckets: int,
        schema: StructType | str = ARTICLES,
    ) -> None:
        super().__init__(spark, schema)
        self.name = name
        self.buckets = buckets

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return empty_dataframe(self.spark, self.schema)
        # Streaming queries append through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self._own_columns(self.spark.table(self.name))

    def append(self, df: DataFrame) -> None:
        partitioned_by_bucket = self._own_columns(df).repartition(
            self.buckets, *self.key
        )
        writer = partitioned_by_bucket.write.bucketBy(self.buckets, *self.key).sortBy(
            *self.key
        )
        # Set this on the session: the catalog would persist a writer option for all later appends.
        df.sparkSession.conf.set(_STAGING_ATTEMPT, _new_attempt_id())
        try:
            writer.saveAsTable(self.name, format="parquet", mode="append")
        finally:
            df.sparkSession.conf.unset(_STAGING_ATTEMPT)


def _new_attempt_id() -> int:
    """Return a random attempt id so that each append gets its own staging directory.

    By default all jobs stage under attempt 0. Completed task output from a killed job would then
    be committed by the next job, duplicating the rows that job has just rewritten.
    """
    return secrets.randbelow(2**31)
