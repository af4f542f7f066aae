"""The publisher's audit log of polls, entries and sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from feedloom import schemas
from feedloom.sources.tables import ParquetTable, empty_dataframe

_FETCH_TO_POLL_COLUMNS = {"fetch_id": "poll_id", "fetched_at": "polled_at"}


class PublishLog:
    """Three log tables in the ``Dataset`` layout. Add the feeds table to run reports on them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.polls = ParquetTable(spark, f"{folder}/feed_polls.parquet", schemas.POLLS)
        self.entries = ParquetTable(
            spark,
            f"{folder}/feed_entries.parquet",
            schemas.ENTRIES,
            key=schemas.ENTRY_KEY,
        )
        self.sends = ParquetTable(
            spark,
            f"{folder}/send_reports.parquet",
            f"{schemas.SEND_REPORTS}, poll_id bigint",
        )

    def record_polls(self, parsed_docs: DataFrame, items: DataFrame) -> None:
        """Idempotently log each parsed document as a poll and each item as an entry."""
        failure = when(col("items").isNull(), coalesce("failure", lit("unreadable")))
        self.entries.append_new(_align_to_schema(self.entries, items))
        self.polls.append_new(
            _align_to_schema(self.polls, parsed_docs.withColumn("failure", failure))
        )

    def record_sends(self, sends: DataFrame) -> None:
        """Log materialized send results (a position or a ``failure``), each with a new ``send_id``."""
        [first_id] = self.sends.read().agg(zeroifnull(F.max("send_id") + 1)).first()
        id_columns = {
            "send_id": monotonically_increasing_id() + first_id,
            "article_id": col("id"),
        }
        self.sends.append(_align_to_schema(self.sends, sends.withColumns(id_columns)))


def _align_to_schema(table: ParquetTable, df: DataFrame) -> DataFrame:
    """Rename fetch columns to their poll equivalents and add missing table columns as nulls."""
    empty_df = empty_dataframe(table.spark, table.schema)
    return empty_df.unionByName(
        df.withColumnsRenamed(_FETCH_TO_POLL_COLUMNS), allowMissingColumns=True
    )
