"""Quarantine (dead-letter) tables for rejected records, so that nothing is silently dropped."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedloom import schemas
from feedloom.sources.tables import ParquetTable


class Quarantine:
    """Quarantine tables under one directory. They are keyed, so reruns add no duplicates.

    ``documents`` and ``responses`` hold unreadable or malformed downloads with their content, and
    ``unlisted`` holds documents from feeds without a topic. ``items`` and ``entries`` hold
    downloaded items and landed entries without an id. ``messages`` holds rejected messages with
    their position, raw bytes and reason, and ``redriven`` holds the positions of those that were
    successfully reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.documents = ParquetTable(spark, f"{folder}/documents", schemas.DOCUMENTS)
        self.responses = ParquetTable(spark, f"{folder}/responses", schemas.RESPONSES)
        self.unlisted = ParquetTable(spark, f"{folder}/unlisted", schemas.DOCUMENTS)
        self.items = ParquetTable(
            spark,
            f"{folder}/items",
            f"fetch_id bigint, seq bigint, feed string, fetched_at timestamp, {schemas.ARTICLES}",
            key=["fetch_id", "seq"],
        )
        self.entries = ParquetTable(
            spark,
            f"{folder}/entries",
            f"poll_id bigint, seq bigint, feed string, polled_at timestamp, {schemas.ARTICLES}",
            key=schemas.ENTRY_KEY,
        )
        self.messages = ParquetTable(
            spark,
            f"{folder}/messages",
            f"{schemas.MESSAGES}, reason string",
            key=schemas.POSITION_KEY,
        )
        self.redriven = ParquetTable(
            spark, f"{folder}/redriven", schemas.POSITIONS, key=schemas.POSITION_KEY
        )
