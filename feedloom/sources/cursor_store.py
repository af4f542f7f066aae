"""Persist feed cursors across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from feedloom.operators.cursors import get_latest_cursors
from feedloom.schemas import CURSOR_SAVES
from feedloom.sources.tables import ParquetTable


class CursorStore:
    """An append-only log of saved cursors, optionally extending the records in ``base``.

    A feed's cursor is its maximum date in the log, so saving twice, saving an earlier date or
    saving after an empty poll leaves it unchanged. A missing store is treated as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, base: DataFrame | None = None
    ) -> None:
        self._saves = ParquetTable(spark, path, CURSOR_SAVES, base=base)

    def read(self) -> DataFrame:
        """Return one row per feed, with ``feed`` and a nullable ``cursor``."""
        return get_latest_cursors(self._saves.read())

    def save(self, cursors: DataFrame) -> None:
        """Append ``(feed, cursor)`` rows to the log, skipping null cursors."""
        self._saves.append(
            cursors.filter(col("cursor").isNotNull()).select(
                "feed",
                current_timestamp().alias("saved_at"),
                col("cursor").cast("string").alias("last_processed"),
            )
        )
