"""A directory that supports all-or-nothing overwrites and needs no special reader."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrameWriter, SparkSession

from feedloom import files


class ReplaceableFolder:
    """Stages new data in a sibling ``_<name>.versions`` directory, then renames it to ``path``.

    The old data stays readable until the swap and is then archived in that directory to allow
    rollback. Readers never see a mix of old and new data. If the writer crashes between its last
    two renames, ``path`` is missing until the next write, and :attr:`location` points to the data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        parent, sep, name = path.rstrip("/").rpartition("/")
        self._versions = f"{parent}{sep}_{name}.versions"
        self._ready = f"{self._versions}/ready"

    @property
    def location(self) -> str:
        return self._ready if files.exists(self.spark, self._ready) else self.path

    def was_replaced(self) -> bool:
        return files.exists(self.spark, f"{self.location}/_REPLACED")

    def replace(self, writer: DataFrameWriter) -> None:
        staging_path = f"{self._versions}/staged-{uuid.uuid4().hex}"
        writer.save(staging_path)
        files.write_text(self.spark, f"{staging_path}/_REPLACED", "")
        self.settle()
        files.rename(self.spark, staging_path, self._ready)
        self.settle()

    def settle(self) -> None:
        """Promote any fully written pending replacement to ``path``, archiving the old data."""
        if self.location != self.path:
            if files.exists(self.spark, self.path):
                archived_at = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
                files.rename(
                    self.spark, self.path, f"{self._versions}/until-{archived_at}"
                )
            files.rename(self.spark, self._ready, self.path)
