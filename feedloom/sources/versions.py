"""Versioned outputs under one directory, each visible only once it is committed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from feedloom import files

_FOLDER_NAME = re.compile(r"v(\d+)-(\d+)")


class Version(NamedTuple):
    number: int
    attempt: int
    path: str


class VersionStore:
    """Replaces data by writing immutable versions instead of overwriting in place.

    Each attempt writes to its own directory and is committed by Spark's ``_SUCCESS`` marker.
    Partial writes are never read, and files listed by active readers remain available.
    Supports one writer at a time. The directory's owner is responsible for expiring old versions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def newest_first(self) -> Iterator[Version]:
        """Yield the latest committed attempt of each version, in descending version order."""
        last_number = None
        for version in sorted(self._attempts(), reverse=True):
            if version.number != last_number and files.exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                last_number = version.number
                yield version

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def write(self, writer: DataFrameWriter, version_number: int) -> None:
        """Write a new attempt for the given version."""
        previous_attempts = [
            v.attempt for v in self._attempts() if v.number == version_number
        ]
        path = f"{self.folder}/v{version_number:08d}-{max(previous_attempts, default=0) + 1}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )

    def _attempts(self) -> list[Version]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_child_names(self.spark, self.folder)
        )
        return [
            Version(int(m[1]), int(m[2]), f"{self.folder}/{m[0]}") for m in matches if m
        ]
