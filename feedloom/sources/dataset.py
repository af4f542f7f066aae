"""A directory of ingestion tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom import files, schemas

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "feed_polls": schemas.POLLS,
    "feed_entries": schemas.ENTRIES,
    "feed_documents": schemas.DOCUMENTS,
    "feed_responses": schemas.RESPONSES,
    "cursor_saves": schemas.CURSOR_SAVES,
    "topic_messages": schemas.MESSAGES,
    "send_reports": schemas.SEND_REPORTS,
    "consumer_commits": schemas.COMMITS,
    "stored_articles": schemas.ARTICLES,
}


class Dataset:
    """Read-only access to the tables in a directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream from the beginning."""
        return stream_parquet(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream a Parquet file or directory, failing on missing or corrupt files.

    By default a micro-batch contains all available files, and jobs order the rows within it. Pass
    ``maxFilesPerTrigger`` only if the files were written sequentially in row order. The loader
    does not need that guarantee: it splits a large batch into ordered chunks itself.
    """
    strict_options = {"ignoreMissingFiles": False, "ignoreCorruptFiles": False}
    reader = spark.readStream.schema(schema).options(**strict_options, **options)
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    return reader.parquet(path)
