"""Stream documents directly into the article table, as an alternative to the daily batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from feedloom import schemas
from feedloom.operators.cursors import (
    filter_by_running_cursor,
    get_latest_cursors,
    with_published_day,
)
from feedloom.operators.documents import explode_items, parse_rss, unreadable
from feedloom.operators.entries import filter_non_null_ids
from feedloom.schemas import DOCUMENT_ORDER
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.tables import ParquetTable, Table
from feedloom.streaming.backlog import require_whole_batch
from feedloom.streaming.runner import drain_batches
from feedloom.streaming.state import UpsertTable
from feedloom.workspace import new_scratch_path, scratch, materialize_with_metrics


class ContinuousIngest:
    """Ingests documents, advancing the feed's cursor after each one, even within a batch.

    Documents must arrive in fetch order. ``start`` holds the initial ``(feed, cursor)`` rows.
    Updated cursors are stored in ``folder`` next to the stream's checkpoint, so a batch that is
    replayed after a crash reads the same cursors as its first attempt.
    """

    def __init__(
        self, target: Table, quarantine: Quarantine, start: DataFrame, folder: str
    ) -> None:
        self.target = target
        self.quarantine = quarantine
        self.start = start
        self.progress = f"{folder}/progress"
        schema = "feed string, cursor date"
        self.moved = UpsertTable(target.spark, f"{folder}/cursors", schema, ["feed"])

    def run(
        self,
        documents: DataFrame,
        interval: str | None = None,
        accept_loss: bool = False,
    ) -> StreamingQuery:
        process_batch = partial(self._ingest, accept_loss=accept_loss)
        return drain_batches(
            parse_rss(documents), process_batch, self.progress, interval
        )

    def cursors(self, before: int | None = None) -> DataFrame:
        """Return each feed's current cursor, or its cursor at the start of batch ``before``."""
        cursors_df = self.moved.read(before).unionByName(self.start)
        return cursors_df.groupBy("feed").agg(F.max("cursor").alias("cursor"))

    def _ingest(self, batch_df: DataFrame, batch_id: int, accept_loss: bool) -> None:
        spark = batch_df.sparkSession
        with scratch(spark) as materialize:
            parsed_df, n_rows = materialize_with_metrics(
                materialize, batch_df, count("*")
            )
            require_whole_batch(
                spark, self.progress, batch_id, n_rows, "documents", accept_loss
            )
            items = explode_items(parsed_df.drop("url", "failure"))
            self.quarantine.documents.append_new(unreadable(parsed_df))
            self.quarantine.items.append_new(items.filter(col("id").isNull()))
            accepted_df, cursors_df = filter_by_running_cursor(
                with_published_day(filter_non_null_ids(items)),
                self.cursors(before=batch_id),
                step=DOCUMENT_ORDER,
                poll="fetch_id",
                seen_at="fetched_at",
                materialize=materialize,
            )
            self.target.append_new(materialize(accepted_df), DOCUMENT_ORDER)
            self.moved.upsert(cursors_df, batch_id)


def stream_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents into the article table; return new articles with their feed and fetch id."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "continuous")
    schema = f"{schemas.ARTICLES}, feed string, fetch_id bigint"
    target = ParquetTable(
        spark, f"{folder}/articles", schema, base=dataset["stored_articles"]
    )
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    job = ContinuousIngest(
        target, quarantine, get_latest_cursors(dataset["cursor_saves"]), folder
    )
    job.run(dataset.stream("feed_documents"))
    return target.written()
