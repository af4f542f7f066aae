"""Poll history jobs: land entries, replay daily runs, and track article revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, percentile_approx, struct

from feedloom import schemas
from feedloom.functions.dates import utc_day
from feedloom.functions.text import digest
from feedloom.operators import ordered, reshape
from feedloom.operators.cursors import filter_by_running_cursor, with_published_day
from feedloom.operators.dedup import first_per_key
from feedloom.operators.documents import explode_items, parse_rss, unreadable
from feedloom.operators.entries import (
    deduplicate_entries,
    lookup_full_entries,
    keep_last_per_poll,
    filter_non_null_ids,
)
from feedloom.schemas import ARTICLE_FIELDS, CONTENT_FIELDS, ENTRY_KEY, ENTRY_ORDER
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.tables import ParquetTable, Table
from feedloom.workspace import materialize, new_scratch_path, scratch

REPLAYED_ARTICLES_SCHEMA = f"{schemas.ARTICLES}, feed string, run_day date"
_ITEM_FIELDS = (*ARTICLE_FIELDS, "author", "tags", "origin", "media")


class PollHistory:
    """A table of parsed entries, partitioned by poll day and unique on ``(poll_id, seq)``."""

    def __init__(
        self, spark: SparkSession, path: str, entry_schema: str = schemas.ENTRIES
    ) -> None:
        self.table = ParquetTable(
            spark,
            path,
            f"{entry_schema}, poll_day date",
            key=ENTRY_KEY,
            partition_by=["poll_day"],
        )

    def land(self, entries: DataFrame) -> None:
        """Append entries not already stored. Late-arriving polls go to their day's partition.

        Existing files are never rewritten, and only the partitions for the batch's days are read.
        """
        batch = entries.withColumn("poll_day", utc_day(col("polled_at")))
        days = [
            row["poll_day"] for row in batch.select("poll_day").distinct().collect()
        ]
        existing = self.table.read().filter(col("poll_day").isin(days))
        self.table.append(
            deduplicate_entries(batch).join(existing, list(ENTRY_KEY), "left_anti")
        )

    def land_documents(self, documents: DataFrame, quarantine: Quarantine) -> None:
        """Parse documents and land their items, using each ``fetch_id`` as the ``poll_id``."""
        with scratch(documents.sparkSession) as materialize_temp:
            parsed = materialize_temp(parse_rss(documents, _ITEM_FIELDS))
            quarantine.documents.append_new(unreadable(parsed))
            column_mapping = {"fetch_id": "poll_id", "fetched_at": "polled_at"}
            entries = explode_items(parsed).withColumnsRenamed(column_mapping)
            self.land(reshape.keep(entries, self.table.columns))

    def read(self) -> DataFrame:
        return self.table.read()


def replay_daily_runs(entries: DataFrame, target: Table, cursors: CursorStore) -> None:
    """Backfill ``target`` and ``cursors`` as if the daily job had run once per poll day.

    All days are processed together, so the cost does not grow with the number of days.
    """
    run_day = utc_day(col("polled_at")).alias("run_day")
    with scratch(entries.sparkSession) as materialize_temp:
        dated_entries = with_published_day(filter_non_null_ids(entries))
        new_entries, final_cursors = filter_by_running_cursor(
            materialize_temp(
                dated_entries.select(
                    "feed", run_day, *ENTRY_ORDER, "id", "published_day"
                )
            ),
            cursors.read(),
            step=["run_day"],
            poll="poll_id",
            seen_at="polled_at",
            materialize=materialize_temp,
        )
        first_entries = materialize_temp(
            first_per_key(new_entries.select("id", *ENTRY_ORDER), ["id"], ENTRY_ORDER)
        )
        articles = entries.select(*ENTRY_ORDER, "feed", run_day, *ARTICLE_FIELDS)
        target.append_new(lookup_full_entries(articles, first_entries))
        cursors.save(final_cursors)


def build_revision_history(entries: DataFrame) -> DataFrame:
    """Return one row per article revision, numbered in poll order.

    Reverting to earlier content counts as a new revision. Only content digests go through the
    sort; the text is joined back afterwards for the first entry of each revision.
    """
    versions = entries.select(
        "id", *ENTRY_ORDER, digest(CONTENT_FIELDS).alias("version")
    )
    with scratch(entries.sparkSession) as materialize_temp:
        poll_versions = materialize_temp(keep_last_per_poll(versions))
        with_previous = ordered.with_running_aggregates(
            poll_versions, ["id"], ENTRY_ORDER, previous=ordered.latest(col("version"))
        )
        change_flag = (
            (~col("version").eqNullSafe(col("previous"))).cast("bigint").alias("begins")
        )
        numbered = ordered.with_running_aggregates(
            materialize_temp(with_previous.select("id", *ENTRY_ORDER, change_flag)),
            ["id"],
            ENTRY_ORDER,
            n_begun=ordered.total(col("begins")),
        )
        revisions = materialize(
            numbered.groupBy("id", (col("n_begun") + col("begins")).alias("revision"))
            .agg(
                F.min(struct(*ENTRY_ORDER)).alias("first"),
                count("*").alias("n_sightings"),
            )
            .select("id", "revision", "first.*", "n_sightings")
        )
    end_times = revisions.select(
        "id",
        (col("revision") - 1).alias("revision"),
        col("polled_at").alias("valid_to"),
    )
    content = entries.select(*ENTRY_KEY, *CONTENT_FIELDS)
    return (
        lookup_full_entries(
            content, revisions.withColumnRenamed("polled_at", "valid_from")
        )
        .join(end_times, ["id", "revision"], "left")
        .select(
            "id", "revision", *CONTENT_FIELDS, "valid_from", "valid_to", "n_sightings"
        )
    )


def land_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the entries in two batches, repeating the second; summarise them by day and feed."""
    entries = Dataset(spark, data_dir)["feed_entries"]
    [median_poll_id] = entries.agg(percentile_approx("poll_id", 0.5)).first()
    first_batch = entries.filter(col("poll_id") <= median_poll_id)
    second_batch = entries.filter(col("poll_id") > median_poll_id)
    history = PollHistory(spark, new_scratch_path(spark, "history"))
    for batch in (first_batch, second_batch, second_batch):
        history.land(batch)
    return (
        history.read()
        .groupBy("poll_day", "feed")
        .agg(
            count_distinct("poll_id").alias("n_polls"),
            count("*").alias("n_entries"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )


def land_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded documents, including nested fields, and return the poll history."""
    work_dir = new_scratch_path(spark, "history")
    history = PollHistory(spark, f"{work_dir}/entries")
    documents = Dataset(spark, data_dir)["feed_documents"]
    history.land_documents(documents, Quarantine(spark, f"{work_dir}/quarantine"))
    return history.read()


def daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs from empty state; return each article with the day it was added."""
    work_dir = new_scratch_path(spark, "replay")
    target = ParquetTable(spark, f"{work_dir}/articles", REPLAYED_ARTICLES_SCHEMA)
    cursors = CursorStore(spark, f"{work_dir}/cursors")
    replay_daily_runs(Dataset(spark, data_dir)["feed_entries"], target, cursors)
    return target.read()


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article revision with its validity interval, based on poll times."""
    return build_revision_history(Dataset(spark, data_dir)["feed_entries"])
