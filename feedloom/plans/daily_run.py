"""The daily run: publish new items, then load them into the target table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedloom.operators.reshape import ColumnSpec
from feedloom.plans.publisher import (
    Publisher,
    PublishReport,
    publish_last_in_poll,
    build_sandbox_publisher,
)
from feedloom.retry import with_retries
from feedloom.schemas import ARTICLES, ENTRY_ORDER, quoted, text_schema
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.tables import ParquetTable, Table
from feedloom.sources.topics import FolderTopic, Topic
from feedloom.streaming.loader import Loader, LoadReport, TopicTables, subscribe
from feedloom.workspace import new_scratch_path


def run_daily(
    documents: DataFrame,
    publisher: Publisher,
    target: Table,
    checkpoint_dir: str,
    *,
    retries: int = 1,
    delay_seconds: float = 5,
) -> tuple[PublishReport, LoadReport]:
    """Ingest documents or responses into ``target`` through the topic. Reruns are idempotent.

    Loading starts only once publishing has succeeded.
    """
    loader = Loader(target, publisher.quarantine, publisher.spec.fields())
    subscribe(documents.sparkSession, publisher.topic, checkpoint_dir)
    publish_report = with_retries(
        lambda: publisher.run(documents), retries, delay_seconds
    )
    load_report = with_retries(
        lambda: loader.follow(publisher.topic, checkpoint_dir), retries, delay_seconds
    )
    return publish_report, load_report


def ingest_entries(
    entries: DataFrame,
    spec: ColumnSpec,
    topic: Topic,
    target: Table,
    quarantine: Quarantine,
    checkpoint_dir: str,
) -> None:
    """Publish and load landed entries. ``target`` must have the columns in ``spec.fields()``."""
    required_cols = {*ENTRY_ORDER, "id", *spec.inputs}
    projected = entries.select(
        *[quoted(column) for column in entries.columns if column in required_cols]
    )
    publish_last_in_poll(projected, topic, spec)
    Loader(target, quarantine, spec.fields(entries.schema)).follow(
        topic, checkpoint_dir
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the downloaded documents and return the new articles."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "daily-run")
    target = ParquetTable(
        spark, f"{work_dir}/articles", base=dataset["stored_articles"]
    )
    run_daily(
        dataset["feed_documents"],
        build_sandbox_publisher(dataset, work_dir),
        target,
        f"{work_dir}/progress",
    )
    return target.written()


def feeds_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with per-feed topic routing and one table per topic; return their union."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "routed-run")
    publisher = replace(
        build_sandbox_publisher(dataset, work_dir), feeds=dataset["feeds"]
    )
    targets = TopicTables(spark, f"{work_dir}/articles")
    run_daily(dataset["feed_documents"], publisher, targets, f"{work_dir}/progress")
    messages_by_key = publisher.topic.read().groupBy(
        "topic", col("msg_key").cast("string").alias("id")
    )
    counts = messages_by_key.agg(count("*").alias("n_messages"))
    return targets.read().drop("table").join(counts, ["topic", "id"], "left")


def raw_responses_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on raw responses, even malformed ones; return new articles with lineage."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "raw-run")
    target_schema = f"{ARTICLES}, feed string, fetch_id bigint, is_salvaged boolean"
    target = ParquetTable(
        spark, f"{work_dir}/articles", target_schema, base=dataset["stored_articles"]
    )
    run_daily(
        dataset["feed_responses"],
        build_sandbox_publisher(dataset, work_dir),
        target,
        f"{work_dir}/progress",
    )
    return target.written().withColumnRenamed("fetch_id", "response_id")


def configured_ingest(
    spark: SparkSession,
    data_dir: str,
    spec: ColumnSpec = ColumnSpec(normalize=("author",), expand=("origin", "media")),
) -> DataFrame:
    """Ingest the landed entries using the column specification and return the target table."""
    work_dir = new_scratch_path(spark, "configured")
    target = ParquetTable(spark, f"{work_dir}/articles", text_schema(spec.fields()))
    ingest_entries(
        Dataset(spark, data_dir)["feed_entries"],
        spec,
        FolderTopic(spark, f"{work_dir}/topic"),
        target,
        Quarantine(spark, f"{work_dir}/quarantine"),
        f"{work_dir}/progress",
    )
    return target.read()
