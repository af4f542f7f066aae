"""Streaming jobs that track the latest version of each article and detect content changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedloom import schemas
from feedloom.functions.text import digest
from feedloom.operators import ordered
from feedloom.operators.dedup import last_per_key
from feedloom.operators.entries import filter_non_null_ids
from feedloom.operators.messages import decode
from feedloom.schemas import ARTICLE_FIELDS, CONTENT_FIELDS, MESSAGE_ORDER
from feedloom.sources.dataset import Dataset
from feedloom.streaming.backlog import require_whole_batch
from feedloom.streaming.runner import drain_batches
from feedloom.streaming.state import BatchLog, UpsertTable
from feedloom.workspace import new_scratch_path, scratch, materialize_with_metrics


class LatestVersions:
    """Maintains a table of each article's latest version. Messages may arrive out of order.

    A streaming aggregation combines frequently resent articles before the shuffle, and only
    the articles updated in a batch are upserted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.progress = f"{folder}/progress"
        schema = f"{schemas.ARTICLES}, updated_at timestamp, n_messages bigint"
        self.articles = UpsertTable(spark, f"{folder}/articles", schema, ["id"])

    def run(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        latest_df = (
            filter_non_null_ids(decode(messages))
            .groupBy("id")
            .agg(
                max_by(struct(*CONTENT_FIELDS), struct(*MESSAGE_ORDER)).alias(
                    "content"
                ),
                F.max("appended_at").alias("updated_at"),
                count("*").alias("n_messages"),
            )
        )
        updates_df = latest_df.select("*", "content.*")
        return drain_batches(updates_df, self.articles.upsert, self.progress, interval)

    def read(self) -> DataFrame:
        return self.articles.read()


class ChangeFilter:
    """Forwards a message only if it differs from the previous one with the same topic and id.

    Messages must arrive in order. The only state between batches is one digest per topic and id.
    """

    _ARTICLE = ("topic", "id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.progress = f"{folder}/progress"
        schema = "topic string, id string, version binary"
        self.last_versions = UpsertTable(
            spark, f"{folder}/last_versions", schema, self._ARTICLE
        )
        output_schema = f"{schemas.POSITIONS}, {schemas.ARTICLES}, change_kind string"
        self.forwarded = BatchLog(spark, f"{folder}/forwarded", output_schema)

    def run(
        self,
        messages: DataFrame,
        interval: str | None = None,
        accept_loss: bool = False,
    ) -> StreamingQuery:
        articles = filter_non_null_ids(decode(messages)).select(
            *MESSAGE_ORDER, *ARTICLE_FIELDS, digest(CONTENT_FIELDS).alias("version")
        )
        process_batch = partial(self._forward, accept_loss=accept_loss)
        return drain_batches(articles, process_batch, self.progress, interval)

    def read(self) -> DataFrame:
        return self.forwarded.read()

    def _forward(self, batch_df: DataFrame, batch_id: int, accept_loss: bool) -> None:
        spark = batch_df.sparkSession
        with scratch(spark) as materialize:
            articles, n_rows = materialize_with_metrics(
                materialize, batch_df, count("*")
            )
            require_whole_batch(
                spark, self.progress, batch_id, n_rows, "articles", accept_loss
            )
            # State rows have null ordering columns, so they sort before the batch's messages.
            state_df = self.last_versions.read(
                batch_id, matching=articles.select(*self._ARTICLE)
            )
            with_previous_df = ordered.with_running_aggregates(
                articles.unionByName(state_df, allowMissingColumns=True),
                self._ARTICLE,
                MESSAGE_ORDER,
                previous=ordered.latest(col("version")),
            )
            change_kind = when(col("previous").isNull(), "new").otherwise("changed")
            changes_df = materialize(
                with_previous_df.filter(col("appended_at").isNotNull())
                .filter(~col("version").eqNullSafe(col("previous")))
                .withColumn("change_kind", change_kind)
            )
            self.forwarded.append(changes_df, batch_id)
            versions_df = changes_df.select(*MESSAGE_ORDER, "id", "version")
            latest_df = last_per_key(versions_df, self._ARTICLE, MESSAGE_ORDER)
            self.last_versions.upsert(latest_df, batch_id)


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics into a table of each article's latest version and message count."""
    job = LatestVersions(spark, new_scratch_path(spark, "latest-versions"))
    job.run(Dataset(spark, data_dir).stream("topic_messages"))
    return job.read()


def stream_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics, drop unchanged resends, and return the forwarded messages."""
    job = ChangeFilter(spark, new_scratch_path(spark, "changes"))
    job.run(Dataset(spark, data_dir).stream("topic_messages"))
    return job.read()
