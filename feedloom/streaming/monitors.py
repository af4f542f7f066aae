"""Streaming monitors for topics, publishers and feeds.

By default there is no watermark, so late rows are never dropped and state is kept for every key.
If the input has a known maximum lateness, such as ``"7 days"``, pass it as ``forget_after`` to
set a watermark and bound the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.dates import HOUR_SECONDS, gap_exceeds, time_slot, utc_hour
from feedloom.operators.messages import decode
from feedloom.sources.dataset import Dataset
from feedloom.streaming.runner import drain_batches
from feedloom.streaming.state import UpsertTable, aggregate_with_new_flag
from feedloom.workspace import new_scratch_path, scratch


class HourlyCounts:
    """Counts messages, rejects and distinct articles per topic and hour, in any arrival order.

    Structured Streaming does not support exact distinct counts, so one aggregation groups at
    two levels: per hour for the running counts, and per hour and article. Each article group
    increments ``n_articles`` in the batch where it first appears.
    """

    _HOUR = ("topic", "hour_start")
    _RUNNING = ("n_messages", "n_undecodable", "n_no_id")

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ) -> None:
        self.forget_after = forget_after
        self.progress = f"{folder}/progress"
        counts_ddl = ", ".join(
            f"{name} bigint" for name in (*self._RUNNING, "n_articles")
        )
        schema = f"topic string, hour_start timestamp, {counts_ddl}"
        self.counts = UpsertTable(spark, f"{folder}/counts", schema, self._HOUR)

    def run(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        is_decodable = col("outcome") == "ok"
        rollup_keys = array_distinct(array("id", lit(None)))
        exploded_df = (
            decode(messages, ["id"])
            .withColumn("hour_start", utc_hour(col("appended_at")))
            .withColumn("article", explode(rollup_keys))
        )
        if self.forget_after:
            exploded_df = exploded_df.withWatermark("hour_start", self.forget_after)
        rollup_df = aggregate_with_new_flag(
            exploded_df,
            [*self._HOUR, "article"],
            count("*").alias("n_messages"),
            count_if(~is_decodable).alias("n_undecodable"),
            count_if(is_decodable & col("id").isNull()).alias("n_no_id"),
        )
        return drain_batches(rollup_df, self._update, self.progress, interval)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _update(self, rollup_df: DataFrame, batch_id: int) -> None:
        is_hourly_total = col("article").isNull()
        hourly_df = rollup_df.groupBy(*self._HOUR).agg(
            *[
                F.max(when(is_hourly_total, col(name))).alias(name)
                for name in self._RUNNING
            ],
            count_if(~is_hourly_total & col("is_new")).alias("n_new"),
        )
        state_df = self.counts.read(batch_id).select(*self._HOUR, "n_articles")
        updates_df = hourly_df.join(state_df, list(self._HOUR), "left")
        n_articles = zeroifnull("n_articles") + col("n_new")
        self.counts.upsert(updates_df.withColumn("n_articles", n_articles), batch_id)


class PublishRuns:
    """Sessionizes each feed's sends into runs separated by more than ``gap_seconds``.

    Reports may be out of order or duplicated. A late report can merge two runs; the superseded
    run is then overwritten by a tombstone (null ``ended_at``), which is filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 300,
        forget_after: str | None = None,
    ) -> None:
        self.forget_after = forget_after
        self.gap_seconds = gap_seconds
        self.progress = f"{folder}/progress"
        schema = (
            "feed string, started_at timestamp, ended_at timestamp, "
            "n_delivered bigint, n_failed bigint"
        )
        self.runs = UpsertTable(spark, f"{folder}/runs", schema, ["feed", "started_at"])

    def run(self, reports: DataFrame, interval: str | None = None) -> StreamingQuery:
        outcomes = reports.withColumn("failed", col("failure").isNotNull())
        if self.forget_after:
            outcomes = outcomes.withWatermark("sent_at", self.forget_after)
        sends = aggregate_with_new_flag(
            outcomes, ["send_id", "feed", "sent_at", "failed"]
        )
        return drain_batches(
            sends.filter("is_new"), self._group, self.progress, interval
        )

    def read(self) -> DataFrame:
        return self.runs.read().filter(col("ended_at").isNotNull())

    def _group(self, new_sends: DataFrame, batch_id: int) -> None:
        with scratch(new_sends.sparkSession) as materialize:
            partial_runs = materialize(self._stretches(new_sends))
            state_df = self.runs.read(batch_id, matching=partial_runs.select("feed"))
            state_df = state_df.filter(col("ended_at").isNotNull())
            merged_df = self._merge(state_df.unionByName(partial_runs))
            tombstones = state_df.select(*self.runs.key).join(
                merged_df, self.runs.key, "left_anti"
            )
            updates_df = merged_df.join(state_df, merged_df.columns, "left_anti")
            self.runs.upsert(
                updates_df.unionByName(tombstones, allowMissingColumns=True), batch_id
            )

    def _stretches(self, sends: DataFrame) -> DataFrame:
        """Pre-aggregate sends into partial runs, one per feed and ``gap_seconds`` time bucket.

        Sends in the same bucket always belong to the same run, so no sort is needed.
        """
        time_bucket = time_slot(col("sent_at"), self.gap_seconds).alias("slot")
        partial_runs = sends.groupBy("feed", time_bucket).agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count_if(~col("failed")).alias("n_delivered"),
            count_if("failed").alias("n_failed"),
        )
        return partial_runs.drop("slot")

    def _merge(self, partial_runs: DataFrame) -> DataFrame:
        """Merge partial runs that overlap or are at most ``gap_seconds`` apart.

        A feed has at most two partial runs per time bucket, regardless of its send volume.
        """
        window = Window.partitionBy("feed").orderBy("started_at", "ended_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_run = gap_exceeds(previous_end, col("started_at"), self.gap_seconds)
        return (
            partial_runs.withColumn("after_gap", starts_new_run)
            .withColumn("run_no", count_if("after_gap").over(window))
            .groupBy("feed", "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_delivered").alias("n_delivered"),
                F.sum("n_failed").alias("n_failed"),
            )
            .drop("run_no")
        )


class SilenceAlerts:
    """Alerts when a feed goes more than ``silence_seconds`` without a successful poll.

    Polls must arrive in event-time order, and the latest poll across all feeds defines the
    current time. An alert is written as soon as the threshold is exceeded, and ``resumed_at`` is
    set when the feed recovers. Monitoring starts at a feed's first poll, even if it failed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, silence_seconds: int = 36 * HOUR_SECONDS
    ) -> None:
        self.silence_seconds = silence_seconds
        self.progress = f"{folder}/progress"
        self.last_heard = UpsertTable(
            spark, f"{folder}/last_heard", "feed string, heard_at timestamp", ["feed"]
        )
        schema = "feed string, silent_since timestamp, resumed_at timestamp"
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", schema, ["feed", "silent_since"]
        )

    def run(self, polls: DataFrame, interval: str | None = None) -> StreamingQuery:
        outcomes = polls.select("feed", "polled_at", "failure")
        return drain_batches(outcomes, self._watch, self.progress, interval)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _watch(self, batch_df: DataFrame, batch_id: int) -> None:
        succeeded_at = when(col("failure").isNull(), col("polled_at"))
        with scratch(batch_df.sparkSession) as materialize:
            # Time buckets are as wide as the threshold, so no gap inside one can exceed it. Only
            # each bucket's first and last success matter, regardless of polling frequency.
            buckets = materialize(
                batch_df.groupBy(
                    "feed", time_slot(col("polled_at"), self.silence_seconds)
                )
                .agg(
                    array(F.min(succeeded_at), F.max(succeeded_at)).alias("successes"),
                    F.min("polled_at").alias("first_poll"),
                    F.max("polled_at").alias("last_poll"),
                )
                .select("feed", "successes", "first_poll", "last_poll")
            )
            state_df = self.last_heard.read(batch_id)
            first_polls = buckets.groupBy("feed").agg(
                F.min("first_poll").alias("heard_at")
            )
            successes = buckets.select(
                "feed", explode("successes").alias("heard_at")
            ).dropna()
            heartbeats = successes.unionByName(
                first_polls.join(state_df, "feed", "left_anti")
            )

            window = Window.partitionBy("feed").orderBy("heard_at")
            gaps = heartbeats.unionByName(state_df).select(
                "feed",
                col("heard_at").alias("silent_since"),
                lead("heard_at").over(window).alias("resumed_at"),
            )
            gap_end = coalesce("resumed_at", buckets.agg(F.max("last_poll")).scalar())
            exceeds_threshold = gap_exceeds(
                col("silent_since"), gap_end, self.silence_seconds
            )
            self.alerts.upsert(gaps.filter(exceeds_threshold), batch_id)
            latest_df = heartbeats.groupBy("feed").agg(
                F.max("heard_at").alias("heard_at")
            )
            self.last_heard.upsert(latest_df, batch_id)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics into counts of messages, rejects and distinct articles per hour."""
    monitor = HourlyCounts(spark, new_scratch_path(spark, "hourly-counts"))
    monitor.run(Dataset(spark, data_dir).stream("topic_messages"))
    return monitor.read()


def stream_publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the send reports and return each feed's publishing runs with delivery counts."""
    monitor = PublishRuns(spark, new_scratch_path(spark, "publish-runs"))
    monitor.run(Dataset(spark, data_dir).stream("send_reports"))
    return monitor.read()


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return all feed outages longer than 36 hours, ongoing or resolved."""
    monitor = SilenceAlerts(spark, new_scratch_path(spark, "silent-feeds"))
    monitor.run(Dataset(spark, data_dir).stream("feed_polls"))
    return monitor.read()
