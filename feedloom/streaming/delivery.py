"""Confirm acknowledged sends against topic messages with a stream-stream join."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, spark_partition_id, unix_micros
from pyspark.sql.streaming import StreamingQuery

from feedloom.schemas import POSITION_KEY
from feedloom.sources.dataset import Dataset
from feedloom.streaming.runner import drain_to_parquet
from feedloom.workspace import new_scratch_path

log = logging.getLogger(__name__)

_EVENT_SCHEMA = "send_id bigint, feed string, topic string, latency_ms bigint"


class DeliveryMonitor:
    """Joins each send to the message at its position, if appended within ``max_latency`` after it.

    Each stream may be out of event-time order by up to ``watermark_delay``. Either may run
    arbitrarily far ahead, because join state is evicted only once both watermarks have passed it.
    A send is logged on arrival and again on confirmation, so pending sends are always visible.

    Rows behind the watermark are not matched, so their sends may wrongly show as unconfirmed.
    These late rows are counted in ``n_too_late``, and a run that drops any logs a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_latency: str = "10 minutes",
        watermark_delay: str = "1 hour",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.patience = max_latency
        self.disorder = watermark_delay
        self.n_too_late = 0

    def run(
        self, reports: DataFrame, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        acknowledged_df = reports.filter(col("failure").isNull())
        # Duplicate reports would skew a single join task. Salting by input partition spreads
        # the deduplication across tasks, and read() removes the few remaining duplicates.
        sends = (
            acknowledged_df.select("send_id", "feed", "sent_at", *POSITION_KEY)
            .withColumn("salt", spark_partition_id())
            .withWatermark("sent_at", self.disorder)
            .dropDuplicates(["send_id", "sent_at", "salt"])
            .alias("send")
        )
        arrivals = messages.select("appended_at", *POSITION_KEY)
        arrivals = arrivals.withWatermark("appended_at", self.disorder).alias("arrival")

        same_position = [
            col(f"send.{name}") == col(f"arrival.{name}") for name in POSITION_KEY
        ]
        deadline = col("sent_at") + expr(f"INTERVAL {self.patience}")
        within_deadline = col("appended_at").between(col("sent_at"), deadline)
        latency_ms = floor((unix_micros("appended_at") - unix_micros("sent_at")) / 1000)
        confirmed_df = sends.join(arrivals, [*same_position, within_deadline]).select(
            "send_id", "feed", "send.topic", latency_ms.alias("latency_ms")
        )

        pending_df = acknowledged_df.select("send_id", "feed", "topic")
        events = confirmed_df.unionByName(pending_df, allowMissingColumns=True)
        query = drain_to_parquet(
            events, f"{self.folder}/events", f"{self.folder}/progress", interval
        )
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if n_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
            self.n_too_late += n_dropped
            log.warning(
                "%d rows were over %s late and went unmatched", n_dropped, self.disorder
            )
        return query

    def read(self) -> DataFrame:
        """Return one row per acknowledged send. Pending sends are reported as unconfirmed."""
        events = self.spark.read.schema(_EVENT_SCHEMA).parquet(f"{self.folder}/events")
        return events.groupBy("send_id", "feed", "topic").agg(
            F.max("latency_ms").isNotNull().alias("confirmed"),
            F.max("latency_ms").alias("latency_ms"),
        )


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sends and messages, and report whether each send arrived within ten minutes."""
    dataset = Dataset(spark, data_dir)
    monitor = DeliveryMonitor(spark, new_scratch_path(spark, "delivery"))
    monitor.run(dataset.stream("send_reports"), dataset.stream("topic_messages"))
    return monitor.read()
