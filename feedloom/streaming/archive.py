"""Archive topic messages to files before their retention period expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.messages import value_bytes
from feedloom.schemas import MESSAGES, PARTITION_KEY
from feedloom.sources.dataset import Dataset
from feedloom.streaming.backlog import Backlog
from feedloom.streaming.runner import drain_batches
from feedloom.streaming.state import BatchLog
from feedloom.workspace import new_scratch_path


class RawArchive:
    """Writes each raw message exactly once to a Parquet table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/messages"
        self.progress = f"{folder}/progress"

    def run(
        self,
        messages: DataFrame,
        interval: str | None = None,
        accept_loss: bool = False,
    ) -> StreamingQuery:
        def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
            backlog_df = Backlog(
                batch_df, self.progress, batch_id, accept_loss
            ).messages
            BatchLog(self.spark, self.path, backlog_df.schema.toDDL()).append(
                backlog_df, batch_id
            )

        return drain_batches(messages, archive_batch, self.progress, interval)

    def read(self) -> DataFrame:
        return BatchLog(self.spark, self.path, MESSAGES).read()


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topics from their earliest offsets and return every message received."""
    archive = RawArchive(spark, new_scratch_path(spark, "subscription"))
    archive.run(Dataset(spark, data_dir).stream("topic_messages"))
    return archive.read()


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics twice (the rerun is a no-op) and return per-partition statistics."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    archive.run(messages)
    archive.run(messages)
    return (
        archive.read()
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("msg_key").alias("n_keyed"),
            F.sum(value_bytes()).alias("value_bytes"),
        )
    )
