"""Recover articles from messages and documents rejected by strict parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.operators.documents import parse_rss, salvage_items, unreadable
from feedloom.operators.messages import decode, encode, unwrap_messages
from feedloom.schemas import ARTICLE_FIELDS, MESSAGE_ORDER, POSITION_KEY
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.topics import FolderTopic, Topic, get_header
from feedloom.workspace import new_scratch_path, scratch


def redrive(messages: DataFrame, topic: Topic, quarantine: Quarantine) -> None:
    """Republish articles that were wrapped in an array or double-encoded.

    Each article goes to its source topic, with its original position in the headers. Unrecoverable
    messages are quarantined with their raw bytes. A message is marked as redriven once its
    articles are published, so later runs skip it.
    """
    pending = messages.join(quarantine.redriven.read(), list(POSITION_KEY), "left_anti")
    undecodable = decode(pending, ["id"]).filter(col("outcome") != "ok").drop("id")
    with scratch(messages.sparkSession) as materialize:
        rejected = materialize(undecodable.withColumn("reason", col("outcome")))
        recovered = materialize(encode(unwrap_messages(rejected)))
        topic.publish(
            recovered,
            [*MESSAGE_ORDER, "element_no"],
            headers=[*POSITION_KEY, "element_no"],
        )
        recovered_positions = recovered.select(*POSITION_KEY).distinct()
        quarantine.messages.append_new(
            rejected.join(recovered_positions, list(POSITION_KEY), "left_anti")
        )
        quarantine.redriven.append(recovered_positions)


def redrive_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive wrapped and double-encoded messages; return each article and its source position."""
    work_dir = new_scratch_path(spark, "redrive")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    redrive(Dataset(spark, data_dir)["topic_messages"], topic, quarantine)
    return decode(topic.read()).select(
        "topic",
        get_header("partition_no").cast("bigint").alias("partition_no"),
        get_header("msg_offset").cast("bigint").alias("msg_offset"),
        get_header("element_no").cast("int").alias("element_no"),
        *ARTICLE_FIELDS,
    )


def salvage_broken_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intact items from truncated or malformed documents."""
    documents = Dataset(spark, data_dir)["feed_documents"].select(
        "fetch_id", "feed", "body"
    )
    return salvage_items(unreadable(parse_rss(documents)))
