"""Topic reports: consumer lag, offset gaps, key violations, schema drift and ordering risks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from feedloom.functions.binding import evaluate_once
from feedloom.functions.json_text import member_types, decode_utf8
from feedloom.functions.text import digest
from feedloom.operators import offsets
from feedloom.operators.dedup import find_key_violations
from feedloom.operators.entries import filter_non_null_ids
from feedloom.operators.messages import decode, value_bytes
from feedloom.schemas import ARTICLE_FIELDS, CONTENT_FIELDS, PARTITION_KEY, POSITION_KEY
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loader's consumer lag per partition, counting only retained messages."""
    data = Dataset(spark, data_dir)
    committed = offsets.committed_offsets(data["consumer_commits"])
    message_sizes = data["topic_messages"].select(
        *POSITION_KEY, "appended_at", value_bytes().alias("bytes")
    )
    is_unread = offsets.is_unread()
    partition_stats = (
        offsets.with_committed_offset(message_sizes, committed)
        .groupBy(*PARTITION_KEY)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_unread).alias("n_unread"),
            F.sum(when(is_unread, col("bytes"))).alias("unread_bytes"),
            F.min(when(is_unread, col("appended_at"))).alias("oldest_unread_at"),
        )
    )
    return committed.join(partition_stats, list(PARTITION_KEY), "full").fillna(
        0, ["n_unread", "unread_bytes"]
    )


def topic_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per partition and flag those the loader has not committed past."""
    data = Dataset(spark, data_dir)
    committed = offsets.committed_offsets(data["consumer_commits"])
    return offsets.missing_ranges(data["topic_messages"], committed)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that would violate the primary key if all were inserted as is."""
    ids = decode(Dataset(spark, data_dir)["topic_messages"], ["id"]).select(
        *POSITION_KEY, "id"
    )
    return find_key_violations(materialize(ids), "id").select(
        *POSITION_KEY, "id", "reason", col("n_same_key").alias("n_same_id")
    )


def message_schema_drift(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Report the field names and JSON types seen on each topic, plus missing declared fields.

    Unexpected fields are those the loader would silently drop, leave null or cast to string.
    """
    members = evaluate_once(member_types(decode_utf8(col("msg_value"))))
    missing_fields = transform(
        array_except(lit(list(fields)), col("members.name")),
        lambda name: struct(name.alias("name"), lit("missing").alias("json_type")),
    )
    is_expected = col("field_name").isin(*fields) & col("json_type").isin(
        "string", "null"
    )
    return (
        Dataset(spark, data_dir)["topic_messages"]
        .withColumn("members", members)
        .select("topic", "appended_at", inline(concat("members", missing_fields)))
        .groupBy("topic", col("name").alias("field_name"), "json_type")
        .agg(
            count("*").alias("n_messages"),
            F.min("appended_at").alias("first_seen_at"),
            F.max("appended_at").alias("last_seen_at"),
        )
        .withColumn("is_expected", is_expected)
    )


def unordered_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with different versions across partitions, where order is not guaranteed."""
    articles = filter_non_null_ids(decode(Dataset(spark, data_dir)["topic_messages"]))
    return (
        articles.groupBy("topic", "id")
        .agg(
            count("*").alias("n_messages"),
            count_distinct(digest(CONTENT_FIELDS)).alias("n_versions"),
            count_distinct("partition_no").alias("n_partitions"),
            count_if(col("msg_key").isNull()).alias("n_unkeyed"),
        )
        .filter((col("n_versions") > 1) & (col("n_partitions") > 1))
    )
