"""Feed health reports: volume, freshness, outages, churn, data quality and overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from feedloom.functions.dates import (
    HOUR_SECONDS,
    gap_exceeds,
    publication_time,
    utc_day,
)
from feedloom.functions.text import digest, has_non_ascii, is_blank
from feedloom.operators import ordered
from feedloom.operators.cursors import with_published_day
from feedloom.operators.entries import keep_last_per_poll, filter_non_null_ids
from feedloom.operators.overlap import find_overlapping_feeds
from feedloom.operators.skew import salted_join
from feedloom.schemas import CONTENT_FIELDS, ENTRY_KEY
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize

_POLL_ORDER = ("polled_at", "poll_id")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, fetched entries and delivery outcomes per feed, including unlisted feeds."""
    data = Dataset(spark, data_dir)
    is_failed = col("failure").isNotNull()
    sends = (
        data["send_reports"]
        .select("send_id", "feed", is_failed.alias("failed"))
        .distinct()
    )
    entries = data["feed_entries"].select(*ENTRY_KEY, "feed").distinct()
    feed_metrics = [
        data["feeds"].select("feed", lit(True).alias("is_listed")),
        data["feed_polls"]
        .groupBy("feed")
        .agg(count("*").alias("n_polls"), count_if(is_failed).alias("n_failed_polls")),
        entries.groupBy("feed").agg(count("*").alias("n_entries")),
        sends.groupBy("feed").agg(
            count_if(~col("failed")).alias("n_delivered"),
            count_if("failed").alias("n_failed_sends"),
        ),
    ]
    joined = reduce(lambda left, right: left.join(right, "feed", "full"), feed_metrics)
    return joined.fillna(0).fillna(False)


def feed_head_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication time of each poll's first entry, forward-filling nulls per feed."""
    data = Dataset(spark, data_dir)
    head_timestamp = publication_time(min_by("published", "seq")).alias("own_head")
    head_timestamps = data["feed_entries"].groupBy("poll_id").agg(head_timestamp)
    polls = (
        data["feed_polls"]
        .select("feed", *_POLL_ORDER)
        .join(head_timestamps, "poll_id", "left")
    )
    with_previous_head = ordered.with_running_aggregates(
        materialize(polls),
        ["feed"],
        _POLL_ORDER,
        earlier_head=ordered.latest(col("own_head")),
    )
    return with_previous_head.select(
        "poll_id",
        "feed",
        "polled_at",
        coalesce("own_head", "earlier_head").alias("head_at"),
        col("own_head").isNotNull().alias("from_this_poll"),
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, stale_after_hours: int = 72
) -> DataFrame:
    """Classify each listed feed as fresh, stale, failing or never polled, as of the latest poll.

    Only ids that are new to a feed count, so a pinned or re-dated article does not keep it fresh.
    """
    data = Dataset(spark, data_dir)
    polls = data["feed_polls"]
    is_failed = col("failure").isNotNull()
    poll_status = polls.groupBy("feed").agg(
        F.max(when(~is_failed, col("polled_at"))).alias("last_success_at"),
        max_by(is_failed, struct(*_POLL_ORDER)).alias("is_failing"),
    )
    latest_arrivals = (
        filter_non_null_ids(data["feed_entries"])
        .groupBy("feed", "id")
        .agg(F.min("polled_at").alias("arrived_at"))
        .groupBy("feed")
        .agg(F.max("arrived_at").alias("last_new_article_at"))
    )
    as_of = polls.agg(F.max("polled_at")).scalar()
    last_arrival = col("last_new_article_at")
    is_stale = last_arrival.isNull() | gap_exceeds(
        last_arrival, as_of, stale_after_hours * HOUR_SECONDS
    )
    health = (
        when(col("is_failing").isNull(), "never_polled")
        .when(col("is_failing"), "failing")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    return (
        data["feeds"]
        .join(poll_status, "feed", "left")
        .join(latest_arrivals, "feed", "left")
        .select("feed", "last_success_at", last_arrival, health.alias("health"))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's runs of consecutive failed polls, with first error and recovery time."""
    polls = Dataset(spark, data_dir)["feed_polls"].select(
        "feed", *_POLL_ORDER, "failure"
    )
    is_failed = col("failure").isNotNull()
    # Gaps and islands: an outage's failures and its recovery poll share a count of prior successes.
    with_success_count = ordered.with_running_aggregates(
        polls,
        ["feed"],
        _POLL_ORDER,
        n_successes=ordered.total((~is_failed).cast("int")),
    )
    outages = with_success_count.groupBy("feed", "n_successes").agg(
        F.min(struct(*_POLL_ORDER, "failure")).alias("first"),
        count_if(is_failed).alias("n_failures"),
        F.max(when(~is_failed, col("polled_at"))).alias("recovered_at"),
    )
    return outages.filter(col("n_failures") > 0).select(
        "feed",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        col("first.failure").alias("first_failure"),
        "n_failures",
        "recovered_at",
    )


def poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles added, removed or edited since the feed's previous successful poll."""
    data = Dataset(spark, data_dir)
    entries = data["feed_entries"]
    successful_polls = (
        data["feed_polls"].filter(col("failure").isNull()).select("feed", *_POLL_ORDER)
    )
    polls = materialize(
        ordered.with_running_aggregates(
            successful_polls,
            ["feed"],
            _POLL_ORDER,
            previous_poll_id=ordered.latest(col("poll_id")),
        ).select("poll_id", "feed", "previous_poll_id")
    )

    # Each poll is compared twice: as the current poll (side 0), then as the previous one (side 1).
    comparison_sides = polls.select(
        col("poll_id").alias("compared_poll"),
        posexplode(array("poll_id", "previous_poll_id")).alias("side", "poll_id"),
    )
    content_hash = digest(CONTENT_FIELDS).alias("version")
    entry_hashes = keep_last_per_poll(entries.select(*ENTRY_KEY, "id", content_hash))
    current_hash = col("now")
    previous_hash = col("before")
    changes = (
        salted_join(entry_hashes, comparison_sides, ["poll_id"], keys_from=entries)
        .groupBy(col("compared_poll").alias("poll_id"), "id")
        .agg(
            F.max(when(col("side") == 0, col("version"))).alias("now"),
            F.max(when(col("side") == 1, col("version"))).alias("before"),
        )
        .groupBy("poll_id")
        .agg(
            count(current_hash).alias("n_ids"),
            count_if(previous_hash.isNull()).alias("n_added"),
            count_if(current_hash.isNull()).alias("n_removed"),
            count_if(current_hash != previous_hash).alias("n_edited"),
        )
    )
    count_columns = ["n_ids", "n_added", "n_removed", "n_edited"]
    return polls.join(changes, "poll_id", "left").fillna(0, count_columns)


def feed_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries with blank fields, invalid dates or non-ASCII text, per feed."""
    day = col("published_day")
    text_columns = ("id", "title", "link", "description")
    quality_checks = {
        **{f"n_blank_{name}": is_blank(col(name)) for name in text_columns},
        "n_undated": day.isNull(),
        "n_future": day > utc_day(col("polled_at")),
        "n_non_ascii": has_non_ascii(col("title")) | has_non_ascii(col("description")),
    }
    # Project entries to flags before deduplicating to avoid shuffling the text columns.
    flagged = with_published_day(Dataset(spark, data_dir)["feed_entries"]).select(
        *ENTRY_KEY,
        "feed",
        *[check.alias(name) for name, check in quality_checks.items()],
        length("description").cast("bigint").alias("description_chars"),
    )
    return (
        flagged.distinct()
        .groupBy("feed")
        .agg(
            count("*").alias("n_entries"),
            *[count_if(name).alias(name) for name in quality_checks],
            F.max("description_chars").alias("max_description_chars"),
        )
    )


def feed_overlap(spark: SparkSession, data_dir: str, min_shared: int = 5) -> DataFrame:
    """Find feed pairs that share articles. Containment is 1 if one is a subset of the other."""
    pairs = find_overlapping_feeds(Dataset(spark, data_dir)["feed_entries"], min_shared)
    return pairs.withColumn("containment", col("n_shared") / least("n_a", "n_b"))
