"""Publish items from feed documents or the poll history as messages on a topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from feedloom.functions.dates import item_day, publication_day
from feedloom.operators.cursors import LOOKBACK_DAYS, filter_by_cursor, propose_cursors
from feedloom.operators.dedup import last_per_key
from feedloom.operators.documents import (
    Parser,
    explode_items,
    parse_rss,
    salvage_items,
    unreadable,
)
from feedloom.operators.entries import keep_last_per_poll, filter_non_null_ids
from feedloom.operators.messages import decode, encode
from feedloom.operators.reshape import ColumnSpec
from feedloom.operators.responses import filter_invalid_responses, parse_responses
from feedloom.operators.skew import salted_join
from feedloom.schemas import ARTICLE_FIELDS, DOCUMENT_ORDER, ENTRY_KEY, ENTRY_ORDER
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.dataset import Dataset
from feedloom.sources.publish_log import PublishLog
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.topics import FolderTopic, Topic, get_header
from feedloom.workspace import (
    Materialize,
    new_scratch_path,
    scratch,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_ITEM_ORDER = (*DOCUMENT_ORDER, "seq")
_ITEM_HEADERS = ("fetch_id", "seq", "feed", "is_salvaged")


@dataclass(frozen=True)
class PublishReport:
    n_documents: int
    n_unreadable: int
    n_fetched: int
    n_sent: int
    n_failed: int = 0


@dataclass(frozen=True)
class Publisher:
    """Publishes the items that are newer than their feed's cursor, then advances the cursors.

    Messages are keyed by id and include the item's ``fetch_id``, ``seq`` and ``feed`` as headers.
    Cursors are saved only after the write succeeds, so delivery is at-least-once: a failed run can
    duplicate messages but never lose one. Set ``parser`` to ``parse_any_dialect`` for feeds that
    are not RSS 2.0, and enable ``salvage`` to recover intact items from malformed documents.

    If ``feeds`` is set, each feed is routed to its ``topic`` and unlisted feeds are quarantined.
    If ``record`` is set, every poll, entry and send is logged. A failed write to a topic then no
    longer fails the run: its sends are logged as failed, and their feeds' cursors do not advance.
    """

    topic: Topic
    cursors: CursorStore
    quarantine: Quarantine
    spec: ColumnSpec = ColumnSpec()
    parser: Parser = parse_rss
    lookback_days: int = LOOKBACK_DAYS
    salvage: bool = False
    feeds: DataFrame | None = None
    record: PublishLog | None = None

    def run(self, downloads: DataFrame) -> PublishReport:
        """Publish documents or raw responses. Responses may use any dialect and are always salvaged."""
        is_raw = "raw_body" in downloads.columns
        published = col("published")
        with scratch(downloads.sparkSession) as materialize:
            parsed, *parse_metrics = materialize_with_metrics(
                materialize,
                (
                    parse_responses(downloads)
                    if is_raw
                    else self.parser(downloads, self._fields)
                ),
                count("*"),
                count_if(col("items").isNull()),
                zeroifnull(F.sum(array_size("items"))),
            )
            quarantine_invalid = (
                self._set_aside_responses if is_raw else self._set_aside_documents
            )
            quarantine_invalid(downloads, parsed)
            parsed = parsed.withColumnRenamed("response_id", "fetch_id")
            published_day = (
                item_day(published) if is_raw else publication_day(published)
            )
            items = self._items(parsed, materialize).withColumn(
                "published_day", published_day
            )
            report = PublishReport(
                *parse_metrics, *self._publish_items(parsed, items, materialize)
            )
        log.info("Fetched %d items and sent %d", report.n_fetched, report.n_sent)
        return report

    @property
    def _fields(self) -> list[str]:
        return list(dict.fromkeys([*ARTICLE_FIELDS, *self.spec.inputs]))

    def _set_aside_documents(self, documents: DataFrame, parsed: DataFrame) -> None:
        self.quarantine.documents.append_new(unreadable(parsed))
        if self.feeds is not None:
            self.quarantine.unlisted.append_new(self._route(documents, "left_anti"))

    def _set_aside_responses(self, responses: DataFrame, parsed: DataFrame) -> None:
        self.quarantine.responses.append_new(filter_invalid_responses(parsed))
        if self.feeds is not None:
            self.quarantine.responses.append_new(self._route(responses, "left_anti"))

    def _items(self, parsed: DataFrame, materialize: Materialize) -> DataFrame:
        metadata_cols = [
            name for name in parsed.columns if name in (*DOCUMENT_ORDER, *_ITEM_HEADERS)
        ]
        items = explode_items(parsed.select(*metadata_cols, "items"))
        if not self.salvage or "body" not in parsed.columns:
            return items
        malformed = unreadable(parsed).select(*metadata_cols, "body")
        return items.unionByName(materialize(salvage_items(malformed, self._fields)))

    def _publish_items(
        self, parsed: DataFrame, items: DataFrame, materialize: Materialize
    ) -> tuple[int, int]:
        """Publish new items and advance the cursors. Return the sent and failed counts."""
        self.quarantine.items.append_new(items.filter(col("id").isNull()))
        eligible_items = filter_by_cursor(
            filter_non_null_ids(items), self.cursors.read()
        )
        if self.feeds is not None:
            eligible_items = self._route(eligible_items, "inner")
        latest = last_per_key(eligible_items, ["fetch_id", "id"], ["seq"])
        new_items, n_new = materialize_with_metrics(materialize, latest, count("*"))
        sent, n_failed = new_items, 0
        if self.record is None:
            self._send(new_items)
        else:
            self.record.record_polls(parsed, items)
            send_results = materialize(self._send_and_report(new_items))
            self.record.record_sends(send_results)
            failed = send_results.filter(col("failure").isNotNull())
            sent = salted_join(
                new_items, failed.select("feed").distinct(), ["feed"], "left_anti"
            )
            n_failed = failed.count()
        self.cursors.save(propose_cursors(sent, "fetched_at", self.lookback_days))
        return n_new - n_failed, n_failed

    def _route(self, df: DataFrame, how: str) -> DataFrame:
        return salted_join(
            df, self.feeds.select("feed", "topic").dropna(), ["feed"], how
        )

    def _send(self, items: DataFrame) -> DataFrame:
        headers = [name for name in _ITEM_HEADERS if name in items.columns]
        routing_cols = [] if self.feeds is None else ["topic"]
        return _publish(
            items, self.topic, self.spec, _ITEM_ORDER, headers, routing_cols
        )

    def _send_and_report(self, items: DataFrame) -> DataFrame:
        """Send items and return each one's position or ``failure``. Bisect to isolate failing topics."""
        topic = lit(self.topic.name) if self.feeds is None else col("topic")
        attempts = items.select("fetch_id", "seq", "feed", "id", topic.alias("topic"))
        attempts = attempts.withColumn("sent_at", lit(datetime.now(timezone.utc)))
        try:
            written = self._send(items)
        except Exception as error:
            topic_names = sorted(
                name for [name] in attempts.select("topic").distinct().collect()
            )
            if len(topic_names) <= 1:
                log.warning("Could not publish to %s", topic_names, exc_info=True)
                return attempts.withColumn(
                    "failure", lit(f"{type(error).__name__}: {error}"[:500])
                )
            in_left_half = col("topic") < topic_names[len(topic_names) // 2]
            left, right = (
                self._send_and_report(items.filter(c))
                for c in (in_left_half, ~in_left_half)
            )
            return left.unionByName(right, allowMissingColumns=True)
        item_key = [
            get_header(name).cast("bigint").alias(name) for name in ("fetch_id", "seq")
        ]
        positions = written.groupBy(*item_key).agg(
            F.max(struct("msg_offset", "partition_no"))
        )
        acknowledged = positions.toDF("fetch_id", "seq", "at").select(
            "fetch_id", "seq", "at.*"
        )
        failure = when(col("msg_offset").isNull(), "not found on the topic")
        return attempts.join(acknowledged, ["fetch_id", "seq"], "left").withColumn(
            "failure", failure
        )


def publish_entries(
    entries: DataFrame, topic: Topic, spec: ColumnSpec = ColumnSpec()
) -> None:
    """Publish each landed entry once, in poll order, with ``poll_id`` and ``seq`` as headers."""
    _publish(entries, topic, spec, ENTRY_ORDER, headers=ENTRY_KEY)


def publish_last_in_poll(
    entries: DataFrame, topic: Topic, spec: ColumnSpec = ColumnSpec()
) -> None:
    """Like :func:`publish_entries`, but publish only the last entry per poll and id.

    Deduplication uses only keys and positions, so it does not shuffle or materialize the text.
    """
    # Preserve the original id, since the specification may normalise or drop it.
    valid_entries = filter_non_null_ids(entries).withColumn("_entry_id", col("id"))
    messages = _build_messages(valid_entries, spec, [*ENTRY_ORDER, "_entry_id"])
    candidates = messages.select(*ENTRY_ORDER, "msg_key", col("_entry_id").alias("id"))
    with scratch(entries.sparkSession) as materialize:
        latest_keys = materialize(keep_last_per_poll(candidates).drop("id"))
        topic.publish(
            messages.drop("_entry_id"), ENTRY_ORDER, ENTRY_KEY, only=latest_keys
        )


def _publish(
    df: DataFrame,
    topic: Topic,
    spec: ColumnSpec,
    order_cols: Sequence[str],
    headers: Sequence[str],
    routing_cols: Sequence[str] = (),
) -> DataFrame:
    passthrough_cols = list(dict.fromkeys([*order_cols, *headers, *routing_cols]))
    return topic.publish(
        _build_messages(df, spec, passthrough_cols), order_cols, headers
    )


def _build_messages(
    df: DataFrame, spec: ColumnSpec, passthrough_cols: Sequence[str]
) -> DataFrame:
    messages = encode(spec.apply(df, carry=passthrough_cols), spec.fields(df.schema))
    return messages.select(*passthrough_cols, "msg_key", "msg_value")


def build_sandbox_publisher(dataset: Dataset, work_dir: str) -> Publisher:
    """Build a publisher that starts from the dataset's cursors but writes only under ``work_dir``."""
    return Publisher(
        FolderTopic(dataset.spark, f"{work_dir}/topic"),
        CursorStore(dataset.spark, f"{work_dir}/cursors", base=dataset["cursor_saves"]),
        Quarantine(dataset.spark, f"{work_dir}/quarantine"),
    )


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the downloaded documents; return each message sent and its feed's new cursor."""
    dataset = Dataset(spark, data_dir)
    publisher = build_sandbox_publisher(dataset, new_scratch_path(spark, "publish"))
    publisher.run(dataset["feed_documents"])
    messages = publisher.topic.read().select(
        get_header("fetch_id").cast("bigint").alias("fetch_id"),
        get_header("feed").alias("feed"),
        "msg_value",
    )
    return decode(
        salted_join(messages, publisher.cursors.read(), ["feed"], "left")
    ).select("fetch_id", "feed", *ARTICLE_FIELDS, col("cursor").alias("next_cursor"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty topic with every landed entry; return the messages and their positions."""
    topic = FolderTopic(spark, new_scratch_path(spark, "refill"))
    publish_entries(Dataset(spark, data_dir)["feed_entries"], topic)
    return topic.read().select(
        *[get_header(name).cast("bigint").alias(name) for name in ENTRY_KEY],
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "partition_no",
        "msg_offset",
    )
