"""Column names, sort orders and explicit schemas shared by all jobs.

Schemas are never inferred: inference would read the id ``007`` as a number.
"""

from __future__ import annotations

from collections.abc import Iterable

ARTICLE_FIELDS = ("id", "title", "link", "published", "description")
CONTENT_FIELDS = ARTICLE_FIELDS[1:]

ENTRY_KEY = ("poll_id", "seq")
ENTRY_ORDER = ("polled_at", *ENTRY_KEY)
DOCUMENT_ORDER = ("fetched_at", "fetch_id")

PARTITION_KEY = ("topic", "partition_no")
POSITION_KEY = (*PARTITION_KEY, "msg_offset")
MESSAGE_ORDER = ("appended_at", *POSITION_KEY)


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def text_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema that declares every field as a string."""
    return ", ".join(f"{quoted(field)} string" for field in fields)


ARTICLES = text_schema(ARTICLE_FIELDS)
FEEDS = "feed string, url string, topic string, site string, section_name string"
POLLS = (
    "poll_id bigint, feed string, polled_at timestamp, http_status int, failure string, "
    "elapsed_ms int"
)
ENTRIES = (
    f"poll_id bigint, seq bigint, feed string, polled_at timestamp, {ARTICLES}, author string, "
    "tags array<string>, origin struct<href: string, title: string>, "
    "media struct<credit: string, keywords: array<string>, "
    "thumbnail: struct<url: string, width: int, height: int>>, "
    "media_credit string, extras string"
)
DOCUMENTS = "fetch_id bigint, feed string, url string, fetched_at timestamp, body string, failure string"
RESPONSES = (
    "response_id bigint, feed string, url string, fetched_at timestamp, http_status int, "
    "content_type string, etag string, last_modified string, raw_body binary, failure string"
)
CURSOR_SAVES = "feed string, saved_at timestamp, last_processed string"
POSITIONS = "topic string, partition_no bigint, msg_offset bigint"
MESSAGES = f"{POSITIONS}, appended_at timestamp, msg_key binary, msg_value binary"
SEND_REPORTS = (
    f"send_id bigint, feed string, article_id string, sent_at timestamp, {POSITIONS}, "
    "failure string"
)
COMMITS = (
    "topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
)
