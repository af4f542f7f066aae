"""Tests for batch job side effects: outputs, write order and rerun behaviour."""

import json
from dataclasses import replace
from datetime import date

import pytest

from feedloom import schemas
from feedloom.operators.reshape import ColumnSpec
from feedloom.plans.daily_run import run_daily
from feedloom.plans.history import PollHistory
from feedloom.plans.publisher import Publisher
from feedloom.plans.recovery import redrive
from feedloom.reports.feeds import ingest_counts
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from feedloom.sources.topics import FolderTopic
from tests import brute_force
from tests.helpers import assert_same_rows, collect_records, collect_row_counts, utc
from tests.hostile_data import rss_document


def item(item_id, title, day):
    return {
        "id": item_id,
        "title": title,
        "published": f"Mon, {day} Jun 2024 10:00:00 GMT",
    }


def documents(spark, day, *bodies):
    rows = [
        (day * 10 + i, "a", "url", utc(2024, 6, day, 12), body, None)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.DOCUMENTS)


@pytest.fixture
def publisher(spark, tmp_path, quarantine):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    return Publisher(topic, CursorStore(spark, str(tmp_path / "cursors")), quarantine)


@pytest.fixture
def hostile(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


@pytest.fixture
def stored(spark, hostile, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "articles"))
    table.append(hostile["stored_articles"])
    return table


def test_column_spec_is_applied_end_to_end(spark, publisher, tmp_path):
    spec = ColumnSpec(keep=["id", "author"], normalize=["title"], expand=["origin"])
    target = ParquetTable(
        spark, str(tmp_path / "articles"), schemas.text_schema(spec.fields())
    )
    body = rss_document([item("a", "Café", 3) | {"author": "Zoë", "source": "Agency"}])
    configured_publisher = replace(publisher, spec=spec)
    run_daily(
        documents(spark, 3, body),
        configured_publisher,
        target,
        str(tmp_path / "progress"),
    )
    assert collect_records(target.read()) == [
        {
            "id": "a",
            "author": "Zoë",
            "title": "Cafe",
            "origin_href": None,
            "origin_title": "Agency",
        }
    ]


def test_overlapping_loads_write_each_entry_once_to_its_day_partition(
    spark, hostile, hostile_dir, tmp_path
):
    history = PollHistory(spark, str(tmp_path))
    entries_df = hostile["feed_entries"]
    for condition in ("poll_id < 100", "poll_id > 50", "poll_id > 50"):
        history.land(entries_df.filter(condition))
    expected = brute_force.entries(hostile_dir)
    assert_same_rows(history.read().drop("poll_day"), expected)
    expected_partitions = {
        f"poll_day={entry['polled_at'].date()}" for entry in expected
    }
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("poll_day=*")
    } == expected_partitions


def test_redrive_keeps_unrecoverable_messages_in_quarantine(
    spark, publisher, quarantine
):
    # The malformed payloads are synthetic test data.
    payloads = [b'[{"id":"a"}]', b'{"id":"fine"}', b"[{}]", b"\xff"]
    rows = [
        ("sport", 0, offset, utc(2024, 3, 1), None, payload)
        for offset, payload in enumerate(payloads)
    ]
    for _ in range(2):
        redrive(
            spark.createDataFrame(rows, schemas.MESSAGES), publisher.topic, quarantine
        )
    assert publisher.topic.read().select("topic", "msg_key").collect() == [
        ("sport", b"a")
    ]
    assert (
        sorted(row["msg_value"] for row in collect_records(quarantine.messages.read()))
        == payloads[2:]
    )
