"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from feedloom.operators.ordered import deduplicate_and_number
from feedloom.plans import steps
from feedloom.plans.history import PollHistory
from feedloom.reports import articles, feeds, reconciliation
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from tests.helpers import physical_plan


@pytest.fixture
def appended_plans(monkeypatch):
    """Capture the physical plan of every DataFrame appended to a Parquet table."""
    plans, original_append = [], ParquetTable.append

    def append_spy(table, df):
        plans.append(physical_plan(df))
        original_append(table, df)

    monkeypatch.setattr(ParquetTable, "append", append_spy)
    return plans


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (hash|range|Single|Round)", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (steps.shift_iso_date, 0),
        (steps.fold_accents, 0),
        (steps.transliterate_text, 0),
        (steps.encode_messages, 0),
        (steps.dedup_keep_last, 1),
        (steps.transform_records, 1),
        (feeds.feed_field_quality, 2),
    ],
)
def test_number_of_shuffles(spark, hostile_dir, query, expected):
    assert count_shuffles(physical_plan(query(spark, hostile_dir))) == expected


@pytest.mark.parametrize(
    "query",
    [
        steps.since_cursor,
        steps.anti_join_new,
        articles.article_catalog,
        articles.daily_section_volume,
        reconciliation.end_to_end_reconciliation,
    ],
)
def test_salted_queries_prune_unused_description_column(spark, hostile_dir, query):
    assert "description" not in physical_plan(query(spark, hostile_dir))


def test_small_batch_append_scans_only_stored_keys_without_shuffling_them(
    spark, hostile_dir, tmp_path, appended_plans
):
    stored_df = Dataset(spark, hostile_dir)["stored_articles"]
    stored_df.write.parquet(str(tmp_path / "articles"))
    ParquetTable(spark, str(tmp_path / "articles")).append_new(stored_df)
    [plan] = appended_plans
    scan = re.search(
        r"BroadcastHashJoin .* LeftSemi, BuildRight.*\n(?:.*Filter.*\n)?(.*)", plan
    )[1]
    assert "FileScan" in scan and "ReadSchema: struct<id:string>" in scan


def test_landing_prunes_partitions_to_loaded_days(
    spark, hostile_dir, tmp_path, appended_plans
):
    PollHistory(spark, str(tmp_path)).land(Dataset(spark, hostile_dir)["feed_entries"])
    PollHistory(spark, str(tmp_path)).land(Dataset(spark, hostile_dir)["feed_entries"])
    assert re.search(
        r"PartitionFilters: \[poll_day.*struct<poll_id:bigint,seq:bigint>",
        appended_plans[1],
    )


def test_latest_headlines_applies_group_limit_before_shuffle(spark, hostile_dir):
    plan = physical_plan(articles.latest_headlines(spark, hostile_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_ingest_funnel_parses_each_document_once(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(reconciliation, "materialize", lambda df: df)
    assert (
        physical_plan(reconciliation.ingest_funnel(spark, hostile_dir)).count(
            "from_xml"
        )
        == 1
    )


def test_deduplicate_and_number_uses_one_shuffle(spark, hostile_dir):
    entries_df = Dataset(spark, hostile_dir)["feed_entries"]
    assert (
        count_shuffles(
            physical_plan(
                deduplicate_and_number(entries_df, ["feed"], ["poll_id", "seq"])
            )
        )
        == 1
    )
