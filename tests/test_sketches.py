"""Check that estimates stay within their error bounds, even when sketch capacity is exceeded."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedloom.sketches.distinct_articles import DailySketches, approx_distinct_articles
from feedloom.sketches.key_filter import KeyFilter, approx_stored_key_filter
from feedloom.sketches.traffic import approx_message_sizes, approx_most_resent_ids
from feedloom.sources.dataset import Dataset
from tests import brute_force
from tests.helpers import assert_same_rows, collect_records, table, utc
from tests.hostile_data import write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a high-cardinality dataset with far more distinct ids than any sketch has counters."""
    rng = random.Random(0)
    ids = [f"once-{n}" for n in range(150_000)] + [
        f"often-{n}" for n in range(250) for _ in range(n)
    ]
    rng.shuffle(ids)
    timestamps = [utc(2024, 3, 1 + rng.randrange(9)) for _ in ids]
    payloads = [
        json.dumps({"id": article_id, "title": "x" * rng.randrange(300)}).encode()
        for article_id in ids
    ]
    tables = {
        "feed_entries": [
            {"feed": "a", "id": article_id, "polled_at": ts}
            for article_id, ts in zip(ids, timestamps)
        ],
        "topic_messages": [
            {"topic": "news", "msg_value": payload, "appended_at": ts}
            for payload, ts in zip(payloads, timestamps)
        ],
        "stored_articles": [{"id": f"once-{n}"} for n in range(70_000)],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def check_key_filter(spark, data_dir):
    results = approx_stored_key_filter(spark, data_dir).collect()
    polled_ids = {entry["id"] for entry in table(data_dir, "feed_entries")} - {None}
    positive_ids = {key for key, maybe_stored in results if maybe_stored}
    stored_ids = brute_force.stored_ids(data_dir)
    assert sorted(key for key, _maybe_stored in results) == sorted(polled_ids)
    assert polled_ids & stored_ids <= positive_ids
    assert len(positive_ids - stored_ids) <= 0.01 * len(polled_ids - stored_ids)


def check_distinct_articles(spark, data_dir):
    sections = {feed["feed"]: feed["section_name"] for feed in table(data_dir, "feeds")}
    daily_ids = defaultdict(set)
    for entry in table(data_dir, "feed_entries"):
        section = sections.get(entry["feed"])
        if entry["id"] is not None:
            day = entry["polled_at"].date()
            daily_ids["unknown" if section is None else section, day].add(entry["id"])
    estimates = approx_distinct_articles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(daily_ids)
    for section, day, daily_estimate, weekly_estimate in estimates:
        weekly_ids = set().union(
            *[daily_ids.get((section, day - timedelta(n)), ()) for n in range(7)]
        )
        assert daily_estimate == pytest.approx(len(daily_ids[section, day]), rel=0.03)
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.03)


def check_most_resent_ids(spark, data_dir):
    counts = defaultdict(Counter)
    for message in table(data_dir, "topic_messages"):
        parsed = brute_force.parse_json(message["msg_value"])
        if isinstance(parsed, dict) and parsed.get("id") is not None:
            counts[message["topic"]][brute_force.message_fields(parsed)["id"]] += 1
    totals = {topic: id_counts.total() for topic, id_counts in counts.items()}
    results = approx_most_resent_ids(spark, data_dir).collect()
    for topic, article_id, estimate, total in results:
        assert total == totals[topic]
        assert counts[topic][article_id] >= max(2, total / 2000)
        assert abs(estimate - counts[topic][article_id]) <= total / 4000
    heavy_hitters = {
        (topic, article_id)
        for topic, id_counts in counts.items()
        for article_id, count in id_counts.items()
        if count > max(1, totals[topic] / 1000)
    }
    assert heavy_hitters <= {row[:2] for row in results}


def check_message_sizes(spark, data_dir):
    sizes_by_topic_day = defaultdict(list)
    for message in table(data_dir, "topic_messages"):
        if message["msg_value"] is not None:
            sizes_by_topic_day[message["topic"], message["appended_at"].date()].append(
                len(message["msg_value"])
            )
    for topic, day, count, total_size, max_size, *quantiles in approx_message_sizes(
        spark, data_dir
    ).collect():
        sizes = sorted(sizes_by_topic_day.pop((topic, day)))
        assert (count, total_size, max_size) == (len(sizes), sum(sizes), sizes[-1])
        assert quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
    assert not sizes_by_topic_day


CHECKS = [
    check_key_filter,
    check_distinct_articles,
    check_most_resent_ids,
    check_message_sizes,
]


@pytest.mark.parametrize("check", CHECKS)
def test_error_bounds(spark, data_dir, check):
    check(spark, data_dir)


@pytest.mark.parametrize("check", CHECKS)
def test_error_bounds_with_high_cardinality_ids(spark, crowded_dir, check):
    check(spark, crowded_dir)


def test_key_filter_grows_without_false_negatives_or_excess_false_positives(
    spark, tmp_path
):
    def make_ids(start, end):
        return spark.range(start, end).select(col("id").cast("string"))

    n_stored = 0
    for n_new in (5_000, 1_000, 40_000, 21_000, 100_000, 30_000):
        key_filter = KeyFilter(spark, str(tmp_path))
        key_filter.add(make_ids(n_stored, n_stored + n_new))
        n_stored += n_new
        size_bytes = sum(
            file.stat().st_size
            for file in Path(key_filter.blocks.path).glob("*.parquet")
        )
        assert size_bytes <= 4 * n_stored + 64 * 1024
    assert key_filter.probe(make_ids(0, n_stored)).filter("NOT maybe_stored").isEmpty()
    assert key_filter.probe(make_ids(-50_000, 0)).filter("maybe_stored").count() < 500


def test_daily_sketches_add_is_idempotent(spark, hostile_dir, tmp_path):
    dataset = Dataset(spark, hostile_dir)
    sketches = DailySketches(spark, str(tmp_path))
    sketches.add(dataset["feed_entries"], dataset["feeds"])
    initial_estimates = collect_records(sketches.estimates())
    sketches.add(dataset["feed_entries"], dataset["feeds"])
    assert_same_rows(sketches.estimates(), initial_estimates)
