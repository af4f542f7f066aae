"""Check that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
from operator import itemgetter
from pathlib import Path

import pytest

from feedloom import schemas
from feedloom.operators.cursors import get_latest_cursors
from feedloom.schemas import ARTICLE_FIELDS, DOCUMENT_ORDER, MESSAGE_ORDER
from feedloom.sources.dataset import TABLE_SCHEMAS, Dataset, stream_parquet
from feedloom.sources.tables import ParquetTable, empty_dataframe
from feedloom.sources.topics import DataLossError
from feedloom.streaming import archive, changes, continuous, delivery, monitors
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    select_fields,
    collect_records,
    table,
    utc,
)
from tests.hostile_data import write_rows

N_INPUT_FILES = 4


class FileStreamSimulator:
    """Simulate a file stream by writing a table's rows, sorted or shuffled, one file at a time."""

    def __init__(self, spark, rows, name, base_dir, order_by=()):
        self.spark = spark
        self.name = name
        self.folder = base_dir / name
        self.rows = (
            sorted(rows, key=itemgetter(*order_by))
            if order_by
            else random.Random(0).sample(rows, len(rows))
        )
        self.folder.mkdir()

    def deliver(self, *file_indices):
        for file_index in file_indices:
            start, end = (
                len(self.rows) * n // N_INPUT_FILES
                for n in (file_index, file_index + 1)
            )
            path = self.folder / f"{file_index}.parquet"
            write_rows(path, self.name, self.rows[start:end])
            os.utime(path, (1_700_000_000 + file_index,) * 2)

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), TABLE_SCHEMAS[self.name], maxFilesPerTrigger=1
        )


def delete_last_commit(checkpoint_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum in [
        *commits_dir.glob(f".{last_batch_id}.*"),
        *commits_dir.glob(f"{last_batch_id}.*"),
    ]:
        checksum.unlink()


def run_with_crashes(run_job, checkpoint_dir, simulator):
    for file_indices in ([0, 1], [2, 3], []):
        simulator.deliver(*file_indices)
        run_job(simulator.stream())
        delete_last_commit(checkpoint_dir)


@pytest.fixture
def lots_of(spark, hostile_dir, tmp_path):
    return lambda name, order_by=(): FileStreamSimulator(
        spark, table(hostile_dir, name), name, tmp_path, order_by
    )


@pytest.mark.parametrize(
    ("job_type", "query", "source", "order"),
    [
        (archive.RawArchive, archive.topic_stream, "topic_messages", ()),
        (changes.LatestVersions, changes.stream_latest_version, "topic_messages", ()),
        (
            changes.ChangeFilter,
            changes.stream_changed_only,
            "topic_messages",
            MESSAGE_ORDER,
        ),
        (monitors.HourlyCounts, monitors.stream_hourly_counts, "topic_messages", ()),
        (monitors.PublishRuns, monitors.stream_publish_runs, "send_reports", ()),
        (
            monitors.SilenceAlerts,
            monitors.stream_silent_feeds,
            "feed_polls",
            ["polled_at"],
        ),
    ],
)
def test_stateful_jobs_recover_from_crashes(
    spark, hostile_dir, lots_of, tmp_path, job_type, query, source, order
):
    job = job_type(spark, str(tmp_path / "job"))
    run_with_crashes(job.run, tmp_path / "job" / "progress", lots_of(source, order))
    assert_same_rows(job.read(), run_reference_query(hostile_dir, query))
    if job_type is changes.ChangeFilter:
        parquet_df = spark.read.parquet(job.forwarded.folder).drop("batch")
        assert_same_rows(parquet_df, collect_records(job.read()))


@pytest.mark.parametrize(
    ("job_type", "query", "source", "time"),
    [
        (
            monitors.HourlyCounts,
            monitors.stream_hourly_counts,
            "topic_messages",
            "appended_at",
        ),
        (monitors.PublishRuns, monitors.stream_publish_runs, "send_reports", "sent_at"),
    ],
)
def test_state_eviction_preserves_results_for_on_time_input(
    spark, hostile_dir, lots_of, tmp_path, job_type, query, source, time
):
    job = job_type(spark, str(tmp_path / "job"), forget_after="1 day")
    simulator = lots_of(source, [time])
    simulator.deliver(*range(N_INPUT_FILES))
    batches = job.run(simulator.stream()).recentProgress
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in batches) > 0
    assert_same_rows(job.read(), run_reference_query(hostile_dir, query))


def test_continuous_ingest(spark, hostile_dir, lots_of, quarantine, tmp_path):
    dataset = Dataset(spark, hostile_dir)
    target_schema = f"{schemas.ARTICLES}, fetch_id bigint"
    target = ParquetTable(
        spark,
        str(tmp_path / "articles"),
        target_schema,
        base=dataset["stored_articles"],
    )
    initial_cursors_df = get_latest_cursors(dataset["cursor_saves"])
    job = continuous.ContinuousIngest(
        target, quarantine, initial_cursors_df, str(tmp_path / "job")
    )
    run_with_crashes(job.run, job.progress, lots_of("feed_documents", DOCUMENT_ORDER))

    expected_articles, expected_cursors = brute_force.continuous(hostile_dir)
    assert_same_rows(
        target.written(),
        [
            select_fields(item, *ARTICLE_FIELDS, "fetch_id")
            for item in expected_articles
        ],
    )
    assert dict(job.cursors().dropna().collect()) == expected_cursors
    malformed_docs = [
        doc for doc in brute_force.documents(hostile_dir) if doc["items"] is None
    ]
    quarantined_df = quarantine.documents.read().select("fetch_id", "body")
    assert_same_rows(
        quarantined_df,
        [select_fields(doc, "fetch_id", "body") for doc in malformed_docs],
    )


@pytest.mark.parametrize("ahead", [0, 1], ids=["sends ahead", "topic ahead"])
def test_delivery_monitor(spark, hostile_dir, lots_of, tmp_path, ahead):
    simulators = [
        lots_of("send_reports", ["sent_at"]),
        lots_of("topic_messages", ["appended_at"]),
    ]
    monitor = delivery.DeliveryMonitor(spark, str(tmp_path / "job"))
    for side, file_indices in [
        (ahead, [0, 1]),
        (1 - ahead, [0]),
        (ahead, [2, 3]),
        (1 - ahead, [1, 2, 3]),
    ]:
        simulators[side].deliver(*file_indices)
        monitor.run(*[simulator.stream() for simulator in simulators])
    assert_same_rows(
        monitor.read(),
        run_reference_query(hostile_dir, delivery.stream_delivery_latency),
    )


def test_delivery_monitor_counts_late_rows(spark, lots_of, tmp_path):
    simulators = [
        lots_of("send_reports", ["sent_at"]),
        lots_of("topic_messages", ["appended_at"]),
    ]
    monitor = delivery.DeliveryMonitor(spark, str(tmp_path / "job"))
    for file_index in (3, 0):
        for simulator in simulators:
            simulator.deliver(file_index)
        monitor.run(*[simulator.stream() for simulator in simulators])
        assert (monitor.n_too_late > 0) == (file_index == 0)


def test_archive_skips_processed_input_and_detects_data_loss(spark, lots_of, tmp_path):
    simulator = lots_of("topic_messages")
    job = archive.RawArchive(spark, str(tmp_path / "job"))
    simulator.deliver(0, 1)
    job.run(simulator.stream())
    (simulator.folder / "0.parquet").unlink()
    assert not any(
        batch.numInputRows for batch in job.run(simulator.stream()).recentProgress
    )

    delete_last_commit(tmp_path / "job" / "progress")
    (simulator.folder / "1.parquet").unlink()
    with pytest.raises(DataLossError, match="batch 1"):
        job.run(simulator.stream())


@pytest.mark.parametrize("source", ["topic_messages", "feed_documents"])
def test_replayed_batch_with_missing_rows_fails_unless_loss_is_accepted(
    spark, lots_of, quarantine, tmp_path, source
):
    job_dir = str(tmp_path / "job")
    if source == "topic_messages":
        job = changes.ChangeFilter(spark, job_dir)
    else:
        target = ParquetTable(spark, str(tmp_path / "articles"))
        initial_cursors_df = empty_dataframe(spark, "feed string, cursor date")
        job = continuous.ContinuousIngest(
            target, quarantine, initial_cursors_df, job_dir
        )
    simulator = lots_of(source)
    simulator.deliver(0)
    job.run(simulator.stream())
    delete_last_commit(job.progress)
    (simulator.folder / "0.parquet").unlink()

    with pytest.raises(DataLossError, match="of batch 0 vanished"):
        job.run(simulator.stream())
    assert job.run(simulator.stream(), accept_loss=True).exception() is None


def test_silence_alert_fires_before_feed_resumes(spark, tmp_path):
    poll_times = [("quiet", 1, 0), ("busy", 2, 12), ("busy", 2, 13), ("quiet", 3, 0)]
    polls = [
        {"feed": feed, "polled_at": utc(2024, 3, day, hour)}
        for feed, day, hour in poll_times
    ]
    simulator = FileStreamSimulator(spark, polls, "feed_polls", tmp_path, ["polled_at"])
    monitor = monitors.SilenceAlerts(spark, str(tmp_path / "job"))
    alert = {"feed": "quiet", "silent_since": utc(2024, 3, 1), "resumed_at": None}
    for file_index, expected in enumerate(
        [[], [], [alert], [alert | {"resumed_at": utc(2024, 3, 3)}]]
    ):
        simulator.deliver(file_index)
        monitor.run(simulator.stream())
        assert collect_records(monitor.read()) == expected


def test_late_report_merges_two_publish_runs(spark, tmp_path):
    reports = [
        {"send_id": send_id, "feed": "a", "sent_at": utc(2024, 3, 1, 0, minute)}
        for send_id, minute in enumerate([10, 0, 5, 16])
    ]
    simulator = FileStreamSimulator(
        spark, reports, "send_reports", tmp_path, ["send_id"]
    )
    monitor = monitors.PublishRuns(spark, str(tmp_path / "job"))
    for file_indices, expected in [
        ([0, 1], [(0, 0), (10, 10)]),
        ([2, 3], [(0, 10), (16, 16)]),
    ]:
        simulator.deliver(*file_indices)
        monitor.run(simulator.stream())
        runs = collect_records(monitor.read())
        assert (
            sorted((run["started_at"].minute, run["ended_at"].minute) for run in runs)
            == expected
        )
