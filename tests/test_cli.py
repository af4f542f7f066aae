import pytest

from feedloom import cli
from feedloom.catalog import QUERIES
from tests import brute_force
from tests.hostile_data import rss_document, write_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that sets each listed option to a temp directory of the same name."""

    def run_command(command, path_options, *extra_args):
        path_args = [
            arg
            for name in path_options.split()
            for arg in (f"--{name}", str(tmp_path / name))
        ]
        cli.main([command, *path_args, *extra_args])

    return run_command


@pytest.fixture
def feed(spark, tmp_path):
    feed_path = tmp_path / "feed.xml"
    feed_path.write_text(rss_document([{"id": "a", "title": "Café"}]), encoding="utf-8")
    feed_row = {"feed": "a", "url": feed_path.as_uri(), "topic": "home"}
    write_rows(tmp_path / "feeds" / "list.parquet", "feeds", [feed_row])
    return feed_path


def test_daily_run_loads_feed_url_into_table(spark, run, feed, tmp_path):
    for _ in range(2):
        run(
            "daily-run",
            "feeds documents topic cursors target quarantine progress",
            "--normalize",
            "title",
        )
    target_df = spark.read.parquet(str(tmp_path / "target"))
    assert target_df.select("id", "title").collect() == [("a", "Cafe")]


def test_daily_run_on_raw_responses_by_topic_with_logs(spark, run, feed, tmp_path):
    atom = '<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>é</id></entry></feed>'
    feed.write_text(atom, encoding="utf-16")
    path_options = "feeds documents topic cursors target quarantine progress logs"
    run("daily-run", path_options, "--raw", "--by-topic")
    assert (
        spark.read.parquet(str(tmp_path / "target" / "table=home")).first()["id"] == "é"
    )
    [send_report] = spark.read.parquet(
        str(tmp_path / "logs" / "send_reports.parquet")
    ).collect()
    assert (
        send_report["topic"],
        send_report["msg_offset"],
        send_report["failure"],
    ) == ("home", 0, None)


def test_land_documents_is_idempotent(spark, run, feed, tmp_path):
    run("poll", "feeds documents")
    for _ in range(2):
        run("land-documents", "documents history quarantine")
    assert spark.read.parquet(str(tmp_path / "history")).select("title").collect() == [
        ("Café",)
    ]


def test_maintenance_commands(spark, run, hostile_dir, tmp_path):
    entries_args = ["--entries", f"{hostile_dir}/feed_entries.parquet"]
    topic_args = ["--topic", f"{hostile_dir}/topic_messages.parquet"]
    run("take-over", "commits target quarantine progress", *topic_args, "--accept-loss")
    run("land", "history", *entries_args)
    run("backfill", "target quarantine", "--entries", str(tmp_path / "history"))
    run("merge", "target", *entries_args)
    run("widen", "target", *topic_args, "--add", "author")
    run("export", "target out")

    assert "author" in spark.read.parquet(str(tmp_path / "target")).columns
    exported_ids = {
        row["id"] for row in spark.read.json(str(tmp_path / "out")).collect()
    }
    assert exported_ids >= {
        entry["id"] for entry in brute_force.entries(hostile_dir)
    } - {None}


def test_ingest_expands_entries_into_catalog_table(spark, run, hostile_dir):
    entries_args = ["--entries", f"{hostile_dir}/feed_entries.parquet"]
    target_args = ["--target", "catalog:expanded", "--buckets", "2"]
    run(
        "ingest",
        "topic quarantine progress",
        *entries_args,
        *target_args,
        "--keep=id",
        "--expand=origin",
    )
    assert spark.table("expanded").columns == ["id", "origin_href", "origin_title"]


def test_redriven_messages_are_loaded_into_table(spark, run, tmp_path):
    # Synthetic message whose payload is wrapped in a redundant JSON array.
    wrapped_message = {
        "topic": "news",
        "partition_no": 0,
        "msg_offset": 0,
        "msg_value": b'[{"id":"a"}]',
    }
    write_rows(tmp_path / "old" / "0.parquet", "topic_messages", [wrapped_message])
    old_topic_args = [
        "--topic",
        str(tmp_path / "old"),
        "--progress",
        str(tmp_path / "old-progress"),
    ]
    run("load", "target quarantine", *old_topic_args)
    run("redrive", "quarantine topic")
    run("load", "topic target quarantine progress")
    assert spark.read.parquet(str(tmp_path / "target")).select("id").collect() == [
        ("a",)
    ]


def test_lists_and_runs_queries(spark, run, hostile_dir, tmp_path, capsys):
    run("queries", "")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    run("query", "out", "--name", "lookback_tradeoff", "--data", hostile_dir)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
