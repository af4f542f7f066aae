"""Ingest news feeds through a topic into an article table, and maintain that table."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom import schemas
from feedloom.catalog import QUERIES
from feedloom.operators.cursors import LOOKBACK_DAYS
from feedloom.operators.dialects import parse_any_dialect
from feedloom.operators.documents import parse_rss
from feedloom.operators.reshape import ColumnSpec
from feedloom.plans import recovery, upkeep
from feedloom.plans.daily_run import ingest_entries, run_daily
from feedloom.plans.history import PollHistory
from feedloom.plans.polling import ConditionalPoller, poll_feeds
from feedloom.plans.publisher import Publisher, PublishReport
from feedloom.session import build_session
from feedloom.sketches.filtered_load import FilteredTable
from feedloom.sketches.key_filter import KeyFilter
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.database import DatabaseTable
from feedloom.sources.publish_log import PublishLog
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.tables import BucketedTable, ParquetTable, Table
from feedloom.sources.topics import FolderTopic, KafkaTopic, Topic
from feedloom.sources.web import download_changed
from feedloom.streaming.loader import LOT_SIZE, Loader, TopicTables

# Read database credentials from the environment to keep them out of command lines and logs.
_CREDENTIAL_VARIABLES = {"user": "FEEDLOOM_DB_USER", "password": "FEEDLOOM_DB_PASSWORD"}


def poll(spark: SparkSession, args: Namespace) -> None:
    """Download every listed feed into the documents table."""
    polled_df = _poll(spark, args)
    print(
        f"Polled {polled_df.count()} feeds; {polled_df.filter('failure IS NOT NULL').count()} failed."
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish new items from downloaded documents and advance the cursors."""
    report = _build_publisher(spark, args).run(_read_documents(spark, args))
    print(report)
    _exit_on_send_failures(report)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append new articles from the topic to the target table."""
    topic = _build_topic(spark, args)
    print(
        _build_loader(spark, args).follow(
            topic, args.progress, args.every, args.accept_loss
        )
    )


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Resume loading from the offsets committed by a previous loader."""
    commits = ParquetTable(spark, args.commits, schemas.COMMITS)
    messages = _build_topic(spark, args).stream()
    print(
        _build_loader(spark, args).take_over(
            messages, commits, args.progress, args.accept_loss
        )
    )


def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Poll the feeds if a list is given, then publish, then load."""
    documents = _poll(spark, args) if args.feeds else _read_documents(spark, args)
    reports = run_daily(
        documents,
        _build_publisher(spark, args),
        _build_target(spark, args),
        args.progress,
    )
    print(*reports)
    _exit_on_send_failures(reports[0])


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create the article table in the target database if it does not exist."""
    _build_database_table(spark, args).create()


def land(spark: SparkSession, args: Namespace) -> None:
    """Append parsed entries to the history table, skipping duplicates."""
    PollHistory(spark, args.history).land(
        _read_parquet(spark, args.entries, schemas.ENTRIES)
    )


def land_documents(spark: SparkSession, args: Namespace) -> None:
    """Parse downloaded documents into the history table, skipping duplicate items."""
    documents = _read_parquet(spark, args.documents, schemas.DOCUMENTS)
    PollHistory(spark, args.history).land_documents(
        documents, Quarantine(spark, args.quarantine)
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish and load already parsed entries without using cursors."""
    ingest_entries(
        _read_parquet(spark, args.entries, schemas.ENTRIES),
        _build_column_spec(args),
        _build_topic(spark, args),
        _build_target(spark, args),
        Quarantine(spark, args.quarantine),
        args.progress,
    )


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Republish the records that can be recovered from quarantined messages."""
    quarantine = Quarantine(spark, args.quarantine)
    recovery.redrive(quarantine.messages.read(), _build_topic(spark, args), quarantine)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append all polled articles that are missing from the target."""
    entries = _read_parquet(spark, args.entries, schemas.ENTRIES)
    upkeep.backfill(
        entries, _build_target(spark, args), Quarantine(spark, args.quarantine)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the latest polled version of each article into a Parquet target."""
    entries = _read_parquet(spark, args.entries, schemas.ENTRIES)
    upkeep.merge_corrections(entries, _build_parquet_table(spark, args)).groupBy(
        "outcome"
    ).count().show()


def widen(spark: SparkSession, args: Namespace) -> None:
    """Add columns to a Parquet target and backfill them from the topic's retained messages."""
    upkeep.widen(
        _build_parquet_table(spark, args), _build_topic(spark, args).read(), args.add
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the target as JSON Lines, partitioned by publication day."""
    exporter = upkeep.JsonExport(spark, args.out, _build_column_spec(args).fields())
    exporter.write(_build_target(spark, args).read())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a dataset and write the result or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


_OPTIONS = {
    "accept-loss": {
        "action": "store_true",
        "help": "go on although unread messages are missing",
    },
    "add": {"nargs": "+", "metavar": "FIELD", "help": "fields to add"},
    "any-dialect": {
        "action": "store_true",
        "help": "also read Atom, RSS 1.0 and sloppy markup",
    },
    "buckets": {"type": int, "default": 1024, "help": "buckets of a catalog target"},
    "by-topic": {
        "action": "store_true",
        "help": "use each feed's topic, and a table per topic",
    },
    "commits": {"help": "folder of committed offsets"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "parallel connections to a database",
    },
    "cursors": {"help": "folder of the cursor store"},
    "data": {"help": "dataset folder"},
    "documents": {"help": "Parquet table of downloaded documents"},
    "entries": {"help": "Parquet table of parsed entries"},
    "every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
    "expand": {"nargs": "+", "default": [], "help": "nested fields to flatten"},
    "feeds": {"help": "Parquet table with the columns feed, url and perhaps topic"},
    "history": {"help": "folder of the poll history"},
    "kafka": {
        "nargs": "+",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "connector options",
    },
    "keep": {
        "nargs": "+",
        "default": schemas.ARTICLE_FIELDS,
        "help": "fields, the key first",
    },
    "key-summary": {
        "help": "folder of a summary of the stored ids, which spares most lookups"
    },
    "logs": {"help": "folder for the record of polls, entries and sends"},
    "lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days that are read again",
    },
    "lot-size": {
        "type": int,
        "default": LOT_SIZE,
        "help": "messages to load at a time",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "normalize": {
        "nargs": "+",
        "default": [],
        "help": "fields to transliterate to ASCII",
    },
    "out": {"help": "output folder"},
    "progress": {"help": "folder for the stream's saved progress"},
    "quarantine": {"help": "folder for what is set aside"},
    "raw": {
        "action": "store_true",
        "help": "keep downloads as bytes and skip unchanged feeds",
    },
    "salvage": {
        "action": "store_true",
        "help": "also publish the intact items of broken feeds",
    },
    "table": {"default": "articles", "help": "name of the table in a database"},
    "target": {"help": "a folder, catalog:NAME or a JDBC URL"},
    "timeout": {"type": float, "default": 30, "help": "seconds allowed per download"},
    "topic": {"help": "a folder or kafka://SERVERS/NAME"},
}
_COLUMN_SPEC_OPTIONS = "keep normalize expand"
_TARGET_OPTIONS = f"table buckets connections key-summary {_COLUMN_SPEC_OPTIONS}"
_PUBLISHER_OPTIONS = "kafka any-dialect salvage raw lookback-days feeds by-topic logs"
_LOADER_OPTIONS = "kafka accept-loss lot-size"
# Each command's required and optional options.
_COMMANDS = {
    poll: ("feeds documents", "timeout raw"),
    publish: (
        "documents topic cursors quarantine",
        f"{_PUBLISHER_OPTIONS} {_COLUMN_SPEC_OPTIONS}",
    ),
    load: (
        "topic target quarantine progress",
        f"{_TARGET_OPTIONS} {_LOADER_OPTIONS} by-topic every",
    ),
    take_over: (
        "topic commits target quarantine progress",
        f"{_TARGET_OPTIONS} {_LOADER_OPTIONS}",
    ),
    daily_run: (
        "documents topic cursors target quarantine progress",
        f"timeout {_PUBLISHER_OPTIONS} {_TARGET_OPTIONS}",
    ),
    create_table: ("target", f"table {_COLUMN_SPEC_OPTIONS}"),
    land: ("entries history", ""),
    land_documents: ("documents history quarantine", ""),
    ingest: ("entries topic target quarantine progress", f"{_TARGET_OPTIONS} kafka"),
    redrive: ("quarantine topic", "kafka"),
    backfill: (
        "entries target quarantine",
        "table buckets connections key-summary keep",
    ),
    merge: ("entries target", "keep"),
    widen: ("topic target add", "keep kafka"),
    export: ("target out", _TARGET_OPTIONS),
    query: ("name data", "out"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedloom", description=__doc__)
    for option, settings in _OPTIONS.items():
        parser.set_defaults(**{option.replace("-", "_"): settings.get("default")})
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    args.run(build_session(), args)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw:
        return ConditionalPoller(spark, args.documents).responses.read()
    return _read_parquet(spark, args.documents, schemas.DOCUMENTS)


def _exit_on_send_failures(report: PublishReport) -> None:
    if report.n_failed:
        raise SystemExit(
            f"{report.n_failed} sends failed; their feeds keep their cursors."
        )


def _poll(spark: SparkSession, args: Namespace) -> DataFrame:
    feeds = _read_parquet(spark, args.feeds, schemas.FEEDS)
    if args.raw:
        fetch = partial(download_changed, timeout_seconds=args.timeout)
        return ConditionalPoller(spark, args.documents).run(feeds, fetch)
    documents = ParquetTable(spark, args.documents, schemas.DOCUMENTS)
    return poll_feeds(feeds, documents, args.timeout)


def _build_column_spec(args: Namespace) -> ColumnSpec:
    return ColumnSpec(args.keep, args.normalize, args.expand)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic)
    servers, _slash, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark, servers, name, dict(pair.split("=", 1) for pair in args.kafka)
    )


def _build_publisher(spark: SparkSession, args: Namespace) -> Publisher:
    if args.by_topic and not args.feeds:
        raise SystemExit("--by-topic takes the topics from --feeds.")
    return Publisher(
        _build_topic(spark, args),
        CursorStore(spark, args.cursors),
        Quarantine(spark, args.quarantine),
        _build_column_spec(args),
        parse_any_dialect if args.any_dialect else parse_rss,
        args.lookback_days,
        args.salvage,
        _read_parquet(spark, args.feeds, schemas.FEEDS) if args.by_topic else None,
        PublishLog(spark, args.logs) if args.logs else None,
    )


def _build_loader(spark: SparkSession, args: Namespace) -> Loader:
    quarantine = Quarantine(spark, args.quarantine)
    return Loader(
        _build_target(spark, args),
        quarantine,
        _build_column_spec(args).fields(),
        args.lot_size,
    )


def _build_target(spark: SparkSession, args: Namespace) -> Table:
    table = _build_unfiltered_target(spark, args)
    return (
        FilteredTable(table, KeyFilter(spark, args.key_summary))
        if args.key_summary
        else table
    )


def _build_unfiltered_target(spark: SparkSession, args: Namespace) -> Table:
    if args.by_topic:
        return TopicTables(
            spark,
            _build_parquet_table(spark, args).path,
            _build_column_spec(args).fields(),
        )
    if args.target.startswith("jdbc:"):
        table = _build_database_table(spark, args)
        table.create()
        return table
    if args.target.startswith("catalog:"):
        schema = schemas.text_schema(_build_column_spec(args).fields())
        return BucketedTable(
            spark, args.target.removeprefix("catalog:"), args.buckets, schema
        )
    return _build_parquet_table(spark, args)


def _build_parquet_table(spark: SparkSession, args: Namespace) -> ParquetTable:
    if args.target.startswith(("jdbc:", "catalog:")):
        raise SystemExit("This command needs a folder as its target.")
    return ParquetTable(
        spark, args.target, schemas.text_schema(_build_column_spec(args).fields())
    )


def _build_database_table(spark: SparkSession, args: Namespace) -> DatabaseTable:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    fields = _build_column_spec(args).fields()
    return DatabaseTable(
        spark,
        args.target,
        args.table,
        fields,
        options=credentials,
        connections=args.connections,
    )
