"""Topics backed by Kafka, or by a directory when no broker is available.

Both use the same message schema, so every job runs on either backend.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    expr,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedloom import files
from feedloom.operators import ordered
from feedloom.operators.skew import salted_join
from feedloom.schemas import MESSAGES, PARTITION_KEY, POSITIONS
from feedloom.sources.dataset import stream_parquet
from feedloom.sources.tables import empty_dataframe
from feedloom.workspace import Materialize, scratch

TOPIC_SCHEMA = f"{MESSAGES}, headers array<struct<key: string, value: binary>>"
# Relative to a publish directory. The leading underscore hides it from message readers.
_END_OFFSETS_PATH = "_before/ends"
# Relative to the topic directory. Stores each publish's file count, even after its messages expire.
_LEDGER_PATH = "_ledger"


class DataLossError(RuntimeError):
    """Raised when messages were removed from the topic before being consumed."""


class Topic(Protocol):
    name: str

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        headers: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Write every row's ``msg_key`` and ``msg_value`` and return those messages, or raise.

        Messages with the same key go to the same partition, sorted by the ``order_by`` columns.
        Rows that tie on those columns are deduplicated. The ``headers`` columns are sent as message
        headers. An optional ``topic`` column routes each row; the default is this topic's name.

        ``only`` restricts the write to the rows identified by its ``msg_key``, ``order_by`` and
        ``topic`` columns, so callers can select messages without shuffling their payloads. Those
        columns are read several times, so materialize them if expensive or nondeterministic.
        """

    def read(self) -> DataFrame:
        """Return all currently retained messages."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, failing if unconsumed messages are lost."""

    def publishes(self) -> range:
        """Return publish numbers from the oldest retained to the latest, if the topic has them."""
        return range(1, 1)

    def require_publishes(self, after: int) -> None:
        """Raise ``DataLossError`` for data loss since publish ``after`` that a stream would miss."""


def get_header(name: str) -> Column:
    """Return the named header of a consumed message as a string."""
    matches = F.filter("headers", lambda header: header["key"] == name)
    return get(matches, 0)["value"].cast("string")


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic with one numbered subdirectory per publish and contiguous offsets.

    Supports one publisher at a time. Each publish is staged in a hidden directory and then renamed,
    so a stream never sees later versions of a key without the earlier ones. On storage without
    atomic renames, wait for publishing to finish before loading.
    """

    spark: SparkSession
    path: str
    name: str = "articles"
    partitions: int = 64

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        headers: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        key = col("msg_key")
        partition_hash = when(key.isNull(), xxhash64(*order_by)).otherwise(
            xxhash64(key)
        )
        join_columns = [
            partition_hash.alias("_placement"),
            struct(*order_by).alias("_order"),
        ]
        selected = messages if only is None else only
        routed = selected.select(
            _destination_topic(selected, self.name),
            pmod(partition_hash, lit(self.partitions)).alias("partition_no"),
            *join_columns,
        )
        numbered = ordered.deduplicate_and_number(routed, PARTITION_KEY, ["_order"])
        publish_dirs = sorted(files.list_visible_names(self.spark, self.path))
        if not all(map(str.isdigit, publish_dirs)):
            raise ValueError(
                f"{self.path} holds files that no publish wrote; it can only be read."
            )

        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        offset = col("_n")
        appended_at = current_timestamp()
        if publish_dirs:
            end_offsets = self._save_ends(
                f"{self.path}/{publish_dirs[-1]}", staging_path
            )
            numbered = salted_join(
                numbered, end_offsets, PARTITION_KEY, "left", keys_from=routed
            )
            offset += zeroifnull(col("msg_offset") + 1)
            # Keep timestamps monotonic within a partition even if the clock moves backwards.
            appended_at = greatest(appended_at, "appended_at")
        # Compute offsets without the payloads, then shuffle the payloads once, by key. Co-locating
        # a key's versions in the files helps compression and lets readers aggregate map-side.
        with_offsets = ordered.attach_labels(
            messages.select(
                *_envelope_columns(messages, self.name, headers), *join_columns
            ),
            numbered.withColumns(
                {"msg_offset": offset, "appended_at": appended_at}
            ).drop("_n"),
            ["_placement", "topic"],
            ["_order"],
        )
        write_metrics = Observation()
        observed = with_offsets.observe(write_metrics, count("*").alias("n"))
        observed.select(StructType.fromDDL(TOPIC_SCHEMA).names).write.parquet(
            staging_path, mode="append"
        )

        dir_name = f"{self.publishes().stop:010d}"
        n_files = (
            len(files.list_visible_names(self.spark, staging_path))
            if write_metrics.get["n"]
            else 0
        )
        files.rename(self.spark, staging_path, f"{self.path}/{dir_name}")
        files.write_text(
            self.spark, f"{self.path}/{_LEDGER_PATH}/{dir_name}", str(n_files)
        )
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(f"{self.path}/{dir_name}")

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, TOPIC_SCHEMA)
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, TOPIC_SCHEMA, recursiveFileLookup=True
        )
        dir_name = regexp_extract(col("_metadata.file_path"), r"/(\d{10})/[^/]+$", 1)
        return messages.withColumn("publish_no", dir_name.try_cast("bigint"))

    def publishes(self) -> range:
        retained = self._numbers_in(self.path)
        stop = max([0, *retained, *self._numbers_in(f"{self.path}/{_LEDGER_PATH}")]) + 1
        return range(min(retained, default=stop), stop)

    def require_publishes(self, after: int) -> None:
        for publish_no in range(after + 1, self.publishes().stop):
            n_expected = files.read_text(
                self.spark, f"{self.path}/{_LEDGER_PATH}/{publish_no:010d}"
            )
            existing_files = files.list_visible_names(
                self.spark, f"{self.path}/{publish_no:010d}"
            )
            if len(existing_files) < int(n_expected or 1):
                raise DataLossError(
                    f"Messages of publish {publish_no} vanished unread from {self.path}. "
                    "Accept the loss to go on without them."
                )

    def _numbers_in(self, folder: str) -> list[int]:
        return [
            int(name)
            for name in files.list_child_names(self.spark, folder)
            if name.isdigit()
        ]

    def _save_ends(self, previous_path: str, staging_path: str) -> DataFrame:
        """Save and return each partition's last offset and timestamp before this publish.

        These are carried forward from the previous publish, so older ones are never scanned and
        can be expired.
        """
        reader = self.spark.read.schema(f"{POSITIONS}, appended_at timestamp")
        offset_paths = [
            path
            for path in [f"{previous_path}/{_END_OFFSETS_PATH}"]
            if files.exists(self.spark, path)
        ]
        max_exprs = [
            F.max(column).alias(column) for column in ("msg_offset", "appended_at")
        ]
        end_offsets = (
            reader.parquet(previous_path, *offset_paths)
            .groupBy(*PARTITION_KEY)
            .agg(*max_exprs)
        )
        end_offsets.write.parquet(f"{staging_path}/{_END_OFFSETS_PATH}")
        return reader.parquet(f"{staging_path}/{_END_OFFSETS_PATH}")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector.

    For reads, ``name`` may be a comma-separated list. ``options`` are passed to the connector and
    override the defaults, for example ``maxOffsetsPerTrigger``, ``startingOffsets`` or
    ``kafka.security.protocol``. ``versions_per_wave`` is the maximum number of messages per key
    in one send batch; see :func:`split_into_send_batches`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    versions_per_wave: int = 2_000_000

    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        headers: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        start_options = {
            "startingTimestamp": str(time.time_ns() // 1_000_000),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        selected = filter_messages(messages, only, order_by)
        with scratch(self.spark) as materialize:
            for batch in split_into_send_batches(
                selected, order_by, self.versions_per_wave, materialize
            ):
                records = to_kafka_records(batch, self.name, order_by, headers)
                records.write.format("kafka").options(**self.write_options).save()
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options | start_options)
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "includeHeaders": "true",
            **self.options,
        }


def filter_messages(
    messages: DataFrame, only: DataFrame | None, order_by: Sequence[str]
) -> DataFrame:
    """Return messages matching ``only`` on the ``order_by`` columns, or all if ``only`` is None."""
    if only is None:
        return messages
    join_key = struct(*order_by).alias("_order")
    selected = messages.select("*", join_key).join(
        only.select(join_key), "_order", "left_semi"
    )
    return selected.drop("_order")


def split_into_send_batches(
    messages: DataFrame,
    order_by: Sequence[str],
    max_per_key: int,
    materialize: Materialize,
) -> list[DataFrame]:
    """Split messages into sequential batches with at most ``max_per_key`` messages per key.

    The broker assigns offsets in arrival order, so a key's versions cannot be sent from
    concurrent tasks. Batching prevents a hot key from creating a single long-running task.
    """
    numbered = ordered.deduplicate_and_number(messages, ["msg_key"], order_by)
    batch_index = when(col("msg_key").isNull(), 0).otherwise(
        expr(f"_n div {max_per_key}")
    )
    batched = materialize(numbered.withColumn("_wave", batch_index))
    [n_batches] = batched.agg(zeroifnull(F.max("_wave") + 1)).first()
    return [batched.filter(col("_wave") == i) for i in range(n_batches)]


def to_kafka_records(
    messages: DataFrame,
    topic: str,
    order_by: Sequence[str],
    headers: Sequence[str] = (),
) -> DataFrame:
    """Convert messages to Kafka sink records, partitioned by key and sorted within partitions."""
    key = col("msg_key")
    return (
        messages.select(
            *_envelope_columns(messages, topic, headers),
            struct(*order_by).alias("_order"),
        )
        .repartition(key, when(key.isNull(), col("_order")))
        .sortWithinPartitions("_order")
        .select("topic", key.alias("key"), col("msg_value").alias("value"), "headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema used by all jobs."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
    )


def _destination_topic(messages: DataFrame, topic: str) -> Column:
    return col("topic") if "topic" in messages.columns else lit(topic).alias("topic")


def _envelope_columns(
    messages: DataFrame, topic: str, headers: Sequence[str]
) -> list[Column]:
    header_structs = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in headers
    ]
    return [
        _destination_topic(messages, topic),
        col("msg_key"),
        col("msg_value"),
        array(*header_structs)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    ]
