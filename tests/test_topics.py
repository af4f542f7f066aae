import shutil

import pytest
from pyspark.sql.functions import spark_partition_id

from feedloom.sources import topics
from feedloom.sources.topics import FolderTopic, KafkaTopic, get_header
from feedloom.workspace import scratch
from tests.helpers import collect_records, utc


def messages(spark, sequence_numbers):
    rows = [
        (n, None if n % 4 == 0 else b"hot" if n % 2 else str(n).encode(), b"{}")
        for n in sequence_numbers
    ]
    return spark.createDataFrame(
        rows, "n int, msg_key binary, msg_value binary"
    ).repartition(5)


def test_offsets_are_contiguous_and_ordered_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "news", partitions=3)
    topic.publish(messages(spark, range(200)), ["n"], headers=["n"])
    topic.publish(messages(spark, range(200, 300)), ["n"], headers=["n"])

    published = collect_records(
        topic.read().withColumn("n", get_header("n").cast("int")).orderBy("n")
    )
    assert [row["n"] for row in published] == list(range(300))
    assert (
        len(
            {
                (row["topic"], row["partition_no"])
                for row in published
                if row["msg_key"] == b"hot"
            }
        )
        == 1
    )
    for partition_no in range(3):
        rows = [row for row in published if row["partition_no"] == partition_no]
        assert [row["msg_offset"] for row in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda row: row["appended_at"])


def test_offsets_continue_after_old_messages_expire(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for sequence_numbers in ([1, 3], [], []):
        topic.publish(messages(spark, sequence_numbers), ["n"])
    shutil.rmtree(min(tmp_path.iterdir()))
    topic.publish(messages(spark, [5]), ["n"])
    assert topic.read().select("msg_key", "msg_offset").collect() == [(b"hot", 2)]


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "messages.parquet").touch()
    with pytest.raises(ValueError, match="only be read"):
        FolderTopic(spark, str(tmp_path)).publish(messages(spark, [1]), ["n"])


def test_kafka_records_with_same_key_are_ordered_in_one_spark_partition(spark):
    kafka_df = topics.to_kafka_records(
        messages(spark, range(100)), "news", ["n"], ["n"]
    )
    assert kafka_df.columns == ["topic", "key", "value", "headers"]
    rows = kafka_df.select(
        "key", spark_partition_id(), get_header("n").cast("int")
    ).collect()
    hot_key_rows = [(partition_id, n) for key, partition_id, n in rows if key == b"hot"]
    assert hot_key_rows == [(hot_key_rows[0][0], n) for n in range(1, 100, 2)]


def test_hot_key_is_split_into_ordered_send_batches(spark):
    with scratch(spark) as materialize:
        assert (
            len(
                topics.split_into_send_batches(
                    messages(spark, range(100)), ["n"], 50, materialize
                )
            )
            == 1
        )
        batches = topics.split_into_send_batches(
            messages(spark, range(100)), ["n"], 20, materialize
        )
        sequence_numbers = [
            sorted(row["n"] for row in batch_df.collect()) for batch_df in batches
        ]
    expected_first_batch = sorted([*range(0, 100, 2), *range(1, 41, 2)])
    assert sequence_numbers == [
        expected_first_batch,
        list(range(41, 81, 2)),
        list(range(81, 100, 2)),
    ]


def test_from_kafka_records_matches_folder_topic_schema(spark, tmp_path):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "news", 1, 2**40, utc(2024, 1, 1), 0, [("feed", b"a")])],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int, "
        "headers array<struct<key: string, value: binary>>",
    )
    converted_df = topics.from_kafka_records(kafka_df)
    assert converted_df.dtypes == FolderTopic(spark, str(tmp_path)).read().dtypes
    assert converted_df.select(
        "msg_offset", get_header("feed"), get_header("x")
    ).first() == (2**40, "a", None)


def test_kafka_defaults_to_earliest_offsets_and_fail_on_data_loss(spark):
    default_topic = KafkaTopic(spark, "broker.example:9092", "news")
    assert (
        default_topic.read_options.items()
        >= {
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }.items()
    )
    assert default_topic.write_options["kafka.acks"] == "all"
    lenient_topic = KafkaTopic(
        spark, default_topic.servers, "news", {"failOnDataLoss": "false"}
    )
    assert lenient_topic.read_options["failOnDataLoss"] == "false"
