import re
import uuid
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from feedloom import files
from feedloom.schemas import ARTICLES
from feedloom.sources.tables import BucketedTable, ParquetTable
from feedloom.streaming.state import UpsertTable
from tests.helpers import physical_plan, collect_row_counts


def articles(spark, *id_title_pairs):
    rows = [
        (key, title, None, "", None, n) for n, (key, title) in enumerate(id_title_pairs)
    ]
    return spark.createDataFrame(rows, f"{ARTICLES}, n int")


def collect_titles(table):
    return sorted(collect_row_counts(table.read().select("id", "title")).elements())


def test_base_rows_are_read_but_not_copied(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), base=articles(spark, ("a", "v1")))
    table.append_new(articles(spark, ("a", "v2"), ("b", "v1")))
    assert collect_titles(table) == [("a", "v1"), ("b", "v1")]
    assert spark.read.parquet(str(tmp_path)).select("id").collect() == [("b",)]


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    df = articles(spark, ("a", "v1")).drop("n")
    df.write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000")
    )
    table = ParquetTable(spark, str(tmp_path))
    table.append_new(df)
    assert collect_titles(table) == [("a", "v1")]


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(articles(spark, ("a", "v1"), ("b", "v1")))
    failing_expr = when(col("id") == "b", raise_error("stopped")).otherwise("v2")
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("title", failing_expr))
    assert collect_titles(table) == [("a", "v1"), ("b", "v1")]

    table.replace(table.read().withColumn("title", lit("v2")))
    table.append(articles(spark, ("c", "v1")))
    assert collect_titles(ParquetTable(spark, str(tmp_path))) == [
        ("a", "v2"),
        ("b", "v2"),
        ("c", "v1"),
    ]


def test_replace_interrupted_between_renames_is_rolled_forward(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path / "articles"))
    original_rename = files.rename
    table.append(articles(spark, ("a", "v1")))

    def fail_on_final_rename(session, path, new_path):
        if new_path == table.path:
            raise OSError("stopped")
        original_rename(session, path, new_path)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "rename", fail_on_final_rename)
        table.replace(table.read().withColumn("title", lit("v2")))
    table.append_new(articles(spark, ("a", "v3"), ("b", "v1")))
    parquet_df = spark.read.parquet(table.path).select("id", "title")
    assert sorted(parquet_df.collect()) == [("a", "v2"), ("b", "v1")]


def test_replace_rejects_dropping_undeclared_columns(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), f"{ARTICLES}, n int").append(
        articles(spark, ("a", "v1"))
    )
    narrow_table = ParquetTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lose the columns"):
        narrow_table.replace(narrow_table.read())


def test_join_does_not_shuffle_bucketed_table(spark, without_broadcast):
    table = BucketedTable(spark, f"articles_{uuid.uuid4().hex}", buckets=8)
    table.append(articles(spark, ("a", "v1")))
    matched_df = table.read().join(articles(spark, ("b", "v1")), "id", "left_semi")
    assert physical_plan(matched_df).count("Exchange") == 1


def test_bucketed_table_appends_use_unique_staging_directories(spark):
    table = BucketedTable(spark, f"articles_{uuid.uuid4().hex}", buckets=1)
    table.append(articles(spark, ("a", "v1")))
    [file] = map(Path, [urlsplit(uri).path for uri in table.read().inputFiles()])
    [ddl] = spark.sql(f"SHOW CREATE TABLE {table.name}").first()
    for attempt_id in ["0", *re.findall(r"attempt.id' = '(\d+)", ddl)]:
        orphaned_dir = (
            file.parent / "_temporary" / attempt_id / "task_202401010000_0001_m_000000"
        )
        orphaned_dir.mkdir(parents=True)
        (orphaned_dir / f"left-{attempt_id}-{file.name}").write_bytes(file.read_bytes())
    table.append(articles(spark, ("b", "v1")))
    assert collect_titles(table) == [("a", "v1"), ("b", "v1")]


def test_upsert_keeps_only_last_batch_attempt_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, batch int", ["key"], compact_every=3
    )
    expected = {}
    for batch_id in range(7):
        changes = {batch_id: batch_id, batch_id // 2: batch_id}
        table.upsert(spark.createDataFrame([(99, 99)], "key int, batch int"), batch_id)
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, batch int"), batch_id
        )
        assert sorted(table.read(before=batch_id).collect()) == sorted(expected.items())
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    with pytest.raises(RuntimeError, match="ahead"):
        table.upsert(table.read(), 0)
