"""Load through a Bloom filter so that definitely new ids skip the table lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from feedloom.operators.dedup import first_per_key
from feedloom.sketches.key_filter import KeyFilter
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.sources.tables import ParquetTable, Table
from feedloom.streaming.loader import Loader
from feedloom.workspace import new_scratch_path, scratch


class FilteredTable(Table):
    """A table keyed by ``id`` that only looks up ids matching its Bloom filter, ``summary``.

    An empty filter is initialized from the table once. After that, every append must go through
    this class. The filter is updated before the table, so a crash between the two writes causes
    an extra lookup but never a duplicate id. ``verdicts``, if given, records the first probe
    result for each id.
    """

    def __init__(
        self, table: Table, summary: KeyFilter, verdicts: Table | None = None
    ) -> None:
        if table.key != ["id"]:
            raise ValueError("A key summary needs a table whose key is id.")
        super().__init__(table.spark, table.schema, table.key)
        self.table = table
        self.summary = summary
        self.verdicts = verdicts
        if summary.blocks.read().isEmpty():
            summary.add(table.read())

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, df: DataFrame) -> None:
        self.summary.add(df)
        self.table.append(df)

    def append_new(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        with scratch(df.sparkSession) as materialize:
            probe_results = materialize(self.summary.probe(df))
            if self.verdicts:
                self.verdicts.append_new(probe_results)
            new_ids, candidate_ids = probe_results.select("id"), probe_results.filter(
                "maybe_stored"
            )
            if not candidate_ids.isEmpty():
                existing_ids = (
                    self.read().select("id").join(candidate_ids, "id", "left_semi")
                )
                new_ids = materialize(new_ids.join(existing_ids, "id", "left_anti"))
            if not new_ids.isEmpty():
                deduped = first_per_key(df, self.key, order_by or self.key)
                self.append(
                    materialize(
                        self._own_columns(deduped.join(new_ids, "id", "left_semi"))
                    )
                )


def filtered_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all topics through a Bloom filter; return the table, flagging added and looked-up ids."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "filtered-load")
    stored = dataset["stored_articles"]
    articles = ParquetTable(spark, f"{scratch_dir}/articles", base=stored)
    probe_log = ParquetTable(
        spark, f"{scratch_dir}/verdicts", "id string, maybe_stored boolean"
    )
    target = FilteredTable(
        articles, KeyFilter(spark, f"{scratch_dir}/summary"), probe_log
    )
    loader = Loader(target, Quarantine(spark, f"{scratch_dir}/quarantine"))
    loader.run(dataset.stream("topic_messages"), f"{scratch_dir}/progress")

    added = articles.written().withColumn("added", lit(True))
    combined = stored.withColumn("added", lit(False)).unionByName(added)
    looked_up = coalesce("maybe_stored", lit(False)).alias("looked_up")
    return combined.join(probe_log.read(), "id", "left").select(
        *combined.columns, looked_up
    )
