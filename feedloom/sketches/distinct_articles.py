"""Approximate distinct article counts, using one HyperLogLog sketch per section and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from feedloom.functions.dates import utc_day
from feedloom.operators.entries import (
    UNKNOWN_SECTION,
    filter_non_null_ids,
    with_section,
)
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import ParquetTable
from feedloom.workspace import new_scratch_path

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


class DailySketches:
    """Persisted HLL sketches. Union is idempotent, so late or replayed loads are just appended."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "section_name string, poll_day date, sketch binary"
        self.table = ParquetTable(spark, path, schema, key=["section_name", "poll_day"])

    def add(self, entries: DataFrame, feeds: DataFrame) -> None:
        # Hash first to keep raw ids out of the join and to count empty ids, which sketches skip.
        hashed_ids = filter_non_null_ids(entries).select(
            "feed",
            utc_day(col("polled_at")).alias("poll_day"),
            xxhash64("id").alias("id_hash"),
        )
        per_day = with_section(hashed_ids, feeds, UNKNOWN_SECTION).groupBy(
            *self.table.key
        )
        self.table.append(
            per_day.agg(hll_sketch_agg("id_hash", _LOG2_REGISTERS).alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate daily and rolling 7-day distinct articles per section and day with entries."""
        current_day_sketch = when(col("age") == 0, col("sketch"))
        return (
            self.table.read()
            .withColumn("age", explode(sequence(lit(0), lit(6))))
            .groupBy("section_name", date_add("poll_day", col("age")).alias("poll_day"))
            .agg(
                bool_or(current_day_sketch.isNotNull()).alias("was_polled"),
                hll_sketch_estimate(hll_union_agg(current_day_sketch)).alias("n_day"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("n_week"),
            )
            .filter("was_polled")
            .drop("was_polled")
        )


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each section's distinct article count per day and over the trailing week."""
    data = Dataset(spark, data_dir)
    sketches = DailySketches(spark, new_scratch_path(spark, "daily-sketches"))
    sketches.add(data["feed_entries"], data["feeds"])
    return sketches.estimates()
