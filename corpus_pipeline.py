"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return documents; the last returns each chunk's position in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.corpus import read_table
from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.line_dedup import drop_shared_lines
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.quality import drop_low_quality
from feedloom.llm.queries import packing_plan
from feedloom.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are too short, too repetitive or outliers within their cohort."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and documents with only such lines."""
    return drop_shared_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that overlap with the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into fixed-length sequences."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back by
    the next, so losing an executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
