"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. They survive the loss of any executor, cut
the lineage of iterative jobs, and give the optimizer true sizes to choose joins by.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedloom import files

Materialize = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/feedloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    The files are not deleted, because the caller's lazy result depends on them. Jobs that run
    all their actions before returning should use :func:`scratch` instead.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda df: _write_and_read(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize_with_metrics(
    materialize: Materialize, df: DataFrame, *metrics: Column
) -> tuple:
    """Return the materialized DataFrame, followed by the metrics observed during the write."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"total{i}") for i, metric in enumerate(metrics)]
    return (
        materialize(df.observe(observation, *aliased_metrics)),
        *observation.get.values(),
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
