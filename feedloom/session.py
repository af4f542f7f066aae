"""SparkSession setup for the CLI. Library functions use the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Each default is applied only if the deployment has not already set it.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of articles, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and connector JARs come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("feedloom")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
