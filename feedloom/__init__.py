"""Incremental ingestion of news feeds on Spark: feed to topic, topic to table."""

__version__ = "0.1.0"
