"""Poll the listed feeds and store their responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    zeroifnull,
)

from feedloom import schemas
from feedloom.operators.dedup import last_per_key
from feedloom.operators.skew import salted_join
from feedloom.sources.tables import ParquetTable, Table
from feedloom.sources.web import download, download_changed
from feedloom.workspace import scratch

_VALIDATORS = ("etag", "last_modified")


def poll_feeds(
    feeds: DataFrame, documents: Table, timeout_seconds: float = 30
) -> DataFrame:
    """Poll feeds, append one row per ``(feed, url)`` to ``documents``, and return the new rows.

    A URL that cannot be fetched produces a row with a ``failure`` instead of a ``body``. Downstream
    steps read from the table, so they all see the same poll and nothing is downloaded twice.
    """
    [first_id] = documents.read().agg(zeroifnull(F.max("fetch_id") + 1)).first()
    with scratch(feeds.sparkSession) as materialize:
        responses = download(feeds, timeout_seconds).withColumn(
            "fetched_at", current_timestamp()
        )
        polled = salted_join(
            feeds.select("feed", "url"), materialize(responses), ["url"], "left"
        )
        documents.append(
            polled.withColumn("fetch_id", monotonically_increasing_id() + first_id)
        )
    return documents.read().filter(col("fetch_id") >= first_id)


class ConditionalPoller:
    """Polls with each feed's saved ETag or Last-Modified to avoid downloading unchanged feeds.

    ``base_dir`` contains two tables. ``responses`` stores one row per poll, with status 304 for
    unchanged feeds. ``validators`` stores each download's headers only after its body is written,
    so a crash between the two writes causes a repeat download but no data loss.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.responses = ParquetTable(spark, f"{base_dir}/responses", schemas.RESPONSES)
        validator_schema = (
            f"response_id bigint, {schemas.text_schema(['feed', 'url', *_VALIDATORS])}"
        )
        self.validators = ParquetTable(
            spark, f"{base_dir}/validators", validator_schema
        )

    def saved_validators(self) -> DataFrame:
        """Return the validator headers from the latest download of each ``(feed, url)``."""
        latest = last_per_key(self.validators.read(), ["feed", "url"], ["response_id"])
        return latest.drop("response_id")

    def run(
        self,
        feeds: DataFrame,
        fetch: Callable[[DataFrame], DataFrame] = download_changed,
        now: Column | None = None,
    ) -> DataFrame:
        """Poll every ``(feed, url)`` once, and return the new rows of ``responses``."""
        [first_id] = (
            self.responses.read().agg(zeroifnull(F.max("response_id") + 1)).first()
        )
        feed_validators = feeds.select("feed", "url").join(
            self.saved_validators(), ["feed", "url"], "left"
        )
        with scratch(feeds.sparkSession) as materialize:
            request = struct("url", *_VALIDATORS).alias("request")
            requests = materialize(feed_validators.select("feed", request))
            fetched = salted_join(
                requests, materialize(fetch(requests)), ["request"], "left"
            )
            metadata_cols = {
                "response_id": monotonically_increasing_id() + first_id,
                "fetched_at": current_timestamp() if now is None else now,
                **{name: nullif(col(name), lit("")) for name in _VALIDATORS},
            }
            responses = fetched.select("feed", "request.url", "answer.*")
            self.responses.append(responses.withColumns(metadata_cols))
        new_responses = self.responses.read().filter(col("response_id") >= first_id)
        self.validators.append(new_responses.filter(col("raw_body").isNotNull()))
        return new_responses
