"""Parse raw HTTP responses into feed items."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, when

from feedloom.functions.binding import evaluate_once
from feedloom.functions.feed_reader import read_feed
from feedloom.schemas import ARTICLE_FIELDS, ARTICLES

_ARTICLE = pa.struct([(field, pa.string()) for field in ARTICLE_FIELDS])
_PARSE_RESULT_TYPE = pa.struct(
    [("items", pa.list_(_ARTICLE)), ("is_salvaged", pa.bool_())]
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses in any feed dialect and encoding, adding ``items`` and ``is_salvaged``.

    ``items`` is null for failed or non-feed responses, and empty for 304 Not Modified. For a
    malformed feed it contains the intact items, with null in place of each corrupt one. Links are
    made absolute. ``raw_body`` is retained only for responses that were not fully parsed. Invalid
    responses never fail the job.
    """

    @arrow_udf(f"items array<struct<{ARTICLES}>>, is_salvaged boolean")
    def parse_feeds(
        bodies: pa.Array, content_types: pa.Array, urls: pa.Array
    ) -> pa.Array:
        payloads = (body.as_py() or b"" for body in bodies)
        return pa.array(
            map(read_feed, payloads, content_types.tolist(), urls.tolist()),
            _PARSE_RESULT_TYPE,
        )

    ok_body = when(col("http_status") == 200, col("raw_body"))
    parse_result = parse_feeds(ok_body, "content_type", coalesce("url", lit("")))
    parsed = responses.withColumn("_reading", evaluate_once(parse_result))
    is_not_modified = (col("http_status") == 304) & col("failure").isNull()
    items = (
        when(is_not_modified, array()).otherwise(col("_reading.items")).alias("items")
    )
    parsed = parsed.select(*responses.columns, items, "_reading.is_salvaged")
    return parsed.withColumn("raw_body", when(_is_invalid_response(), col("raw_body")))


def filter_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the failed, non-feed and malformed responses."""
    return parsed.filter(_is_invalid_response())


def _is_invalid_response() -> Column:
    return col("items").isNull() | col("is_salvaged")
