"""Serialize and deserialize JSON messages in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from feedloom.functions import json_text
from feedloom.functions.binding import evaluate_once
from feedloom.schemas import ARTICLE_FIELDS, quoted


def encode(records: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """Add ``msg_value`` (the fields as UTF-8 JSON) and ``msg_key`` (the first field)."""
    return records.withColumns(
        {
            "msg_key": col(quoted(fields[0])).cast("string").cast("binary"),
            "msg_value": json_text.to_json_object(fields).cast("binary"),
        }
    )


def decode(messages: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """Add the fields as string columns, and an ``outcome`` of ``ok``, ``empty`` or ``malformed``.

    A message is ``ok`` only if it is a single, strictly valid JSON object in UTF-8. Other messages
    get null fields and never fail the job.
    """
    if conflicts := set(fields) & {*messages.columns, "outcome"}:
        raise ValueError(
            f"The fields {sorted(conflicts)} clash with columns of the messages."
        )
    record = json_text.parse_json_fields(
        json_text.decode_utf8(col("msg_value")), fields
    )
    outcome = (
        when(col("_record").isNotNull(), "ok")
        .when(value_bytes() == 0, "empty")
        .otherwise("malformed")
    )
    parsed = messages.withColumn("_record", evaluate_once(record))
    return parsed.select(*messages.columns, outcome.alias("outcome"), "_record.*")


def unwrap_messages(
    messages: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Recover records with a non-null key from array-wrapped or double-encoded messages.

    Returns one row per record, with its position in the message as ``element_no``.
    """
    text = json_text.decode_utf8(col("msg_value"))
    payloads = coalesce(
        json_text.array_objects(text), array(json_text.parse_json_string(text))
    )
    return (
        messages.select("*", posexplode(payloads).alias("element_no", "_inner"))
        .filter(col("_inner").isNotNull())
        .withColumn(
            "_record", evaluate_once(json_text.parse_json_fields(col("_inner"), fields))
        )
        .select(*messages.columns, "element_no", "_record.*")
        .filter(col(quoted(fields[0])).isNotNull())
    )


def value_bytes() -> Column:
    """Return the size of ``msg_value`` in bytes, or 0 if it is null."""
    return zeroifnull(octet_length("msg_value")).cast("bigint")
