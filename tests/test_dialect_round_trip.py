"""Test that RSS 2.0 documents converted to Atom or RSS 1.0 parse to the same items."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    date_format,
    encode,
    format_string,
    lit,
    replace,
    transform,
    when,
    xxhash64,
)

from feedloom.functions.dates import publication_time
from feedloom.operators.dialects import parse_any_dialect
from feedloom.operators.documents import parse_rss
from feedloom.plans.steps import scan_documents
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.workspace import new_scratch_path
from tests import brute_force
from tests.helpers import assert_same_rows, select_fields, collect_records

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"} | {
    space: f"&#{ord(space)};" for space in "\t\n\r"
}
_ATOM_TEMPLATE = '<?xml version="1.0" encoding="UTF-16"?><feed xmlns="http://www.w3.org/2005/Atom">%s</feed>'
_RDF_TEMPLATE = (
    '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
    'xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns="http://purl.org/rss/1.0/">'
    "<channel><title>Rewritten</title></channel>%s</rdf:RDF>"
)


def _part(template: str, text: Column) -> Column:
    """Insert XML-escaped text into the template, or return an empty string if the text is null."""
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    prefix, suffix = template.split("%s")
    return coalesce(concat(lit(prefix), text, lit(suffix)), lit(""))


def _iso_time(published: Column) -> Column:
    timestamp = publication_time(published)
    return coalesce(date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX"), published)


def _atom_entry(item: Column) -> Column:
    return concat(
        lit('<entry><link rel="self" href="https://feeds.example/entry"/>'),
        _part("<id>%s</id>", item["id"]),
        _part('<title type="html">%s</title>', item["title"]),
        _part('<link href="%s"/>', item["link"]),
        _part("<updated>%s</updated>", _iso_time(item["published"])),
        _part('<summary type="html">%s</summary>', item["description"]),
        lit("</entry>"),
    )


def _rdf_item(item: Column) -> Column:
    return concat(
        format_string("<item%s>", _part(' rdf:about="%s"', item["id"])),
        _part("<title>%s</title>", item["title"]),
        _part("<link>%s</link>", item["link"]),
        _part("<dc:date>%s</dc:date>", _iso_time(item["published"])),
        _part("<description>%s</description>", item["description"]),
        lit("</item>"),
    )


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each parseable document as UTF-16 Atom or UTF-8 RSS 1.0, then parse the bytes."""
    parsed_df = parse_rss(Dataset(spark, data_dir)["feed_documents"]).filter(
        col("items").isNotNull()
    )
    atom = format_string(
        _ATOM_TEMPLATE, array_join(transform("items", _atom_entry), "\n")
    )
    rdf = format_string(_RDF_TEMPLATE, array_join(transform("items", _rdf_item), "\n"))
    use_atom = xxhash64("fetch_id") < 0
    body = when(use_atom, encode(atom, "UTF-16")).otherwise(rdf.cast("binary"))
    converted_df = parsed_df.withColumn("body", body).drop("items")
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return scan_documents(converted_df, quarantine, parse_any_dialect)


def test_dialect_round_trip_preserves_items(spark, data_dir):
    rows = collect_records(round_trip_documents(spark, data_dir))
    items = [
        item
        for document in brute_force.documents(data_dir)
        for item in document["items"] or []
    ]
    fields = ("fetch_id", "feed", "seq", "id", "title", "link", "description")
    assert_same_rows(
        [select_fields(row, *fields) for row in rows],
        [select_fields(item, *fields) for item in items],
    )

    parse_timestamp = brute_force.publication_time
    timestamps = {
        (row["fetch_id"], row["seq"]): parse_timestamp(row["published"]) for row in rows
    }
    for item in items:
        actual = timestamps[item["fetch_id"], item["seq"]]
        if re.match(r"\d{4}-", item["published"] or ""):
            assert actual is not None
        else:
            assert actual == parse_timestamp(item["published"])
