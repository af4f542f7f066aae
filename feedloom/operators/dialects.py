"""A lenient parser for RSS 0.9x and 2.0, RSS 1.0 (RDF) and Atom 0.3 and 1.0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BinaryType

from feedloom.functions import markup, rss
from feedloom.functions.binding import evaluate_once, apply_arrow_udf, let
from feedloom.functions.dates import iso_to_rss_time
from feedloom.functions.json_text import decode_utf8
from feedloom.operators.documents import drop_parsed_bodies
from feedloom.schemas import ARTICLE_FIELDS, quoted

# The XML elements that can hold each field across dialects, in order of preference.
_ELEMENTS_OF_FIELD = {
    "id": ("guid", "id", "dc:identifier"),
    "title": ("title", "dc:title"),
    "published": ("pubDate", "published", "issued", "dc:date", "updated", "modified"),
    "description": (
        "description",
        "summary",
        "dc:description",
        "content:encoded",
        "content",
    ),
}
_FEED_ROOT = rss.PROLOG + r"<(?:[\w.-]+:)?(?i:rss|rdf|feed)[\s/>]"
_ATOM_PREFIX = rss.PROLOG + r"<([\w-]+:)feed[\s/>]"


def parse_any_dialect(
    documents: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Add ``items`` as ``parse_rss`` does, for any dialect. ``body`` may be text or bytes.

    ISO timestamps in Atom and RSS 1.0 are converted to the RSS 2.0 format, so cursors work on
    every dialect. Spark parses all documents; only non-UTF-8 or malformed ones are preprocessed
    by a Python UDF.
    """
    body = col("body")
    if isinstance(documents.schema["body"].dataType, BinaryType):
        # UTF-16 bytes can also be valid UTF-8, but UTF-8 XML never contains a null byte.
        not_utf8 = decode_utf8(body).isNull() | contains(
            substring(body, 1, 2), lit(b"\0")
        )
        decoded = apply_arrow_udf(markup.decode_document, when(not_utf8, body))
        documents = documents.withColumn("body", coalesce(decoded, decode_utf8(body)))
    repaired = apply_arrow_udf(markup.mend_markup, when(col("_as_is").isNull(), body))
    items = coalesce("_as_is", _parse_feed_items(col("_mended"), fields))
    return drop_parsed_bodies(
        documents.withColumn("_as_is", evaluate_once(_parse_feed_items(body, fields)))
        .withColumn("_mended", repaired)
        .withColumn("items", evaluate_once(items))
        .drop("_as_is", "_mended")
    )


def _parse_feed_items(body: Column, fields: Sequence[str]) -> Column:
    elements_by_field = {
        f: _ELEMENTS_OF_FIELD.get(f, (f,)) for f in fields if f != "link"
    }
    elements = dict.fromkeys(
        name for names in elements_by_field.values() for name in names
    )
    item_fields = [
        "`_rdf:about`: string",
        "link: array<struct<_VALUE: string, _href: string, _rel: string>>",
        *[f"{quoted(name)}: array<string>" for name in elements],
    ]
    items_type = f"array<struct<{', '.join(item_fields)}>>"
    channels_type = f"array<struct<item: {items_type}>>"
    schema = f"channel {channels_type}, item {items_type}, entry {items_type}, unparsed string"

    def extract_field(item: Column, field: str) -> Column:
        if field == "link":
            return _extract_main_link(item["link"])
        text = coalesce(*[get(item[name], 0) for name in elements_by_field[field]])
        if field == "id":
            return coalesce(item["_rdf:about"], text)
        if field == "published":
            return when(item["pubDate"].isNull(), let(text, iso_to_rss_time)).otherwise(
                text
            )
        return text

    def build_article(item: Column) -> Column:
        return struct(*[extract_field(item, field).alias(field) for field in fields])

    def extract_items(root: Column) -> Column:
        raw_items = coalesce(
            root["entry"], root["item"], rss.channel_items(root["channel"])
        )
        return when(root["unparsed"].isNull(), transform(raw_items, build_article))

    normalized = rss.normalize_xml(_strip_atom_prefix(body), ["link", *elements])
    parsed = from_xml(normalized, schema, rss.XML_OPTIONS)
    return when(body.rlike(_FEED_ROOT), let(parsed, extract_items))


def _extract_main_link(links: Column) -> Column:
    """Return the item's URL: the link text in RSS, or the first alternate ``href`` in Atom."""
    main = F.filter(
        links, lambda link: coalesce(link["_rel"], lit("alternate")) == "alternate"
    )
    urls = transform(
        main, lambda link: coalesce(link["_href"], link["_VALUE"], lit(""))
    )
    return get(urls, 0)


def _strip_atom_prefix(body: Column) -> Column:
    """Strip the Atom namespace prefix, as in ``<a:feed>``, so element names match the schema."""
    prefix = regexp_extract(body, _ATOM_PREFIX, 1)
    stripped = regexp_replace(body, concat(lit("(</?)"), prefix), lit("$1"))
    return when(prefix == "", body).otherwise(stripped)
