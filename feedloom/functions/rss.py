"""Strict RSS 2.0 reading with ``from_xml`` and a declared, all-text item schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from feedloom.functions.binding import apply_arrow_udf, let
from feedloom.functions.markup import plain_markup
from feedloom.schemas import ARTICLE_FIELDS, quoted

# Text fields whose RSS element has another name. Any other is read from its namesake.
_ELEMENT_OF_FIELD = {"id": "guid", "published": "pubDate"}
# The elements behind the nested fields, with their declared types.
_NESTED_ELEMENTS = {
    "tags": {"category": "string"},
    "origin": {"source": "struct<_url: string, _VALUE: string>"},
    "media": {
        "media:credit": "string",
        "media:keywords": "string",
        "media:thumbnail": "struct<_url: string, _width: string, _height: string, _VALUE: string>",
    },
}

XML_OPTIONS = {"columnNameOfCorruptRecord": "unparsed"}

_XML_MISC = r"[ \t\r\n]++|<!--.*?-->|<\?.*?\?>"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
PROLOG = rf"(?s)\A\uFEFF?(?:{_XML_MISC}|{_DOCTYPE})*+"
_BEFORE_ROOT = PROLOG + r"(?=<rss[\s/>])"
_ROOT_END = rf"(?s)<(?:/rss\s*|rss(?:\s[^<>]*)?/)>(?:{_XML_MISC})*+\z"


def parse_rss_items(body: Column, fields: Sequence[str] = ARTICLE_FIELDS) -> Column:
    """A document's items in order, or null unless it is well-formed XML with the root ``rss``.

    A text field is the trimmed text of the item's first child of that name: null if there is
    none and empty if it is empty. The fields ``tags``, ``origin`` and ``media`` are nested as in
    the poll history. A field's text includes that of its descendants. Entities that a document
    declares are expanded, but an external one is never loaded.
    """
    elements = {
        name: kind for field in fields for name, kind in _field_elements(field).items()
    }
    children = ", ".join(
        f"{quoted(name)}: array<{kind}>" for name, kind in elements.items()
    )
    channel = f"struct<item: array<struct<{children}>>>"
    schema = f"_enclosing string, rss array<struct<channel: array<{channel}>>>, unparsed string"

    body = normalize_xml(body, list(elements))
    # from_xml ignores the root's name and stops at its end. So an outer element is opened just
    # before <rss>, if that is the root, and closed after the whole text.
    exact = _mask_case_variant_tags(body, ["channel", "item", *elements])
    opened = regexp_replace(exact, _BEFORE_ROOT, '$0<whole.text enclosing="yes">')
    enclosed = concat(opened, lit("</whole.text>"))

    def article(item: Column) -> Column:
        return struct(*[_extract_field(field, item).alias(field) for field in fields])

    def items(parsed: Column) -> Column:
        has_one_root = parsed["_enclosing"].isNotNull() & (size(parsed["rss"]) == 1)
        found = transform(channel_items(get(parsed["rss"], 0)["channel"]), article)
        return when(parsed["unparsed"].isNull() & has_one_root, found)

    ends_with_root = (
        body.endswith("</rss>") | body.endswith("</rss>\n") | body.rlike(_ROOT_END)
    )
    return when(ends_with_root, let(from_xml(enclosed, schema, XML_OPTIONS), items))


def normalize_xml(body: Column, elements: Sequence[str]) -> Column:
    """The document in a form that ``from_xml`` reads rightly, which nearly all have already.

    Only one with a document type, or with markup inside one of ``elements``, goes through Python.
    """
    names = "|".join(map(re.escape, elements))
    start_tag = rf"""<(?:{names})(?:\s(?:[^<>"']|"[^<"]*"|'[^<']*')*+)?(?<!/)>"""
    content = r"(?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>)*+"
    is_intricate = body.rlike(rf"(?s)<!DOCTYPE\s++(?!html)|{start_tag}{content}<[^/]")
    return coalesce(apply_arrow_udf(plain_markup, when(is_intricate, body)), body)


def channel_items(channels: Column) -> Column:
    """The items of all parsed channels as one array, which is empty rather than null."""
    return coalesce(flatten(array_compact(channels["item"])), array())


def item_spans(body: Column) -> Column:
    """Every stretch of text from ``<item>`` to the next ``</item>``, well-formed or not."""
    # Matching an unfinished item too, and then discarding it, keeps the search linear.
    spans = regexp_extract_all(body, lit(r"(?s)<item>.*?(?:</item>|\z)"), 0)
    return F.filter(spans, lambda span: span.endswith("</item>"))


def parse_single_item(span: Column, fields: Sequence[str] = ARTICLE_FIELDS) -> Column:
    """The fields of one ``<item>`` element, or null unless it is well-formed on its own."""
    document = concat(lit("<rss><channel>"), span, lit("</channel></rss>"))
    return let(
        parse_rss_items(document, fields),
        lambda found: when(size(found) == 1, found[0]),
    )


def _field_elements(field: str) -> dict[str, str]:
    return _NESTED_ELEMENTS.get(field) or {
        _ELEMENT_OF_FIELD.get(field, field): "string"
    }


def _extract_field(field: str, item: Column) -> Column:
    firsts = [get(item[name], 0) for name in _field_elements(field)]
    if field == "tags":
        return item["category"]
    if field == "origin":
        return _origin(*firsts)
    if field == "media":
        return _media(*firsts)
    return firsts[0]


def _origin(source: Column) -> Column:
    origin = struct(source["_url"].alias("href"), source["_VALUE"].alias("title"))
    return when(source.isNotNull(), origin)


def _media(credit: Column, keywords: Column, picture: Column) -> Column:
    sizes = [
        picture[f"_{side}"].try_cast("int").alias(side) for side in ("width", "height")
    ]
    thumbnail = when(picture.isNotNull(), struct(picture["_url"].alias("url"), *sizes))
    media = struct(
        credit.alias("credit"),
        array_remove(split(keywords, r"\s*,\s*"), "").alias("keywords"),
        thumbnail.alias("thumbnail"),
    )
    return when(credit.isNotNull() | keywords.isNotNull() | picture.isNotNull(), media)


def _mask_case_variant_tags(body: Column, names: Sequence[str]) -> Column:
    """Double the name of tags like ``<TITLE>``, which ``from_xml`` would take for ``<title>``."""
    known = "|".join(map(re.escape, names))
    verbatim = r"!\[CDATA\[.*?(?:\]\]>|\z)|!--.*?(?:-->|\z)"
    other_case = rf"(/?+)(?!(?:{known})[\s/>])((?i:{known}))(?=[\s/>])"
    return regexp_replace(body, rf"(?s)<(?:({verbatim})|{other_case})", "<$1$2$3$3")
