"""Independent reference parser for raw responses, built on a DOM, ``urljoin`` and regexes."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime
from operator import itemgetter
from urllib.parse import urljoin, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from feedloom.functions.markup import decode_response
from feedloom.schemas import ARTICLE_FIELDS
from tests.helpers import table

ATOM = "http://www.w3.org/2005/Atom"
RSS_1 = "http://purl.org/rss/1.0/"
RDF, DC = (
    "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "http://purl.org/dc/elements/1.1/",
)
_ITEM_TAG_BY_ROOT = {
    (None, "rss"): (None, "item"),
    (ATOM, "feed"): (ATOM, "entry"),
    (RDF, "RDF"): (RSS_1, "item"),
}
_ROOT_TAG_PATTERN = re.compile(
    r"(?s)(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\])?>)*<([\w:]+)[^<>]*>"
)
_ISO_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):\d\d|18:00))"
)


def responses(data_dir: str) -> list[list[dict]]:
    """Return the items of each successful response, in response order."""
    rows = sorted(
        table(data_dir, "feed_responses"), key=itemgetter("fetched_at", "response_id")
    )
    return [
        list(_items(row))
        for row in rows
        if row["http_status"] == 200 and row["raw_body"]
    ]


def _parse(text: str):
    with suppress(ExpatError):
        return minidom.parseString(text).documentElement
    return None


def _children(parent, namespace, tag):
    return [
        n
        for n in parent.childNodes
        if (n.namespaceURI, n.localName) == (namespace, tag)
    ]


def _text(node) -> str:
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(_text, node.childNodes))


def _items(row: dict):
    text = decode_response(row["raw_body"], row["content_type"]) or ""
    parsed_root = _parse(text)
    root_match = _ROOT_TAG_PATTERN.match(text)
    root = parsed_root or (root_match and _parse(f"{root_match[0]}</{root_match[1]}>"))
    if not root or (root.namespaceURI, root.localName) not in _ITEM_TAG_BY_ROOT:
        return
    namespace, tag = _ITEM_TAG_BY_ROOT[root.namespaceURI, root.localName]
    if parsed_root:
        parents = [root] if namespace else _children(root, None, "channel")
        items = [
            item for parent in parents for item in _children(parent, namespace, tag)
        ]
    else:
        matches = re.finditer(rf"(?s)<((?:\w+:)?{tag})(?:\s[^<>]*)?>.*?</\1\s*>", text)
        fragments = [
            _parse(f"{root_match[0]}{match[0]}</{root_match[1]}>") for match in matches
        ]
        items = [fragment and fragment.firstChild for fragment in fragments]
    for seq, item in enumerate(items):
        if item:
            fields = _fields(item, namespace, row["url"])
            yield row | fields | {"seq": seq, "is_salvaged": not parsed_root}


def _fields(item, namespace: str | None, url: str) -> dict:
    def find_text(*tags, ns=namespace):
        return next((_text(n) for tag in tags for n in _children(item, ns, tag)), None)

    def get_value(node):
        return node.value if node is not None else None

    links, link = _children(item, namespace, "link"), find_text("link")
    if namespace == ATOM:
        links = [
            n
            for n in links
            if get_value(n.getAttributeNode("rel")) in (None, "alternate")
        ]
        link = get_value(links[0].getAttributeNode("href")) if links else None
        item_id, rest = find_text("id"), [
            find_text("published", "updated"),
            find_text("summary", "content"),
        ]
    elif namespace == RSS_1:
        item_id = get_value(item.getAttributeNodeNS(RDF, "about"))
        rest = [find_text("date", ns=DC), find_text("description")]
    else:
        item_id, rest = find_text("guid"), [
            find_text("pubDate"),
            find_text("description"),
        ]
    values = [
        v and v.strip(" \t\r\n") for v in [item_id, find_text("title"), link, *rest]
    ]
    fields = dict(zip(ARTICLE_FIELDS, values))
    if fields["link"] and not urlsplit(fields["link"]).scheme:
        fields["link"] = urljoin(_base_url(links[0], url), fields["link"])
    if _ISO_TIME_PATTERN.fullmatch(fields["published"] or ""):
        with suppress(ValueError):
            fields["iso_time"] = datetime.fromisoformat(fields["published"])
    return fields


def _base_url(node, url: str) -> str:
    if node.nodeType == node.DOCUMENT_NODE:
        return url
    return urljoin(_base_url(node.parentNode, url), node.getAttribute("xml:base"))
