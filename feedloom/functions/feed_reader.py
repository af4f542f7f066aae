"""Parse a response body as RSS 2.0, Atom or RSS 1.0, strictly following those specifications.

This runs in Python because ``from_xml`` supports no namespaces, declared entities or ``xml:base``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree.ElementTree import Element

from feedloom.functions.binding import register_module_by_value
from feedloom.functions.markup import decode_response, parse_tree

register_module_by_value(__name__)

# Feed format namespaces, in the form the parser prepends to local names.
_ATOM = "http://www.w3.org/2005/Atom}"
_DUBLIN_CORE = "http://purl.org/dc/elements/1.1/}"
_RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#}"
_RSS_1 = "http://purl.org/rss/1.0/}"
_XML_BASE = "http://www.w3.org/XML/1998/namespace}base"

# Element path from each root tag to its items.
_ITEM_PATHS = {
    "rss": ["channel", "item"],
    f"{_ATOM}feed": [f"{_ATOM}entry"],
    f"{_RDF}RDF": [f"{_RSS_1}item"],
}
_ATTRIBUTES = r"""(?:\s(?:[^<>"']|"[^<"]*"|'[^<']*')*+)?"""
_ROOT_TAG = re.compile(rf"<([^\s/>]+){_ATTRIBUTES}>")
# URL components, each including its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)", re.DOTALL
)

Item = tuple[str | None, ...]


def read_feed(
    data: bytes, content_type: str | None, url: str
) -> tuple[list | None, bool]:
    """Return ``(items, is_malformed)``, with five article fields per item, or None for a non-feed.

    In a malformed feed, items are parsed individually and each malformed item is returned as None.
    """
    text = decode_response(data, content_type) or ""
    root, root_start = parse_tree(text, namespaces=True)
    if root is not None:
        if root.tag not in _ITEM_PATHS:
            return None, False
        paths = [[root]]
        for name in _ITEM_PATHS[root.tag]:
            paths = [
                [*path, child]
                for path in paths
                for child in path[-1]
                if child.tag == name
            ]
        return [_fields(path, url) for path in paths], False

    if root_start is None or not (root_match := _ROOT_TAG.match(text, root_start)):
        return None, False
    head = text[: root_match.end()]
    tail = f"</{root_match[1]}>"
    root, _start = parse_tree(head + tail, namespaces=True)
    if root is None or root.tag not in _ITEM_PATHS:
        return None, False
    spans = _iter_element_spans(
        text[root_match.end() :], _ITEM_PATHS[root.tag][-1].rpartition("}")[2]
    )
    item_trees = (parse_tree(head + span + tail, namespaces=True)[0] for span in spans)
    return [
        None if tree is None else _fields([tree, tree[0]], url) for tree in item_trees
    ], True


def resolve(base: str, reference: str) -> str:
    """Resolve ``reference`` against the ``base`` URL (RFC 3986, section 5.2)."""
    scheme, host, path, query, fragment = _URL_PARTS.match(reference).groups()
    if scheme:
        return reference
    scheme, base_host, base_path, base_query, _fragment = _URL_PARTS.match(
        base
    ).groups()
    if not host and not path:
        return scheme + base_host + base_path + (query or base_query) + fragment
    if not host and not path.startswith("/"):
        path = (base_path[: base_path.rfind("/") + 1] or base_host[:1]) + path
    root = "/" if path.startswith("/") else ""
    segments = []
    for segment in path.removeprefix("/").split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    if segment in (".", ".."):
        segments.append("")
    return scheme + (host or base_host) + root + "/".join(segments) + query + fragment


def _iter_element_spans(text: str, local_name: str) -> Iterator[str]:
    """Yield each substring from a ``local_name`` start tag (any prefix) to its next end tag."""
    last_end, unclosed_tags = 0, set()
    for start in re.finditer(
        rf"<((?:[\w.-]+:)?{local_name}){_ATTRIBUTES}(?<!/)>", text
    ):
        if start.start() >= last_end and start[1] not in unclosed_tags:
            if end := re.compile(rf"</{re.escape(start[1])}\s*>").search(
                text, start.end()
            ):
                last_end = end.end()
                yield text[start.start() : last_end]
            else:
                unclosed_tags.add(start[1])


def _fields(path: Sequence[Element], url: str) -> Item:
    """Extract an item's article fields, given the element path from the root to the item."""
    root, item = path[0], path[-1]

    def find_child(*names: str) -> Element | None:
        return next(
            (child for name in names for child in item if child.tag == name), None
        )

    def find_text(*names: str) -> str | None:
        return (
            None if (child := find_child(*names)) is None else "".join(child.itertext())
        )

    if root.tag == "rss":
        link, href = find_child("link"), find_text("link")
        values = [
            find_text("guid"),
            find_text("title"),
            find_text("pubDate"),
            find_text("description"),
        ]
    elif root.tag == f"{_ATOM}feed":
        links = (child for child in item if child.tag == f"{_ATOM}link")
        link = next(
            (elem for elem in links if elem.get("rel", "alternate") == "alternate"),
            None,
        )
        href = None if link is None else link.get("href")
        source_tags = [
            ["id"],
            ["title"],
            ["published", "updated"],
            ["summary", "content"],
        ]
        values = [find_text(*(_ATOM + name for name in names)) for names in source_tags]
    else:
        link, href = find_child(f"{_RSS_1}link"), find_text(f"{_RSS_1}link")
        names = [f"{_RSS_1}title", f"{_DUBLIN_CORE}date", f"{_RSS_1}description"]
        values = [item.get(f"{_RDF}about"), *map(find_text, names)]

    href, key, title, *rest = (
        value and value.strip(" \t\r\n") for value in [href, *values]
    )
    if href:
        base_urls = [element.get(_XML_BASE, "") for element in [*path, link]]
        href = reduce(resolve, [*base_urls, href], url)
    return key, title, href, *rest
