"""Per-document helpers for feeds with unusual encodings or invalid escaping."""

from __future__ import annotations

import codecs
import re
from contextlib import suppress
from html.entities import html5
from xml.etree.ElementTree import Element, TreeBuilder, tostring
from xml.parsers import expat

from feedloom.functions.binding import register_module_by_value

register_module_by_value(__name__)

# The UTF-32 BOMs come first because the UTF-32-LE BOM starts with the UTF-16-LE BOM.
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF32_LE: "utf-32-le",
    codecs.BOM_UTF32_BE: "utf-32-be",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF8: "utf-8",
}
_UTF16_PREFIXES = {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}
# Python codec names that are actual character sets. Excludes codecs such as unicode_escape.
_CHARACTER_SET = re.compile(
    r"ascii|utf-(8|16|32)(-[bl]e)?|(iso|cp|koi8|gb|big5|euc|shift_jis|mac|tis)[\w-]*"
)
_CHARSET_PARAMETER = re.compile(
    r""";\s*charset\s*=\s*["']?([^\s"';]+)""", re.IGNORECASE
)
_DECLARED_ENCODING = re.compile(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)""")
_XML_ENTITIES = ("amp;", "lt;", "gt;", "quot;", "apos;")
_CDATA_OR_AMPERSAND = re.compile(
    r"<!\[CDATA\[.*?(?:\]\]>|\Z)|&(?!#\d+;|#x[0-9a-fA-F]+;)(\w+;)?", re.DOTALL
)
_FORBIDDEN_IN_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def decode_document(data: bytes, content_type: str | None = None) -> str:
    """Decode a document, trying sniffed encodings, then UTF-8, then its declared encodings.

    Valid UTF-8 takes precedence because declared encodings are often wrong. The final fallback is
    Windows-1252, which most legacy feeds without a declaration use. No characters are dropped.
    """
    for encoding in [
        *_sniff_encodings(data),
        "utf-8",
        *_declared_encodings(data, content_type),
    ]:
        with suppress(UnicodeError):
            return data.decode(encoding)
    return data.decode("windows-1252", "replace")


def decode_response(data: bytes, content_type: str | None) -> str | None:
    """Decode using XML-over-HTTP rules (declared encodings before UTF-8); return None on failure.

    Strips the byte order mark, leading whitespace and any truncated final character.
    """
    without_bom = data.removeprefix(
        next(filter(data.startswith, _BYTE_ORDER_MARKS), b"")
    )
    declared = _declared_encodings(without_bom, content_type)
    for encoding in [*_sniff_encodings(data), *declared, "utf-8", "windows-1252"]:
        with suppress(UnicodeError):
            return (
                codecs.getincrementaldecoder(encoding)()
                .decode(without_bom)
                .lstrip(" \t\r\n")
            )
    return None


def parse_tree(
    text: str, namespaces: bool = False
) -> tuple[Element | None, int | None]:
    """Parse XML and return the root (None if malformed) and its start offset (None if not found).

    Declared entities are expanded up to the parser's amplification limit. External entities are
    never loaded and produce no text. With ``namespaces``, names are ``<namespace>}<local name>``.
    """
    parser, builder = (
        expat.ParserCreate("utf-8", "}" if namespaces else None),
        TreeBuilder(),
    )
    data, root_start = text.encode(), None

    def handle_root_start(name: str, attributes: dict[str, str]) -> None:
        nonlocal root_start
        root_start = len(data[: parser.CurrentByteIndex].decode())
        parser.StartElementHandler = builder.start
        builder.start(name, attributes)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_root_start,
        builder.end,
    )
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return None, root_start
    return builder.close(), root_start


def plain_markup(text: str) -> str:
    """Expand a feed's entities and flatten each item field to plain text.

    Malformed XML is returned unchanged.
    """
    root, _start = parse_tree(text)
    if root is None:
        return text
    for child in root:
        is_item = child.tag.rpartition(":")[2] in ("item", "entry")
        for field in child if is_item else (field for item in child for field in item):
            field.text, field[:] = "".join(field.itertext()), []
    return tostring(root, "unicode").replace("\r", "&#13;")


def mend_markup(text: str) -> str:
    """Repair common XML errors: leading text, control characters, bare ``&`` and HTML entities."""

    def escape(match: re.Match) -> str:
        entity = match[1] or ""
        if match[0].startswith("<") or entity in _XML_ENTITIES:
            return match[0]
        if entity in html5:
            return "".join(f"&#{ord(character)};" for character in html5[entity])
        return "&amp;" + entity

    _leading_text, bracket, markup = _FORBIDDEN_IN_XML.sub("", text).partition("<")
    return _CDATA_OR_AMPERSAND.sub(escape, bracket + markup)


def _sniff_encodings(data: bytes) -> list[str]:
    encodings_by_prefix = _BYTE_ORDER_MARKS | _UTF16_PREFIXES
    return [
        encoding
        for prefix, encoding in encodings_by_prefix.items()
        if data.startswith(prefix)
    ]


def _declared_encodings(data: bytes, content_type: str | None) -> list[str]:
    """Return the valid charsets from the Content-Type header and XML declaration, in that order."""
    header_match = _CHARSET_PARAMETER.search(content_type or "")
    xml_match = _DECLARED_ENCODING.match(data)
    codec_names = []
    for label in filter(
        None, [header_match and header_match[1], xml_match and xml_match[1].decode()]
    ):
        with suppress(LookupError, ValueError):
            codec_names.append(codecs.lookup(label).name)
    return list(filter(_CHARACTER_SET.fullmatch, codec_names))
