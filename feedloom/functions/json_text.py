"""Strict JSON parsing and serialization using Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from feedloom.functions.binding import let
from feedloom.schemas import quoted, text_schema

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_NUMBER = rf'\G((?:"{_STRING_CONTENT}"|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
# Matches Spark's output for JSON numbers that it reformats, such as 1.50, 1e3, 1e999 and -0.
_REFORMATTED_NUMBER = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"|0)\z'
# The parser has a fixed length limit for names but none for values, so a member with a long name
# is encoded as two members: one whose value is the name, followed by one with the original value.
_MAX_NAME_LENGTH = 40_000
_NAME_MEMBER = "long name"
_VALUE_MEMBER = "its value"
_UP_TO_NEXT_LONG_NAME = (
    rf'\G((?:[^"]++|"{_STRING_CONTENT}"(?!\s*+:)|"(?:[^"\\]|\\.){{0,{_MAX_NAME_LENGTH}}}+")*+)'
    rf'("{_STRING_CONTENT}")'
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def to_json_object(fields: Sequence[str]) -> Column:
    """Serialize the given columns as one JSON object, including null fields."""
    return to_json(struct(*map(quoted, fields)), {"ignoreNullFields": "false"})


def parse_json_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless the text is exactly one JSON object.

    Keys are case-sensitive and duplicate keys keep the last value. Strings are unescaped,
    and arrays and objects become compact JSON. Numbers are preserved verbatim at any depth.
    """
    schema = text_schema(fields)
    parsed = _parse_single_value(
        text,
        f"struct<{schema}>",
        f'{{"{fields[0]}":%d}}',
        lambda sentinel: sentinel[fields[0]],
    )
    # Evaluated only for the rare field that needs it: the ids 1.1 and 1.10 must remain distinct.
    tagged_schema = text_schema(f"s{field}" for field in fields)
    tagged = from_json(
        _encode_long_names(_encode_scalars(text)), tagged_schema, _STRICT_JSON_OPTIONS
    )

    def decode_tagged(value: Column) -> Column:
        is_nested = value.startswith("[") | value.startswith("{")
        return when(is_nested, _decode_nested_json(value)).otherwise(
            substr(value, lit(2))
        )

    def extract_field(record: Column, field: str) -> Column:
        value = record[field]
        # The comparison short-circuits the regex for ordinary text, which sorts after digits.
        maybe_reformatted = (value < "A") & value.rlike(_REFORMATTED_NUMBER)
        needs_reparse = (
            maybe_reformatted | value.startswith("[") | value.startswith("{")
        )
        return (
            when(needs_reparse, let(tagged[f"s{field}"], decode_tagged))
            .otherwise(value)
            .alias(field)
        )

    return let(
        parsed,
        lambda record: when(
            record.isNotNull(), struct(*[extract_field(record, f) for f in fields])
        ),
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    parsed = _parse_single_value(
        text, "struct<n: string>", '{"n":%d}', lambda sentinel: sentinel["n"]
    )
    return parsed.isNotNull()


def parse_json_string(text: Column) -> Column:
    """Parse text that is exactly one JSON string, returning null for any other input."""
    return when(
        text.rlike(r'\A\s*"'),
        _parse_single_value(text, "string", "%d", lambda sentinel: sentinel),
    )


def array_objects(text: Column) -> Column:
    """Parse exactly one JSON array into a JSON string per object, with null for other elements."""

    def parse_elements(array: Column) -> Column:
        return _parse_single_value(
            array, "array<string>", "[%d]", lambda sentinel: get(sentinel, 0)
        )

    def decode_object(element: Column) -> Column:
        return when(element.startswith("{"), _decode_nested_json(element))

    is_array = text.rlike(r"\A\s*\[") & parse_elements(text).isNotNull()
    return when(
        is_array, transform(parse_elements(_encode_scalars(text)), decode_object)
    )


def member_types(text: Column) -> Column:
    """Return ``(name, json_type)`` for each top-level object member, keeping the last duplicate."""
    parsed = from_json(
        _encode_long_names(_tag_strings(text)),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )

    def describe_entries(entries: Column) -> Column:
        def describe_entry(entry: Column, index: Column) -> Column:
            name = when(entry["key"] == _VALUE_MEMBER, get(entries, index - 1)["value"])
            member = struct(
                substr(name.otherwise(entry["key"]), lit(2)).alias("name"),
                _type_of_tagged(entry["value"]).alias("json_type"),
            )
            return when(entry["key"] != _NAME_MEMBER, member)

        return array_compact(transform(entries, describe_entry))

    all_members = let(map_entries(parsed), describe_entries)

    def deduplicate_by_name(members: Column) -> Column:
        names = members["name"]

        def is_last_occurrence(member: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(names, index + 2, size(names)), member["name"]
            )

        deduplicated = F.filter(members, is_last_occurrence)
        return when(size(array_distinct(names)) == size(names), members).otherwise(
            deduplicated
        )

    return when(is_object(text), let(all_members, deduplicate_by_name))


def _parse_single_value(
    text: Column,
    data_type: str,
    sentinel_template: str,
    read_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value, returning null if it is invalid or has trailing content.

    ``from_json`` stops after the first value and ignores the rest. To detect that, the text is
    wrapped in an array and followed by a sentinel: ``sentinel_template`` with ``%d`` replaced by
    the text's hash. The text is accepted only if the sentinel is the second and last element.
    """
    checksum = xxhash64(text).cast("string")
    prefix, _, suffix = f",{sentinel_template}]}}".rpartition("%d")
    value = _encode_long_names(text)
    wrapped = concat(lit('{"list":['), value, lit(prefix), checksum, lit(suffix))

    def unwrap_value(parsed: Column) -> Column:
        values = parsed["list"]
        ends_with_sentinel = (size(values) == 2) & (
            read_sentinel(get(values, 1)) == checksum
        )
        return when(parsed["unparsed"].isNull() & ends_with_sentinel, get(values, 0))

    schema = f"list array<{data_type}>, unparsed string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_value)


def _encode_long_names(text: Column) -> Column:
    replacement = f'$1"{_NAME_MEMBER}":$2,"{_VALUE_MEMBER}"'
    encoded = regexp_replace(text, _UP_TO_NEXT_LONG_NAME, replacement)
    return when(octet_length(text) > _MAX_NAME_LENGTH, encoded).otherwise(text)


def _encode_scalars(text: Column) -> Column:
    """Tag strings and encode numbers as ``"n..."``, since Spark reserializes nested values."""
    return regexp_replace(_tag_strings(text), _UP_TO_NEXT_NUMBER, '$1"n$2"')


def _decode_nested_json(encoded: Column) -> Column:
    long_name_pattern = (
        f'(?<=[{{,])"{_NAME_MEMBER}":("{_STRING_CONTENT}"),"{_VALUE_MEMBER}"'
    )
    scalar_pattern = f'"n([^"]*+)"|(")s({_STRING_CONTENT}")'
    return regexp_replace(
        regexp_replace(encoded, long_name_pattern, "$1"), scalar_pattern, "$1$2$3"
    )


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string with ``s`` so ``"7"`` and ``7`` stay distinct when read as text."""
    return regexp_replace(text, f'"({_STRING_CONTENT}"?)', '"s$1')


def _type_of_tagged(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
