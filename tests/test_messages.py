"""Tests for message encoding and decoding. All malformed payloads are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.functions import json_text
from feedloom.operators.messages import decode, encode, unwrap_messages
from feedloom.schemas import ARTICLE_FIELDS, ARTICLES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    evaluate,
    physical_plan,
    collect_records,
    collect_row_counts,
)


def make_messages(spark, values):
    payloads = [
        (value.encode() if isinstance(value, str) else value) for value in values
    ]
    return spark.createDataFrame(list(enumerate(payloads)), "n int, msg_value binary")


def decode_values(spark, values, *columns):
    rows = decode(make_messages(spark, values)).orderBy("n").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_decode_accepts_only_a_single_strict_json_object(spark):
    malformed = [
        *[
            '{"id":"a"',
            '{"id":"a"} x',
            '{"id":"a"}{}',
            '{"id":"a"},{}',
            '{"id":"a"},{}]}',
        ],
        *[
            "{'id':'a'}",
            '{"id":"a",}',
            '{"id":"a","x":NaN}',
            '{"id":"a\tb"}',
            '{"id":"a","x":01}',
        ],
        *[
            '[{"id":"a"}]',
            '"{}"',
            "null",
            "7",
            " ",
            '\ufeff{"id":"a"}',
            b'{"id":"\xff"}',
        ],
    ]
    assert decode_values(spark, malformed, "outcome", "id") == [
        ("malformed", None)
    ] * len(malformed)
    assert decode_values(spark, [None, "", " {}\r\n"], "outcome") == [
        "empty",
        "empty",
        "ok",
    ]


def test_decode_reads_fields_as_strings(spark):
    expected_ids = {
        '{"id":" 007\\n\\u00e9"}': " 007\né",
        '{"ID":"a"}': None,
        '{"x":{"id":"a"}}': None,
        '{"id":"a","id":"b"}': "b",
        '{"id":"a","id":null}': None,
        '{"\\u0069d":"a"}': "a",
        '{"id":7}': "7",
        '{"x":"\\" 5","id":1.10}': "1.10",
        '{"id":12345678.5}': "12345678.5",
        '{"id":1e999}': "1e999",
        '{"id":-0}': "-0",
        '{"id":"1.50"}': "1.50",
        '{"id":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"id":true}': "true",
        '{"id":{"a":[1,"x"]}}': '{"a":[1,"x"]}',
        '{"id":"a","unparsed":"x","list":1}': "a",
    }
    assert (
        dict(zip(expected_ids, decode_values(spark, expected_ids, "id")))
        == expected_ids
    )


def test_decode_preserves_nested_number_literals(spark):
    values = [
        "[1e3,12345678901234567890.123456789,1e999,-0]",
        '{"n1":"n2","s":[1.50,"\\"7"]}',
    ]
    payloads = [f'{{"id":{value}}}' for value in [*values, *map(json.dumps, values)]]
    assert decode_values(spark, payloads, "id") == values * 2


def test_long_field_names_are_supported(spark):
    name = 'n"é' * 20_000
    nested = brute_force.compact({name: [name, 1]})
    valid_json = f'{{{json.dumps(name)} :7,"id":"a","title":{nested}}}'
    payloads = [valid_json, valid_json[:-1], valid_json.replace(" :7", "")]
    assert decode_values(spark, payloads, "outcome", "id", "title") == [
        ("ok", "a", nested),
        *[("malformed", None, None)] * 2,
    ]
    [members] = evaluate(spark, json_text.member_types, [valid_json])
    expected = [(name, "number"), ("id", "string"), ("title", "object")]
    assert [tuple(member.values()) for member in members] == expected


def generate_corrupted_texts(valid_json):
    rng = random.Random(0)
    for _ in range(5000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0a'])
                + text[pos + rng.randrange(3) :]
            )
        yield text


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    valid_json = (
        '{"id":"a\\n","x":[1,{"y":null},-2.5e3,"\\u00e9"],"title":"t", "link":true}'
    )
    payloads = list(generate_corrupted_texts(valid_json))
    expected = [isinstance(brute_force.parse_json(text), dict) for text in payloads]
    assert [
        outcome == "ok" for outcome in decode_values(spark, payloads, "outcome")
    ] == expected
    assert evaluate(spark, json_text.is_object, payloads) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    articles=st.lists(st.tuples(*[st.none() | st.text()] * 5), min_size=20, max_size=30)
)
def test_encode_decode_round_trip(spark, articles):
    df = spark.createDataFrame(articles, ARTICLES)
    decoded_df = decode(encode(df).select("msg_value")).select(*ARTICLE_FIELDS)
    assert_same_rows(decoded_df, collect_records(df))


def test_encode_keeps_nulls_and_uses_first_field_as_key(spark):
    [message] = collect_records(
        encode(spark.createDataFrame([("é", None)], "v string, n string"), ["v", "n"])
    )
    assert message["msg_key"] == "é".encode()
    assert json.loads(message["msg_value"]) == {"v": "é", "n": None}


def test_decode_rejects_field_that_collides_with_message_column(spark):
    with pytest.raises(ValueError, match="msg_value"):
        decode(make_messages(spark, []), ["id", "msg_value"])


def test_filter_after_decode_does_not_reparse_json(spark):
    decoded_df = decode(make_messages(spark, ["{}"]))
    filtered_df = decoded_df.filter("id IS NOT NULL AND outcome = 'ok'")
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        decoded_df
    ).count("from_json")


def test_unwrap_goes_one_level_deep(spark):
    obj = '{"id":"a"}'
    payloads = [
        f'[7, {json.dumps(obj)}, [{obj}], {{}}, null, {obj}, {{"id":1.10}}]',
        " " + json.dumps(obj),
        *[
            obj,
            f"[{obj}] x",
            f"[{obj}",
            json.dumps(json.dumps(obj)),
            json.dumps(f"[{obj}]"),
        ],
        *[json.dumps(obj) + "x", json.dumps(obj + "x"), None, ""],
    ]
    unwrapped_df = unwrap_messages(make_messages(spark, payloads)).select(
        "n", "element_no", "id"
    )
    assert sorted(collect_row_counts(unwrapped_df)) == [
        (0, 5, "a"),
        (0, 6, "1.10"),
        (1, 0, "a"),
    ]


def test_only_strict_json_arrays_are_unwrapped(spark):
    payloads = list(
        generate_corrupted_texts(
            '[1, {"id":"a\\"", "n":-2.5e3}, "s", [{}], {"id":"n1"}]'
        )
    )
    for payload, objects in zip(
        payloads, evaluate(spark, json_text.array_objects, payloads)
    ):
        parsed = brute_force.parse_json(payload)
        if isinstance(parsed, list):
            expected = [
                element if isinstance(element, dict) else None for element in parsed
            ]
            assert [obj and json.loads(obj) for obj in objects] == expected
        else:
            assert objects is None, payload


def test_member_types(spark):
    text = (
        '{"a":"7","b":7,"c":"{}","d":{"x":1,"x":2},"e":[],"":"s","a":null,"\\"":false}'
    )
    members, non_object_result = evaluate(spark, json_text.member_types, [text, "[]"])
    assert [tuple(member.values()) for member in members] == [
        ("b", "number"),
        ("c", "string"),
        ("d", "object"),
        ("e", "array"),
        ("", "string"),
        ("a", "null"),
        ('"', "boolean"),
    ]
    assert non_object_result is None
