"""Tests for JSON Schema validation. All schemas and values are synthetic."""

import json

import pytest
from pyspark.sql.functions import parse_json

from feedloom.llm.json_schema import find_schema_violations
from tests.helpers import evaluate

TREE_SCHEMA = {
    "$ref": "#/$defs/node",
    "$defs": {
        "node": {
            "required": ["size"],
            "properties": {
                "size": {"$ref": "#/definitions/size"},
                "parts": {"items": {"$ref": "#/$defs/node"}},
            },
        }
    },
    "definitions": {"size": {"type": "integer"}},
}
NESTED_LISTS_SCHEMA = {"type": "array", "items": {"$ref": "#"}}
EXCLUSIVE_RANGE_SCHEMA = {"items": {"exclusiveMinimum": 0, "exclusiveMaximum": 1}}
BOOLEAN_EXCLUSIVE_RANGE_SCHEMA = {
    "items": {
        "minimum": 5,
        "exclusiveMinimum": True,
        "maximum": 7,
        "exclusiveMaximum": False,
    }
}
CASES = [
    (TREE_SCHEMA, {"size": 1, "parts": [{"size": 2}]}, []),
    (
        TREE_SCHEMA,
        {"size": 1, "parts": [{"parts": [{"size": "2"}]}]},
        ["$.parts[0].parts[0].size:type", "$.parts[0].size:required"],
    ),
    (
        NESTED_LISTS_SCHEMA,
        json.loads("[" * 30 + "1" + "]" * 30),
        ["$" + "[0]" * 30 + ":type"],
    ),
    ({"$ref": "#/$defs/absent"}, 1, ["$:$ref"]),
    ({"$ref": "#"}, [1], ["$:$ref"]),
    ({"properties": {"$ref": {"type": "string"}}}, {"$ref": "a"}, []),
    (
        EXCLUSIVE_RANGE_SCHEMA,
        [0, 0.5, 1, "0"],
        ["$[0]:exclusiveMinimum", "$[2]:exclusiveMaximum"],
    ),
    (BOOLEAN_EXCLUSIVE_RANGE_SCHEMA, [5, 6, 7], ["$[0]:exclusiveMinimum"]),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}], ["$:uniqueItems"]),
    ({"uniqueItems": True}, [1, "1", True, None], []),
    ({"uniqueItems": False}, [1, 1], []),
]

NULLABLE_STRING_SCHEMA = {
    "anyOf": [{"type": "string", "minLength": 2}, {"type": "null"}]
}
ONE_OF_SCHEMA = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
REF_CHAIN_SCHEMA = {
    "$ref": "#/$defs/a",
    "maximum": 1,
    "$defs": {"a": {"$ref": "#/$defs/b"}, "b": NULLABLE_STRING_SCHEMA},
}
# Two branches recurse, so 40 nesting levels give 2**40 possible validation paths.
RECURSIVE_ANY_OF_SCHEMA = {
    "anyOf": [
        {"type": "integer"},
        NESTED_LISTS_SCHEMA,
        {**NESTED_LISTS_SCHEMA, "minItems": 1},
    ]
}
COMBINATOR_CASES = [
    (
        {"items": NULLABLE_STRING_SCHEMA},
        ["ab", None, "a", 1, "a"],
        ["$[2]:anyOf", "$[3]:anyOf", "$[4]:anyOf"],
    ),
    ({"items": ONE_OF_SCHEMA}, [1, 2.5, 3, 1.5], ["$[2]:oneOf", "$[3]:oneOf"]),
    ({"items": {"not": ONE_OF_SCHEMA}}, [1, 3], ["$[0]:not"]),
    ({"oneOf": [True, True]}, 1, ["$:oneOf"]),
    ({"oneOf": [False, {}]}, None, []),
    (
        {"anyOf": [{"properties": {"a": NULLABLE_STRING_SCHEMA}}, {"required": ["b"]}]},
        {"a": 1},
        ["$:anyOf"],
    ),
    (
        {"anyOf": [{"properties": {"a": NULLABLE_STRING_SCHEMA}}, {"required": ["b"]}]},
        {"a": 1, "b": 1},
        [],
    ),
    (
        {"allOf": [{"const": 2}, {"allOf": [{"const": 3}, NULLABLE_STRING_SCHEMA]}]},
        1,
        ["$:anyOf", "$:const"],
    ),
    (REF_CHAIN_SCHEMA, 2, ["$:anyOf", "$:maximum"]),
    ({"anyOf": [{"$ref": "#"}]}, 1, ["$:anyOf"]),
    (RECURSIVE_ANY_OF_SCHEMA, json.loads("[" * 40 + "1" + "]" * 40), []),
    (RECURSIVE_ANY_OF_SCHEMA, json.loads("[" * 40 + "1.5" + "]" * 40), ["$:anyOf"]),
    ({"anyOf": "nonsense", "oneOf": [], "allOf": 3}, 1, []),
]
CONSTRAINT_CASES = [
    ({"items": {"pattern": "^[A-Z]{2}$"}}, ["DE", "DEU", 1], ["$[1]:pattern"]),
    ({"pattern": "b+$"}, "a" * 100_000 + "b", []),
    ({"pattern": "("}, "(", ["$:pattern"]),
    ({"items": {"multipleOf": 0.1}}, [0.3, 0.35, 7], ["$[1]:multipleOf"]),
    ({"multipleOf": 2}, 2.0**100, []),
    ({"multipleOf": 0}, 1, []),
    ({"minProperties": 1}, {}, ["$:minProperties"]),
    ({"maxProperties": 1}, {"a": 1, "b": None}, ["$:maxProperties"]),
    (
        {"prefixItems": [{"type": "null"}], "items": False},
        [1, 2],
        ["$[0]:type", "$[1]:unexpected"],
    ),
    ({"items": [{"type": "null"}]}, [1, 2], ["$[0]:type"]),
    ({"items": {"contains": {}}, "title": "a note"}, [[]], ["$[0]:unchecked"]),
]


@pytest.mark.parametrize(
    "cases",
    [CASES, COMBINATOR_CASES, CONSTRAINT_CASES],
    ids=["references", "choices", "limits"],
)
def test_reports_each_schema_violation(spark, cases):
    def validate(json_col):
        pair = parse_json(json_col).cast("array<variant>")
        return find_schema_violations(pair[1], pair[0])

    violations = evaluate(
        spark, validate, [json.dumps([schema, value]) for schema, value, _ in cases]
    )
    assert list(violations) == [expected for _schema, _value, expected in cases]
