"""Tests for column selection, normalization and flattening. The malformed JSON is synthetic."""

import pytest

from feedloom.operators import reshape
from feedloom.operators.reshape import ColumnSpec
from tests.helpers import collect_records, collect_row_counts

NESTED_SCHEMA = (
    "id string, m struct<a: string, tags: array<string>, b: struct<c: int>>, m_a string"
)


@pytest.fixture
def nested(spark):
    return spark.createDataFrame(
        [("é", ("1", ["y", "x"], (2,)), "own"), ("", None, "own")], NESTED_SCHEMA
    )


def test_keep_orders_columns_and_fills_missing_with_null(nested):
    selected_df = reshape.keep(nested, ["link", "id", "id", "ID.x"])
    assert selected_df.dtypes == [
        ("link", "string"),
        ("id", "string"),
        ("ID.x", "string"),
    ]
    assert set(collect_row_counts(selected_df)) == {(None, "é", None), (None, "", None)}


def test_normalize_converts_only_missing_and_empty_values_to_null(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("Café",)], "title string")
    normalized = reshape.normalize(df, ["title", "absent"]).collect()
    assert normalized == [(None, None), (None, None), (" ", None), ("Cafe", None)]


def test_expand_keeps_parent_struct_and_overwrites_colliding_columns(nested):
    populated, empty = collect_records(reshape.expand(nested, ["m"]))
    assert (
        populated["m"]["a"],
        populated["m_a"],
        populated["m_tags"],
        populated["m_b_c"],
    ) == ("1", "1", ["y", "x"], 2)
    assert empty == {"id": "", "m": None, "m_a": None, "m_tags": None, "m_b_c": None}
    assert "m.b.c" in reshape.expand(nested, ["m"], separator=".").columns


def test_rejects_wrong_types_and_missing_columns(nested):
    with pytest.raises(TypeError, match="Only text"):
        reshape.normalize(nested, ["m"])
    with pytest.raises(TypeError, match="Only a struct"):
        reshape.expand(nested, ["id"])
    with pytest.raises(ValueError, match="absent"):
        reshape.expand(nested, ["absent"])


def test_column_spec_deduplicates_output_columns(nested):
    spec = ColumnSpec(keep=["id", "m_a"], normalize=["id"], expand=["m"])
    result_df = spec.apply(nested)
    assert (
        result_df.columns
        == spec.fields(nested.schema)
        == ["id", "m_a", "m_tags", "m_b_c"]
    )
    assert result_df.collect() == [("e", "1", ["y", "x"], 2), (None, None, None, None)]


def test_flatten_dynamic_column_handles_json(spark):
    text = (
        '{"a_b":1,"a":{"b":1.50,"B":null,"e":{}},'
        '"l":[ {"k" : "] x"}, [1e3] ],"\\u00e9":"\\"","t":true}'
    )
    df = spark.createDataFrame([(text,), ("[1]",), ('{"a":1} x',), (None,)], "x string")
    assert sorted(
        collect_row_counts(reshape.flatten_dynamic_column(df, "x")).elements()
    ) == [
        ("x_a_B", "null", None),
        ("x_a_b", "number", "1.50"),
        ("x_l", "array", '[{"k":"] x"},[1e3]]'),
        ("x_t", "boolean", "true"),
        ("x_é", "string", '"'),
    ]


def test_flatten_dynamic_column_has_no_depth_limit(spark):
    df = spark.createDataFrame([('{"a":' * 3000 + "1" + "}" * 3000,)], "x string")
    assert reshape.flatten_dynamic_column(df, "x").collect() == [
        ("x" + "_a" * 3000, "number", "1")
    ]


def test_flatten_dynamic_column_handles_maps(spark):
    df = spark.createDataFrame([({"a": {"b": 1}},)], "x map<string, map<string, int>>")
    assert reshape.flatten_dynamic_column(df, "x").collect() == [
        ("x_a_b", "number", "1")
    ]
