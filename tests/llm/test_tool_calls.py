"""All conversations and tools are synthetic test data."""

import json
import random
import re

from pyspark.sql.functions import lit, parse_json

from feedloom.llm.json_schema import find_schema_violations
from feedloom.llm.tool_calls import TOOL_CALLS, format_chats
from tests.helpers import evaluate, collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

PLAIN_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_TURNS_SCHEMA = (
    f"{PLAIN_TURNS_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string"
)
SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"], "maxLength": 40},
        "n": {"type": "integer", "minimum": 1},
        "x": {"type": "number", "enum": [1, 2.5]},
        "tags": {
            "maxItems": 2,
            "items": {"properties": {"on": {"const": True}}, "type": "object"},
        },
    },
}


def collect_formatted_chats(spark, rows, schema=TOOL_TURNS_SCHEMA):
    tools = [("find", json.dumps(SCHEMA)), ("free", None), ("free", None), (None, "{")]
    chats_df = format_chats(
        make_corpus(spark, rows, schema),
        make_corpus(spark, tools, "name string, parameters string"),
    )
    return collect_records(chats_df.orderBy("conv_id", "position"))


def canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_reports_schema_violations_at_every_nesting_level(spark):
    cases = {
        '{"q": "a", "n": 2.0, "x": 1, "tags": [{"on": true}]}': [],
        '{"q": null, "x": 2.50}': [],
        '{"q": 7, "n": "3"}': ["$.n:type", "$.q:type"],
        '{"n": 0.5, "other": 1}': [
            "$.n:minimum",
            "$.n:type",
            "$.other:unexpected",
            "$.q:required",
        ],
        '{"q": "", "tags": [1, {}, {"on": 1}]}': [
            "$.tags:maxItems",
            "$.tags[0]:type",
            "$.tags[2].on:const",
        ],
        json.dumps({"q": "😀" * 41, "x": 3}): ["$.q:maxLength", "$.x:enum"],
        "[]": ["$:type"],
        "null": ["$:type"],
        None: [],
    }
    schema = parse_json(lit(json.dumps(SCHEMA)))
    violations = evaluate(
        spark, lambda text: find_schema_violations(parse_json(text), schema), cases
    )
    assert dict(zip(cases, violations)) == cases


def test_calls_and_results_are_topologically_sorted(spark, without_broadcast):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 400, 10):
        conv_id, call_ids = rng.choice([None, 1, 1, turn + 2]), [
            f"c{turn + i}" for i in range(6)
        ]
        dependencies |= {
            call_id: rng.sample(call_ids[:i], min(i, 2))
            for i, call_id in enumerate(call_ids)
        }
        calls = [
            (
                call_id,
                "free",
                json.dumps(
                    {
                        "z": [f"${{{dep_id}}}" for dep_id in dependencies[call_id]],
                        "a": "é",
                    }
                ),
            )
            for call_id in rng.sample(call_ids, 6)
        ]
        rows += [(conv_id, turn, "assistant", None, calls, None)]
        rows += [(conv_id, turn + 1, "user", "and?", [], None)]
        rows += [
            (conv_id, turn + rng.randint(-5, 25), "tool", "ok", None, call_id)
            for call_id in call_ids
        ]
    actual = collect_formatted_chats(spark, rows + rows[:20])

    assert len(actual) == len(rows) and not any(row["problems"] for row in actual)
    for conv_id in {row["conv_id"] for row in actual}:
        positions = [row["position"] for row in actual if row["conv_id"] == conv_id]
        assert positions == list(range(len(positions)))
    messages = [json.loads(row["message"]) for row in actual]
    assert [row["message"] for row in actual] == list(map(canonical, messages))
    for start in range(0, len(messages), 8):
        assistant_message, *results, user_message = messages[start : start + 8]
        call_order = [call["id"] for call in assistant_message["tool_calls"]]
        assert all(
            set(dependencies[call_id]) <= set(call_order[:i])
            for i, call_id in enumerate(call_order)
        )
        assert [
            result["tool_call_id"] for result in results if result["name"] == "free"
        ] == call_order
        assert user_message == {"content": "and?", "role": "user"}


def test_reports_validation_errors_without_dropping_turns(spark):
    calls = [
        ("a", "find", '{"q": "${b}"}'),
        ("b", "find", '{"q": "${a}"}'),
        ("c", "other", '"${later} ${nowhere}"'),
        ("d", "find", '{"q":'),
        ("d", "find", "{}"),
        (None, None, None),
        None,
    ]
    result_turns = enumerate(["a", "b", "c", "c", "x", None], start=1)
    rows = [(1, 0, "assistant", "", calls, None)]
    rows += [(1, turn, "tool", "ok", None, call_id) for turn, call_id in result_turns]
    rows += [(1, 9, "assistant", "", [("later", "free", '"${a}"')], None)]
    problems = {
        row["turn"]: row["problems"] for row in collect_formatted_chats(spark, rows)
    }
    assert set(problems.pop(0)) == {
        *["a:cycle", "b:cycle", "c:unknown_tool", "c:unknown_reference"],
        *["d:duplicate_id", "d:invalid_json", "d:$.q:required", "d:unanswered"],
        *["missing_id", "unknown_tool", "invalid_json", "unanswered"],
    }
    assert problems == {
        **{1: [], 2: [], 3: [], 4: ["c:duplicate_result"], 5: ["x:orphan_result"]},
        **{6: ["missing_id", "orphan_result"], 9: ["later:unanswered"]},
    }


def test_plain_conversations_with_nulls_and_ties(spark):
    actual = collect_formatted_chats(
        spark, [(1, None, None, text) for text in EDGE_CASE_TEXTS], PLAIN_TURNS_SCHEMA
    )
    assert [row["position"] for row in actual] == list(range(len(EDGE_CASE_TEXTS)))
    messages = [json.loads(row["message"]) for row in actual]
    assert all({"content": text, "role": None} in messages for text in EDGE_CASE_TEXTS)


def test_text_is_not_materialized_and_is_shuffled_once(
    spark, without_broadcast, tmp_path, capsys
):
    rows = [(i % 3, i, "user", f"remark {i}") for i in range(20)]
    make_corpus(spark, rows * 2, PLAIN_TURNS_SCHEMA).write.parquet(
        str(tmp_path / "turns")
    )
    tools_df = make_corpus(spark, [], "name string, parameters string")
    chats_df = format_chats(spark.read.parquet(str(tmp_path / "turns")), tools_df)

    intermediate_files = [
        path for path in chats_df.inputFiles() if "/turns/" not in path
    ]
    assert "remark" not in str(spark.read.parquet(*intermediate_files).collect())
    chats_df.explain()
    # Expect two shuffles: one for the message text and one for the message positions.
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 2
    assert chats_df.count() == len(rows)


def test_empty_input(spark):
    assert collect_formatted_chats(spark, []) == []
