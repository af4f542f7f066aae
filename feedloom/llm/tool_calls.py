"""Format chat logs for training: link tool calls to their results, then validate and order them.

The output has one row per message rather than per conversation, so arbitrarily long
conversations are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from feedloom.functions.binding import let
from feedloom.llm.json_schema import find_schema_violations
from feedloom.operators import ordered
from feedloom.operators.skew import salted_join
from feedloom.workspace import materialize, scratch

TOOL_CALLS = "array<struct<id string, name string, arguments string>>"
# Arguments reference another call's result with the ``${id}`` syntax.
_REFERENCE = r"\$\{([^{}\"]+)\}"


def format_chats(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Deduplicate, validate, order and serialize chat messages, returning one row per message.

    The output has ``conv_id``, ``position``, ``turn``, ``role``, ``message`` and ``problems``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn that calls tools lists them
    in ``tool_calls``, and one with role ``tool`` responds to the call in ``tool_call_id``; both
    columns are optional. ``tools`` has each tool's ``name`` and ``parameters`` (a JSON Schema).

    ``position`` is zero-based and follows turn order, except that tool results directly follow the
    calling message. Calls, and therefore their results, are sorted after their dependencies and
    otherwise keep their order. ``message`` is canonical JSON: keys sorted recursively, no extra
    whitespace, and arguments as an object.

    Invalid messages are kept, with errors listed in ``problems`` as ``<call id>:<error>``:
    ``missing_id``, ``duplicate_id``, ``unknown_tool``, ``invalid_json``, a schema violation,
    ``unknown_reference``, ``cycle``, ``unanswered``, ``orphan_result`` or ``duplicate_result``.

    Duplicate rows are dropped. Ties on ``turn`` are broken by content hash, and null turns sort
    first. Rows with a null ``conv_id`` form one conversation. Null text and role are serialized
    as null. If a tool has multiple schemas, the lexicographically greatest is used.

    ``turns`` is scanned twice. Links and positions are computed on keys, so the text is never
    materialized and is shuffled only once, for both deduplication and the join with positions.
    """
    messages = _build_messages(turns)
    positioned = _deduplicate_messages(messages).join(
        _compute_message_layout(messages, tools), "message_key"
    )
    return positioned.select(
        "message_key.conv_id",
        "position",
        "message_key.place.turn",
        "role",
        _canonical_message().alias("message"),
        "problems",
    )


def _compute_message_layout(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Materialize ``position``, ``problems`` and ``tool`` (results only) per ``message_key``."""
    sort_key = col("message_key.place")
    slot = coalesce("asked_at", struct(sort_key, lit(-1).alias("rank"))).alias("slot")
    with scratch(messages.sparkSession) as store:
        metadata = store(_deduplicate_messages(messages.drop("text")))
        validated = _validate_call_mentions(
            store(_extract_call_mentions(metadata, tools)),
            metadata.select("message_key"),
        )
        slots = store(validated.select("message_key.*", slot, "tool", "problems"))
        positioned = ordered.with_running_aggregates(
            slots, ["conv_id"], ["slot", "place"], position=ordered.total(lit(1))
        )
        key = struct("conv_id", "place").alias("message_key")
        return materialize(positioned.select(key, "position", "tool", "problems"))


def _build_messages(turns: DataFrame) -> DataFrame:
    def normalize_call(call: Column) -> Column:
        return struct(
            *(call[field].alias(field) for field in ("id", "name", "arguments"))
        )

    columns = turns.columns
    calls = (
        transform(array_compact("tool_calls"), normalize_call)
        if "tool_calls" in columns
        else None
    )
    tool_call_id = col("tool_call_id") if "tool_call_id" in columns else None
    content = {
        "role": col("role").cast("string"),
        "text": col("text").cast("string"),
        "calls": lit(calls).cast(TOOL_CALLS),
        "answers": lit(tool_call_id).cast("string"),
    }
    rows = turns.select(
        "conv_id", "turn", *(value.alias(name) for name, value in content.items())
    )
    sort_key = struct("turn", xxhash64(to_json(struct(*content))).alias("content"))
    keyed = rows.select(
        struct("conv_id", sort_key.alias("place")).alias("message_key"), *content
    )
    # Materialized keys have nullable fields. Casting at join time would add an extra shuffle.
    nullable_key_type = keyed.schema["message_key"].dataType.toNullable()
    return keyed.withColumn("message_key", col("message_key").cast(nullable_key_type))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages and sort each message's tool calls in dependency order."""
    deduplicated = messages.dropDuplicates(["message_key"])
    return deduplicated.withColumn("calls", _sort_calls_topologically(col("calls")))


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm.

    Calls blocked by a dependency cycle come last and are flagged as ``stuck``.
    """

    def with_dependencies(call: Column) -> Column:
        referenced_ids = regexp_extract_all(
            coalesce(call["arguments"], lit("")), lit(_REFERENCE)
        )
        return call.withField("needs", array_distinct(referenced_ids))

    def schedule_ready_calls(state: Column, _call: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["needs"], pending_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return struct(
                concat(state["placed"], ready).alias("placed"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
                (size(ready) > 0).alias("moving"),
            )

        pending_ids = array_compact(state["waiting"]["id"])
        return when(state["moving"], let(pending_ids, split_pending)).otherwise(state)

    def finish(state: Column) -> Column:
        return concat(
            transform(
                state["placed"], lambda call: call.withField("stuck", lit(False))
            ),
            transform(
                state["waiting"], lambda call: call.withField("stuck", lit(True))
            ),
        )

    pending = transform(calls, with_dependencies)
    empty = F.slice(pending, 1, 0)
    initial_state = struct(
        empty.alias("placed"), pending.alias("waiting"), lit(True).alias("moving")
    )
    return aggregate(calls, initial_state, schedule_ready_calls, finish)


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call, replacing its arguments with validation errors in ``faults``."""
    schemas = tools.groupBy(col("name").cast("string")).agg(
        coalesce(F.max("parameters"), lit("{}")).alias("parameters")
    )
    calls = messages.select("message_key", posexplode("calls").alias("rank", "call"))
    calls = salted_join(
        calls.select("message_key", "rank", "call.*"), schemas, ["name"], "left"
    )
    arguments = try_parse_json("arguments")
    failed_checks = _failed_check_names(
        unknown_tool=col("parameters").isNull(),
        invalid_json=arguments.isNull(),
        cycle=col("stuck"),
    )
    errors = concat(
        failed_checks, find_schema_violations(arguments, try_parse_json("parameters"))
    )
    return calls.select(
        "message_key", "rank", "id", "name", "needs", errors.alias("faults")
    )


def _failed_check_names(**checks: Column) -> Column:
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def _extract_call_mentions(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per ``call``, ``result`` and ``reference``, with its target ``call_key``."""
    calls = _validate_calls(messages, tools)
    results = messages.filter("role = 'tool'").select(
        "message_key", col("answers").alias("id")
    )
    mention_dfs = [
        calls.drop("needs").withColumns({"kind": lit("call"), "named": col("id")}),
        results.withColumns({"kind": lit("result"), "named": col("id")}),
        calls.select(
            "message_key",
            "id",
            lit("reference").alias("kind"),
            explode("needs").alias("named"),
        ),
    ]
    mentions = (
        mention_dfs[0]
        .unionByName(mention_dfs[1], True)
        .unionByName(mention_dfs[2], True)
    )
    return mentions.withColumn("call_key", struct("message_key.conv_id", "named")).drop(
        "named"
    )


def _validate_call_mentions(mentions: DataFrame, message_keys: DataFrame) -> DataFrame:
    """Return each message's ``problems``, plus ``tool`` and ``asked_at`` for tool results."""
    is_call, is_result, is_reference = (
        col("kind") == k for k in ("call", "result", "reference")
    )
    sort_key = col("message_key.place")
    first_call = col("first_call")
    links = (
        mentions.filter(col("id").isNotNull() & ~is_reference)
        .groupBy("call_key")
        .agg(
            F.min(when(is_call, struct(sort_key, "rank", "name"))).alias("first_call"),
            F.min(when(is_result, sort_key)).alias("first_result"),
            count_if(is_call).alias("n_calls"),
        )
    )
    joined = salted_join(mentions, links.hint("shuffle_hash"), ["call_key"], "left")
    failed_checks = _failed_check_names(
        missing_id=col("id").isNull(),
        duplicate_id=is_call & (col("n_calls") > 1),
        unanswered=is_call & col("first_result").isNull(),
        unknown_reference=is_reference
        & (first_call.isNull() | (first_call["place"] > sort_key)),
        orphan_result=is_result & first_call.isNull(),
        duplicate_result=is_result & (sort_key > col("first_result")),
    )
    errors = concat(failed_checks, coalesce("faults", array()))
    validated = joined.select(
        "message_key",
        transform(errors, lambda error: concat_ws(":", "id", error)).alias("problems"),
        when(is_result, first_call).alias("asked"),
    )
    all_messages = validated.unionByName(message_keys, allowMissingColumns=True)
    return all_messages.groupBy("message_key").agg(
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        F.max("asked").dropFields("name").alias("asked_at"),
        F.max("asked")["name"].alias("tool"),
    )


def _canonical_message() -> Column:
    """Serialize a message as canonical JSON, relying on the variant type to sort object keys."""

    def canonicalize_call(call: Column) -> Column:
        raw_arguments = call["arguments"].cast("variant")
        arguments = coalesce(try_parse_json(call["arguments"]), raw_arguments)
        return struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    def or_json_null(col_name: str) -> Column:
        return coalesce(col(col_name).cast("variant"), parse_json(lit("null")))

    message = struct(
        or_json_null("text").alias("content"),
        col("tool").alias("name"),
        or_json_null("role").alias("role"),
        col("answers").alias("tool_call_id"),
        when(size("calls") > 0, transform("calls", canonicalize_call)).alias(
            "tool_calls"
        ),
    )
    return to_json(message, {"ignoreNullFields": "true"})
