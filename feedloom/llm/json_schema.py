"""Check JSON values against JSON Schemas, both given as columns of variants.

These keywords are checked at any depth:

- any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref``
- numbers: ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum`` and ``multipleOf``
- strings: ``minLength``, ``maxLength`` and ``pattern``, read as a Java regular expression
- arrays: ``minItems``, ``maxItems``, ``uniqueItems``, ``prefixItems`` and ``items``
- objects: ``minProperties``, ``maxProperties``, ``required``, ``properties`` and
  ``additionalProperties``

A ``$ref`` names the root or an entry of its ``$defs`` or ``definitions``, and may be recursive. No
rule passes just because it cannot be checked: any other reference, a circle of references and an
invalid pattern count as broken, and the keywords in ``UNCHECKED`` are reported as ``unchecked``.

A *check* pairs a part of the value with a part of the schema, and leads to further checks. Each
alternative of a *choice* (``anyOf``, ``oneOf``, ``not``) is a *trial* of its own, whose faults are
not reported but decide the choice once all checks are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    rlike,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.functions.binding import let

UNSUPPORTED_KEYWORDS = """
    $dynamicRef additionalItems contains dependencies dependentRequired dependentSchemas if
    patternProperties propertyNames unevaluatedItems unevaluatedProperties
""".split()

_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"
_ERROR_TYPE = "struct<trial long, text string>"
_STATE_TYPE = f"""struct<
    checks array<struct<
        trial long, path string, value variant, schema variant, followed array<string>
    >>,
    faults array<{_ERROR_TYPE}>,
    choices array<array<struct<fault {_ERROR_TYPE}, fewest int, most int, trials array<string>>>>
>"""
_ROOT_BRANCH = 0


def find_schema_violations(value: Column, schema: Column) -> Column:
    """A sorted ``path:keyword`` for each rule that the value breaks; none if either is null."""
    whole = _make_check(lit(_ROOT_BRANCH), lit("$"), value, schema)
    reported = F.filter(
        let(whole, _collect_errors), lambda fault: fault["trial"] == _ROOT_BRANCH
    )
    return sort_array(array_distinct(reported["text"]))


def _collect_errors(whole: Column) -> Column:
    """Work through the checks breadth first, and then through the choices from the innermost."""
    root = whole["schema"]
    # A value cannot be nested more deeply than it has objects and arrays. On one level, no
    # reference is followed twice, so no part of the schema is met more than twice.
    levels = array_repeat(lit(0), _count_containers(whole["value"]) + 1)
    hops = array_repeat(lit(0), 2 * _count_containers(root) + 1)

    def if_open(progress: Column, further: Column) -> Column:
        return when(F.size(progress["checks"]) > 0, further).otherwise(progress)

    def hop(progress: Column, _hop: Column) -> Column:
        return if_open(progress, _run_pending_checks(progress, root))

    def descend(progress: Column, _level: Column) -> Column:
        return if_open(progress, aggregate(hops, progress, hop))

    def finish(progress: Column) -> Column:
        return aggregate(progress["choices"], progress["faults"], _evaluate_combinators)

    start = struct(F.filter(array(whole), _is_applicable), array(), array()).cast(
        _STATE_TYPE
    )
    return aggregate(levels, start, descend, finish)


def _count_containers(value: Column) -> Column:
    return zeroifnull(regexp_count(to_json(value), lit(r"[{\[]")))


def _run_pending_checks(progress: Column, root: Column) -> Column:
    """Do the open checks, and open those that they lead to."""

    def of_all(function: Callable[[Column], Column]) -> Column:
        return flatten(transform(progress["checks"], function))

    def with_choices(choices: Column) -> Column:
        # Equal trials are held once, so that recursive alternatives do not multiply.
        trials = transform(
            array_distinct(flatten(choices["trials"])), _initial_branch_check
        )
        further = of_all(
            lambda check: concat(
                _child_checks(check), _all_of_and_ref_checks(check, root)
            )
        )
        faults = of_all(lambda check: _local_errors(check, root))
        return struct(
            F.filter(concat(further, trials), _is_applicable).alias("checks"),
            concat(progress["faults"], faults).alias("faults"),
            concat(array(choices), progress["choices"]).alias("choices"),
        )

    return let(of_all(_build_combinators), with_choices)


def _make_check(
    trial: Column,
    path: Column,
    value: Column,
    schema: Column,
    followed: Column | None = None,
) -> Column:
    """``followed`` lists the references that led to ``schema`` since ``value`` was reached."""
    followed = array().cast("array<string>") if followed is None else followed
    parts = {
        "trial": trial,
        "path": path,
        "value": value,
        "schema": schema,
        "followed": followed,
    }
    return struct(*(part.alias(name) for name, part in parts.items()))


def _is_applicable(check: Column) -> Column:
    return check["value"].isNotNull() & check["schema"].isNotNull()


def _make_error(check: Column, ending: Column) -> Column:
    return struct(
        check["trial"].alias("trial"), concat(check["path"], ending).alias("text")
    )


def _get_keyword(check: Column, keyword: str, kind: str = "variant") -> Column:
    return try_variant_get(check["schema"], f"$.{keyword}", kind)


def _child_checks(check: Column) -> Column:
    """The checks of the value's members or elements."""

    def of_member(member: Column) -> Column:
        declared = try_element_at(
            _get_keyword(check, "properties", _MEMBERS), member["key"]
        )
        schema = coalesce(declared, _get_keyword(check, "additionalProperties"))
        path = concat_ws(".", check["path"], member["key"])
        return _make_check(check["trial"], path, member["value"], schema)

    def of_element(element: Column, n: Column) -> Column:
        # Older schemas list the leading elements under ``items``.
        leading = coalesce(
            *(_get_keyword(check, name, _ELEMENTS) for name in ("prefixItems", "items"))
        )
        schema = coalesce(get(leading, n), _get_keyword(check, "items"))
        path = concat(check["path"], lit("["), n.cast("string"), lit("]"))
        return _make_check(check["trial"], path, element, schema)

    return coalesce(
        transform(map_entries(check["value"].try_cast(_MEMBERS)), of_member),
        transform(check["value"].try_cast(_ELEMENTS), of_element),
        array(),
    )


def _all_of_and_ref_checks(check: Column, root: Column) -> Column:
    """The checks of the same value against the schemas of ``allOf`` and ``$ref``."""

    def against(schema: Column, followed: Column) -> Column:
        return _make_check(
            check["trial"], check["path"], check["value"], schema, followed
        )

    reference = _get_keyword(check, "$ref", "string")
    followed = check["followed"]
    listed = transform(
        _get_keyword(check, "allOf", _ELEMENTS), lambda part: against(part, followed)
    )
    named = array(against(_resolve_ref(check, root), array_append(followed, reference)))
    return concat(
        coalesce(listed, array()), when(reference.isNotNull(), named).otherwise(array())
    )


def _resolve_ref(check: Column, root: Column) -> Column:
    """The schema that ``$ref`` names; null if the root lacks it or it closes a circle."""
    reference = _get_keyword(check, "$ref", "string")
    target = when(array_contains(check["followed"], reference), None)
    target = target.when(reference == "#", root)
    for section in ("$defs", "definitions"):
        prefix = f"#/{section}/"
        entries = try_variant_get(root, f"$.{section}", _MEMBERS)
        entry = try_element_at(entries, substr(reference, lit(len(prefix) + 1)))
        target = target.when(reference.startswith(prefix), entry)
    return target


def _build_combinators(check: Column) -> Column:
    """Each choice's ``trials``, how many of them may pass, and its ``fault`` otherwise."""

    def as_trial(schema: Column) -> Column:
        return to_json(array(check["value"], schema, check["followed"].cast("variant")))

    def choice(
        keyword: str, schemas: Column, fewest: int, most: Column | int
    ) -> Column:
        described = struct(
            _make_error(check, lit(f":{keyword}")).alias("fault"),
            lit(fewest).alias("fewest"),
            lit(most).alias("most"),
            transform(schemas, as_trial).alias("trials"),
        )
        return when(get(schemas, 0).isNotNull(), described)

    any_of = _get_keyword(check, "anyOf", _ELEMENTS)
    one_of = _get_keyword(check, "oneOf", _ELEMENTS)
    return array_compact(
        array(
            choice("anyOf", any_of, 1, F.size(any_of)),
            choice("oneOf", one_of, 1, 1),
            choice("not", array(_get_keyword(check, "not")), 0, 0),
        )
    )


def _initial_branch_check(trial: Column) -> Column:
    def opened(parts: Column) -> Column:
        followed = parts[2].try_cast("array<string>")
        return _make_check(xxhash64(trial), lit(""), parts[0], parts[1], followed)

    return let(try_parse_json(trial).try_cast(_ELEMENTS), opened)


def _evaluate_combinators(faults: Column, choices: Column) -> Column:
    """``faults``, and that of every choice of which too few or too many trials have passed."""

    def broken(failed: Column) -> Column:
        def has_passed(trial: Column) -> Column:
            return ~array_contains(failed, xxhash64(trial))

        def is_broken(choice: Column) -> Column:
            n_passed = F.size(F.filter(choice["trials"], has_passed))
            return let(n_passed, lambda n: ~n.between(choice["fewest"], choice["most"]))

        return F.filter(choices, is_broken)["fault"]

    return concat(faults, let(array_distinct(faults["trial"]), broken))


def _local_errors(check: Column, root: Column) -> Column:
    """The faults of this value itself, without those of its members and elements."""

    def endings(kind: Column) -> Column:
        by_kind = (
            when(kind == "string", _string_errors(check))
            .when(kind == "object", _object_errors(check))
            .when(kind == "array", _array_errors(check))
            .when(kind.isin("integer", "number"), _number_errors(check))
        )
        return concat(_general_errors(check, kind, root), by_kind.otherwise(array()))

    return transform(
        let(_json_type_of(check["value"]), endings), lambda end: _make_error(check, end)
    )


def _json_type_of(value: Column) -> Column:
    def in_json_terms(name: Column) -> Column:
        kind = when(name == "VOID", "null")
        for same in ("string", "object", "array", "boolean"):
            kind = kind.when(name.startswith(same.upper()), same)
        return kind.when(value.try_cast("double") % 1 == 0, "integer").otherwise(
            "number"
        )

    return let(schema_of_variant(value), in_json_terms)


def _failed_keywords(tests: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(test, f":{name}") for name, test in tests.items()))
    )


def _size_tests(check: Column, measure: str, size: Column) -> dict[str, Column]:
    least, most = f"min{measure}", f"max{measure}"
    return {
        least: _get_keyword(check, least, "long") > size,
        most: _get_keyword(check, most, "long") < size,
    }


def _general_errors(check: Column, kind: Column, root: Column) -> Column:
    written = to_json(check["value"])
    only_type = array(_get_keyword(check, "type", "string"))
    types = coalesce(_get_keyword(check, "type", "array<string>"), only_type)
    is_number = (kind == "integer") & array_contains(types, "number")
    allowed = transform(
        _get_keyword(check, "enum", _ELEMENTS), lambda one: to_json(one)
    )
    keywords = map_keys(check["schema"].try_cast(_MEMBERS))
    tests = {
        "$ref": _get_keyword(check, "$ref").isNotNull()
        & _resolve_ref(check, root).isNull(),
        "unchecked": exists(
            keywords, lambda keyword: keyword.isin(UNSUPPORTED_KEYWORDS)
        ),
        "unexpected": ~check["schema"].try_cast("boolean"),
        "type": ~(array_contains(types, kind) | is_number),
        "enum": ~array_contains(allowed, written),
        "const": to_json(_get_keyword(check, "const")) != written,
    }
    return _failed_keywords(tests)


def _number_errors(check: Column) -> Column:
    number = check["value"].try_cast("double")
    # Decimals come first, because in binary 0.3 is no multiple of 0.1.
    remainders = (
        try_mod(check["value"].try_cast(kind), _get_keyword(check, "multipleOf", kind))
        for kind in ("decimal(38, 18)", "double")
    )
    tests = {
        "minimum": number < _get_keyword(check, "minimum", "double"),
        "maximum": number > _get_keyword(check, "maximum", "double"),
        "exclusiveMinimum": number <= _exclusive_bound(check, "minimum"),
        "exclusiveMaximum": number >= _exclusive_bound(check, "maximum"),
        "multipleOf": coalesce(*remainders) != 0,
    }
    return _failed_keywords(tests)


def _exclusive_bound(check: Column, keyword: str) -> Column:
    """Newer schemas give the bound as a number; older ones mark the plain bound with ``true``."""
    written = _get_keyword(check, f"exclusive{keyword.title()}", "string")
    plain = _get_keyword(check, keyword, "double")
    return when(written == "true", plain).otherwise(written.try_cast("double"))


def _string_errors(check: Column) -> Column:
    text = check["value"].try_cast("string")
    pattern = _get_keyword(check, "pattern", "string")
    # Matching against an invalid pattern would fail the job.
    valid = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    mismatch = pattern.isNotNull() & ~coalesce(rlike(text, valid), lit(False))
    return _failed_keywords(
        _size_tests(check, "Length", length(text)) | {"pattern": mismatch}
    )


def _array_errors(check: Column) -> Column:
    elements = check["value"].try_cast(_ELEMENTS)
    different = array_distinct(transform(elements, lambda element: to_json(element)))
    repeats = when(
        _get_keyword(check, "uniqueItems", "boolean"),
        F.size(different) < F.size(elements),
    )
    return _failed_keywords(
        _size_tests(check, "Items", F.size(elements)) | {"uniqueItems": repeats}
    )


def _object_errors(check: Column) -> Column:
    present = map_keys(check["value"].try_cast(_MEMBERS))
    absent = array_except(_get_keyword(check, "required", "array<string>"), present)
    missing = transform(absent, lambda name: format_string(".%s:required", name))
    sizes = _failed_keywords(_size_tests(check, "Properties", F.size(present)))
    return concat(sizes, coalesce(missing, array()))
