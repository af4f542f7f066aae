"""Flatten JSON objects whose keys and nesting depth are not known in advance.

No Spark schema can represent arbitrary nesting while preserving member order, so the traversal
runs in a small Python UDF. Spark validates the JSON first and passes it only valid objects.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, when

from feedloom.functions.binding import register_module_by_value
from feedloom.functions.json_text import is_object

register_module_by_value(__name__)

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\],:]|[^\s{}\[\],:"]+')


def json_leaves(text: Column, prefix: str, separator: str = "_") -> Column:
    """Flatten JSON to an array of ``(leaf_name, leaf_type, leaf_value)``, empty for non-objects.

    Every non-object member is a leaf, named by its path. Arrays are not flattened.
    If two paths produce the same name, the last occurrence in the text is kept.
    """

    @pandas_udf(
        "array<struct<leaf_name: string, leaf_type: string, leaf_value: string>>"
    )
    def flatten_batch(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda json_str: _extract_leaves(json_str or "{}", prefix, separator)
        )

    return flatten_batch(when(is_object(text), text))


def _extract_leaves(text: str, prefix: str, separator: str) -> list[dict]:
    leaves = {}
    path_stack = [prefix]
    tokens = iter(_TOKEN.findall(text))
    for token in tokens:
        if token == "}":
            path_stack.pop()
        elif token.startswith('"'):
            name = path_stack[-1] + separator + _unescape(token)
            _colon, first_token = next(tokens), next(tokens)
            if first_token == "{":
                path_stack.append(name)
            else:
                leaf_type, value = _read_leaf(first_token, tokens)
                leaves[name] = {
                    "leaf_name": name,
                    "leaf_type": leaf_type,
                    "leaf_value": value,
                }
    return list(leaves.values())


def _read_leaf(first_token: str, tokens: Iterator[str]) -> tuple[str, str | None]:
    if first_token == "[":
        parts, depth = [first_token], 1
        while depth:
            parts.append(next(tokens))
            depth += (parts[-1] == "[") - (parts[-1] == "]")
        return "array", "".join(parts)
    if first_token.startswith('"'):
        return "string", _unescape(first_token)
    if first_token == "null":
        return "null", None
    return "boolean" if first_token in ("true", "false") else "number", first_token


def _unescape(token: str) -> str:
    if "\\" not in token:
        return token[1:-1]
    # JSON escapes can produce a lone surrogate, which cannot be encoded as UTF-8.
    return json.loads(token).encode("utf-8", "replace").decode("utf-8")
