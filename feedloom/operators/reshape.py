"""The column specification: which fields to keep, to normalise and to expand.

All transformations are projections, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, to_json, when
from pyspark.sql.types import DataType, StringType, StructType

from feedloom.functions.json_leaves import json_leaves
from feedloom.functions.transliterate import to_ascii
from feedloom.schemas import ARTICLE_FIELDS, ENTRIES, quoted


@dataclass(frozen=True)
class ColumnSpec:
    """Defines the message fields and target table columns. The first field is the key."""

    keep: Sequence[str] = ARTICLE_FIELDS
    normalize: Sequence[str] = ()
    expand: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        """The input fields that the specification reads."""
        return list(dict.fromkeys([*self.keep, *self.normalize, *self.expand]))

    def fields(self, schema: StructType | None = None) -> list[str]:
        """Return the distinct output fields: kept, normalised, then expanded leaf fields.

        ``schema`` is the input schema. It defaults to the one shared by feed items and entries.
        """
        leaves = get_leaf_columns(schema or StructType.fromDDL(ENTRIES), self.expand)
        return list(dict.fromkeys([*self.keep, *self.normalize, *leaves]))

    def apply(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Reshape ``df`` to the ``carry`` passthrough columns followed by :meth:`fields`."""
        reshaped = normalize(expand(df, self.expand), self.normalize)
        return keep(reshaped, [*carry, *self.fields(df.schema)])


def keep(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` in order, ignoring duplicates. Missing fields become null string columns."""
    return df.select(
        *[_column_or_null(df, name).alias(name) for name in dict.fromkeys(fields)]
    )


def normalize(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Transliterate the listed string fields to ASCII. Missing and empty values become null."""
    for column in df.schema:
        if column.name in fields and not isinstance(column.dataType, StringType):
            raise TypeError(
                f"Only text can be normalised, not {column.simpleString()}."
            )
    text_cols = {name: _column_or_null(df, name) for name in fields}
    return df.withColumns(
        {name: to_ascii(when(text != "", text)) for name, text in text_cols.items()}
    )


def expand(
    df: DataFrame, struct_cols: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Add each leaf field of the listed structs as a column, replacing any with the same name."""
    return df.withColumns(get_leaf_columns(df.schema, struct_cols, separator))


def get_leaf_columns(
    schema: StructType, struct_cols: Sequence[str], separator: str = "_"
) -> dict[str, Column]:
    """Return the structs' leaf columns, keyed by flattened path. Arrays and maps count as leaves."""

    def walk(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, value
            return
        for child in data_type:
            yield from walk(
                name + separator + child.name, value[child.name], child.dataType
            )

    leaves = {}
    for parent in struct_cols:
        if parent not in schema.names:
            raise ValueError(
                f"Cannot expand {parent!r}: the columns are {schema.names}."
            )
        if not isinstance(schema[parent].dataType, StructType):
            raise TypeError(
                f"Only a struct can be expanded, not {schema[parent].simpleString()}."
            )
        leaves.update(walk(parent, col(quoted(parent)), schema[parent].dataType))
    return leaves


def flatten_dynamic_column(
    df: DataFrame, column: str, separator: str = "_"
) -> DataFrame:
    """Explode a column whose keys vary between rows into one row per leaf.

    The column must contain a JSON string or a map. It is replaced by ``leaf_name``, ``leaf_type``
    and ``leaf_value``.
    """
    nested = col(quoted(column))
    if not isinstance(df.schema[column].dataType, StringType):
        nested = to_json(nested, {"ignoreNullFields": "false"})
    other_cols = [quoted(name) for name in df.columns if name != column]
    return df.select(*other_cols, inline(json_leaves(nested, column, separator)))


def _column_or_null(df: DataFrame, name: str) -> Column:
    return col(quoted(name)) if name in df.columns else lit(None).cast("string")
