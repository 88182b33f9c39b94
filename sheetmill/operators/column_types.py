"""Type widening, value conversion and schema mismatch detection.

Types widen losslessly in the following order. ``void`` is the type of a column that has no values yet.

- ``void``, ``int``, ``bigint``, ``double``, ``string``
- ``void``, ``date``, ``timestamp_ntz``, ``string``
- ``void``, any other type, ``string``
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import (
    to_cell,
    is_numeric_type,
    parse_date,
    parse_number,
    quoted,
    strip,
)

UNTYPED = "void"

_WIDENING_CHAINS = [("int", "bigint", "double"), ("date", "timestamp_ntz")]
_MISMATCHES_SCHEMA = "array<struct<column string, value string>>"


def wider(first: str, second: str) -> str:
    """Return the narrowest type that can hold all values of both types."""
    if first in (second, UNTYPED):
        return second
    if second == UNTYPED:
        return first
    for chain in _WIDENING_CHAINS:
        if first in chain and second in chain:
            return max(first, second, key=chain.index)
    return "double" if is_numeric_type(first) and is_numeric_type(second) else "string"


def merge_schemas(schemas: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """Merge schemas, keeping columns in first-seen order and widening conflicting types."""

    def merge_pair(acc: dict[str, str], schema: Mapping[str, str]) -> dict[str, str]:
        return acc | {
            name: wider(acc.get(name, UNTYPED), data_type)
            for name, data_type in schema.items()
        }

    return reduce(merge_pair, schemas, {})


def convert_value(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a value to ``target_type`` using spreadsheet parsing and formatting rules; null if not convertible."""
    if source_type == target_type:
        return value
    if UNTYPED in (source_type, target_type):
        return F.lit(None).cast(target_type)
    if source_type == "string" and target_type == "date":
        return parse_date(value)
    if source_type == "string" and is_numeric_type(target_type):
        return parse_number(value, target_type)
    if target_type == "string":
        return to_cell(value, source_type)["text"]
    cast_value = value.try_cast(target_type)
    return (
        F.when(cast_value == value, cast_value)
        if is_numeric_type(source_type) and target_type in ("int", "bigint")
        else cast_value
    )


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Convert the columns listed in ``target_types`` whose current type differs."""
    source_types = {
        name: data_type
        for name, data_type in df.dtypes
        if target_types.get(name, data_type) != data_type
    }
    converted_cols = {
        name: convert_value(F.col(quoted(name)), data_type, target_types[name])
        for name, data_type in source_types.items()
    }
    return df.withColumns(converted_cols) if converted_cols else df


def cast_untyped_to_string(df: DataFrame) -> DataFrame:
    """Cast ``void`` columns to string, for sinks that require every column to have a type."""
    return cast_columns(
        df, {name: "string" for name, data_type in df.dtypes if data_type == UNTYPED}
    )


def has_value(value: Column, data_type: str) -> Column:
    """Check whether a value is present; null, NaN, whitespace and a lone dash count as missing."""
    if data_type == "string":
        return ~strip(value).isin("", "-")
    return (
        value.isNotNull() & ~value.isNaN()
        if data_type in ("double", "float")
        else value.isNotNull()
    )


def find_schema_mismatches(
    source_schema: Mapping[str, str],
    target_schema: Mapping[str, str],
    labels: Mapping[str, str] | None = None,
) -> Column:
    """Return an array of ``column, value`` structs for values whose target column is missing or cannot hold them.

    ``source_schema`` lists the columns to check, in order. ``labels`` overrides the reported column names.
    """
    mismatches = []
    for name, data_type in source_schema.items():
        if target_schema.get(name) != data_type:
            value = F.col(quoted(name))
            is_mismatch = (
                has_value(value, data_type)
                & convert_value(
                    value, data_type, target_schema.get(name, UNTYPED)
                ).isNull()
            )
            label = F.lit((labels or {}).get(name, name))
            text = convert_value(value, data_type, "string")
            mismatches.append(
                F.when(
                    is_mismatch, F.struct(label.alias("column"), text.alias("value"))
                )
            )
    return F.array_compact(F.array(*mismatches).cast(_MISMATCHES_SCHEMA))
