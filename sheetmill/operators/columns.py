"""Select, rename and validate the columns of extracted tables, whose layouts vary between files.

Name lists are passed as Columns, so they can be literals or come from the table layouts; a null list is a no-op.
A step that rejects a table records the reason in the ``rejection`` column. The steps also work on the header
records of located tables, where they process only one row per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import cast_cell, column_name, is_numeric_type, strip

SKIPPED_COLUMN = "_"
RESERVED_NAMES = frozenset(["file_id", "carrier_id", "modified_at", "pos"])


class TypedColumn(NamedTuple):
    """The name and type for one column position of an extracted table. The name ``_`` skips the position."""

    name: str
    type: str = "string"


def exclude_columns(tables_df: DataFrame, headers: Column) -> DataFrame:
    """Drop all columns matching ``headers``, and reject tables that are missing any of them."""
    missing_headers = F.array_except(headers, "header")
    validated_df = reject_tables(
        tables_df,
        F.array_size(missing_headers) > 0,
        F.concat(F.lit("no column headed "), F.array_join(missing_headers, ", ")),
    )
    positions = F.sequence(F.lit(0), _table_width() - 1)
    selected_positions = F.filter(
        positions,
        lambda pos: ~F.array_contains(headers, F.get("header", pos)).eqNullSafe(True),
    )
    return _select_by_position(
        validated_df, F.when(F.array_size(headers) > 0, selected_positions)
    )


def select_columns(tables_df: DataFrame, headers: Column) -> DataFrame:
    """Select the columns matching ``headers``, in list order. Tables with no match keep all their columns."""
    positions = F.sequence(F.lit(0), _table_width() - 1)
    selected_positions = F.flatten(
        F.transform(
            headers,
            lambda name: F.filter(positions, lambda pos: F.get("header", pos) == name),
        )
    )
    return _select_by_position(
        tables_df, F.when(F.arrays_overlap(headers, "header"), selected_positions)
    )


def rename_by_map(
    tables_df: DataFrame, new_names: Mapping[str, str], condition: Column | bool = True
) -> DataFrame:
    """Rename the headers found in ``new_names``, in tables that match ``condition``."""
    if not new_names:
        return tables_df
    lookup = F.map_from_arrays(F.lit(list(new_names)), F.lit(list(new_names.values())))
    renamed_headers = F.transform("header", lambda name: F.coalesce(lookup[name], name))
    return tables_df.withColumn(
        "header", F.when(F.lit(condition), renamed_headers).otherwise(F.col("header"))
    )


def rename_by_position(tables_df: DataFrame, names: Column) -> DataFrame:
    """Rename columns by position. Extra columns keep their header; extra names become blank columns."""
    extra_headers = F.slice("header", F.array_size(names) + 1, F.size("header"))
    return tables_df.withColumn(
        "header", F.coalesce(F.concat(names, extra_headers), "header")
    )


def reject_wider_than(tables_df: DataFrame, max_width: Column) -> DataFrame:
    """Reject tables with more columns than expected, since renaming them by position would mislabel values."""
    return reject_tables(
        tables_df,
        _table_width() > max_width,
        F.format_string("%d columns where %d are expected", _table_width(), max_width),
    )


def require_first_header(tables_df: DataFrame, expected_header: Column) -> DataFrame:
    """Reject tables whose first header does not match ``expected_header``."""
    is_mismatch = expected_header.isNotNull() & ~F.get("header", 0).eqNullSafe(
        expected_header
    )
    return reject_tables(
        tables_df,
        is_mismatch,
        F.concat(F.lit("the first column is not headed "), expected_header),
    )


def require_valid_headers(tables_df: DataFrame, required_names: Column) -> DataFrame:
    """Reject tables whose headers cannot map to target columns: one is blank, duplicated, or required but missing."""
    names = F.transform("header", lambda text: column_name(strip(text)))
    valid_names = F.array_remove(F.array_distinct(F.array_compact(names)), "")
    has_invalid_header = required_names.isNotNull() & (
        F.size(valid_names) < F.size("header")
    )
    validated_df = reject_tables(
        tables_df, has_invalid_header, F.lit("a header is blank or repeated")
    )
    missing_names = F.array_except(required_names, names)
    return reject_tables(
        validated_df,
        F.array_size(missing_names) > 0,
        F.concat(F.lit("no column "), F.array_join(missing_names, ", ")),
    )


def reject_tables(tables_df: DataFrame, condition: Column, reason: Column) -> DataFrame:
    """Set ``rejection`` to ``reason`` where ``condition`` is true, unless the table is already rejected."""
    existing_rejection = (
        F.col("rejection") if "rejection" in tables_df.columns else F.lit(None)
    )
    return tables_df.withColumn(
        "rejection", F.coalesce(existing_rejection, F.when(condition, reason))
    )


def build_typed_columns(
    columns: Sequence[TypedColumn], fill_nulls: bool = False, scale: float = 1
) -> list[Column]:
    """Build typed, aliased Columns that read an extracted table's cells by position; out-of-range positions are null.

    With ``fill_nulls``, null numbers become 0 and null strings become empty. Doubles are multiplied by ``scale``.
    """
    cells, select_exprs = F.col("cells"), []
    for position, (name, data_type) in enumerate(columns):
        if name == SKIPPED_COLUMN:
            continue
        value = cast_cell(F.get(cells, position), data_type)
        if data_type == "double" and scale != 1:
            value = value * scale
        if fill_nulls and is_numeric_type(data_type):
            value = F.coalesce(value, F.lit(0).cast(data_type))
        elif fill_nulls and data_type == "string":
            value = F.coalesce(value, F.lit(""))
        select_exprs.append(value.alias(name))
    return select_exprs


def _table_width() -> Column:
    return F.greatest(F.size("header"), F.size("cells"))


def _select_by_position(tables_df: DataFrame, positions: Column) -> DataFrame:
    """Rebuild ``header`` and ``cells`` from an array of column positions; a null array leaves them unchanged."""
    projected_cols = {
        "header": F.coalesce(
            F.transform("_places", lambda pos: F.get("header", pos)), "header"
        ),
        "cells": F.coalesce(
            F.transform("_places", lambda pos: F.get("cells", pos)), "cells"
        ),
    }
    return (
        tables_df.withColumn("_places", positions)
        .withColumns(projected_cols)
        .drop("_places")
    )
