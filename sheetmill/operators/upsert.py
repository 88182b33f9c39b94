"""Upserts implemented as aggregations.

Incoming values carry a *version*, their position in load order, and merging keeps the highest version per key.
Because this is a ``max``, even hot keys are pre-aggregated before the shuffle. The merge is idempotent, and its
result does not depend on how rows are batched or on the order of the batches.
Any incoming value takes precedence over an unversioned stored value.

Only stored rows that match a Bloom filter of the incoming keys are merged. The rest bypass the shuffle, so shuffle
size scales with the incoming data rather than the target.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from enum import StrEnum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.operators.cleaning import clear_null_markers
from sheetmill.operators.column_types import has_value, cast_columns
from sheetmill.operators.hot_keys import split_by_bloom_filter

LOAD_ORDER = ("modified_at", "file_id", "pos")
QUARANTINE_KEY = ("source", "file_id", "pos")
VERSION_COL = "_version"
# Optional column on incoming rows listing the columns each row supplies. If absent, rows supply all columns.
SUPPLIED_COL = "_supplied"
# Optional column on incoming rows with a null key: the raw text values as JSON, used in the quarantine record.
WRITTEN_COL = "_written"
# Optional column on stored changes: the sequence number of the load that wrote each row.
LOAD_COL = "_load"


class UpsertMode(StrEnum):
    """How an incoming row updates the columns it supplies."""

    OVERWRITE = "overwrite"
    """Overwrite every supplied column, even with null."""

    KEEP_EXISTING = "keep_existing"
    """Keep the existing value when the incoming one is null, NaN, whitespace or a single dash."""


class KeyCheckResult(NamedTuple):
    """Rows accepted for loading, and rows rejected for a null key column."""

    accepted: DataFrame
    rejected: DataFrame


def has_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(operator.and_, (F.col(quoted(key)).isNotNull() for key in keys))


def require_key_columns(source_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``keys`` is empty or the source is missing a key column."""
    if not keys:
        raise ValueError("a keyed load needs at least one key column")
    if missing_keys := [key for key in keys if key not in source_df.columns]:
        raise ValueError(
            f"the source lacks the key column(s) {', '.join(missing_keys)}"
        )


def split_null_keys(source_df: DataFrame, keys: Sequence[str]) -> KeyCheckResult:
    """Separate rows with a complete key from rows with a null key column."""
    require_key_columns(source_df, keys)
    # The explode stops predicate pushdown from inlining the parsing of every key column into both filters.
    flagged_df = source_df.withColumn("_has_key", F.explode(F.array(has_key(keys))))
    is_valid = F.col("_has_key")
    return KeyCheckResult(
        flagged_df.filter(is_valid).drop("_has_key"),
        flagged_df.filter(~is_valid).drop("_has_key"),
    )


def to_quarantine_rows(
    rejected_df: DataFrame,
    source: str,
    target: str,
    keys: Sequence[str],
    sheet: str | None,
) -> DataFrame:
    """Convert rejected rows to the shared quarantine schema: lineage, target, first null key and the row as JSON."""
    metadata_cols = (*LOAD_ORDER, "carrier_id", "_row_idx", SUPPLIED_COL)
    payload = F.struct(
        *(quoted(name) for name in rejected_df.columns if name not in metadata_cols)
    )
    row_json = (
        F.col(WRITTEN_COL)
        if WRITTEN_COL in rejected_df.columns
        else F.to_json(payload, {"ignoreNullFields": "false"})
    )
    return rejected_df.select(
        F.lit(source).alias("source"),
        "file_id",
        F.col("pos").cast("int").alias("pos"),
        "carrier_id",
        F.lit(target).alias("target"),
        F.lit(sheet).cast("string").alias("sheet"),
        F.col("_row_idx").alias("row_idx"),
        F.coalesce(*(F.when(F.col(quoted(key)).isNull(), key) for key in keys)).alias(
            "null_key"
        ),
        row_json.alias("row"),
    )


def conform_to_schema(
    source_df: DataFrame,
    target: DataFrame | Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the columns shared with the target and cast them to its types, passing ``keep`` columns through.

    Strings are parsed using spreadsheet conventions, and values that cannot be cast become null.
    """
    target_types = dict(target.dtypes) if isinstance(target, DataFrame) else target
    shared_types = {
        name: dtype
        for name, dtype in target_types.items()
        if name in source_df.columns and name not in keep
    }
    if not shared_types:
        raise ValueError("the source and the target have no column in common")
    return cast_columns(
        source_df.select(*map(quoted, [*shared_types, *keep])), shared_types
    )


def with_versions(
    source_df: DataFrame, keys: Sequence[str], order: Sequence[str], mode: UpsertMode
) -> DataFrame:
    """Replace the ``order`` columns with versions: one per row for full overwrites, otherwise one per value."""
    version = F.struct(*map(quoted, order))
    value_types = {
        name: dtype
        for name, dtype in source_df.dtypes
        if name not in [*keys, *order, SUPPLIED_COL]
    }
    is_overwrite = UpsertMode(mode) is UpsertMode.OVERWRITE
    if is_overwrite and SUPPLIED_COL not in source_df.columns:
        return source_df.select(
            *map(quoted, [*keys, *value_types]), version.alias(VERSION_COL)
        )
    columns = list(map(quoted, keys))
    for name, dtype in value_types.items():
        value = F.col(quoted(name))
        is_set = (
            F.array_contains(SUPPLIED_COL, name)
            if is_overwrite
            else has_value(value, dtype)
        )
        columns += [
            F.when(is_set, value).alias(name),
            F.when(is_set, version).alias(f"{VERSION_COL}_{name}"),
        ]
    return source_df.select(*columns)


def merge_latest_values(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taking each column's latest value from the DataFrames that contain that column.

    Versions are retained so the result can be merged again. Version ties go to the later load, or else the later
    DataFrame. This lets a file reloaded with a corrected catalog replace its own earlier values.
    """
    columns_by_input = [[name for name in df.columns if name != LOAD_COL] for df in dfs]
    columns = list(dict.fromkeys(name for names in columns_by_input for name in names))
    agg_exprs, output_cols, load_number = (
        [],
        {name: quoted(name) for name in columns},
        F.col(LOAD_COL),
    )
    for index, ((version_col, input_indices), names) in enumerate(
        _group_columns_by_version(columns_by_input, keys).items()
    ):
        sort_keys = [load_number]
        if version_col:
            version = F.col(quoted(version_col))
            sort_keys = [
                version,
                F.when(version.isNull(), -load_number)
                .otherwise(load_number)
                .alias("_turn"),
            ]
        value_struct = F.struct(*sort_keys, *map(quoted, names))
        if len(input_indices) < len(dfs):
            value_struct = F.when(F.col("_frame").isin(*input_indices), value_struct)
        elif version_col:
            # When every input has these columns, read the version from the struct instead of aggregating it separately.
            names = [version_col, *names]
        agg_exprs.append(F.max(value_struct).alias(f"_bundle{index}"))
        output_cols |= {name: f"_bundle{index}.{quoted(name)}" for name in names}
    remaining_version_cols = (
        name
        for name in columns
        if name.startswith(VERSION_COL) and output_cols[name] == quoted(name)
    )
    agg_exprs += [F.max(quoted(name)).alias(name) for name in remaining_version_cols]
    tagged_dfs = (
        df.withColumns(
            {
                "_frame": F.lit(index),
                LOAD_COL: (
                    load_number.cast("int") if LOAD_COL in df.columns else F.lit(index)
                ),
            }
        )
        for index, df in enumerate(dfs)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    merged_df = (
        union_df.groupBy(*map(quoted, keys)).agg(*agg_exprs)
        if agg_exprs
        else union_df.dropDuplicates(keys)
    )
    return merged_df.select(*output_cols.values())


def apply_changes(
    stored_df: DataFrame, change_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge changes into stored rows with :func:`merge_latest_values`, without shuffling unaffected rows."""
    if not change_dfs:
        return stored_df
    changed_keys_df = reduce(
        DataFrame.union, (df.select(*map(quoted, keys)) for df in change_dfs)
    )
    candidates_df, untouched_df = split_by_bloom_filter(
        stored_df, changed_keys_df, keys
    )
    return merge_latest_values([candidates_df, *change_dfs], keys).unionByName(
        untouched_df, allowMissingColumns=True
    )


def _group_columns_by_version(
    columns_by_input: list[list[str]], keys: Sequence[str]
) -> dict[tuple[str | None, tuple[int, ...]], list[str]]:
    """Group value columns by their version column and the inputs that contain them, so they can be merged together."""
    columns = dict.fromkeys(name for names in columns_by_input for name in names)
    column_groups = defaultdict(list)
    for name in columns:
        if name not in keys and not name.startswith(VERSION_COL):
            version_col = next(
                (
                    candidate
                    for candidate in (f"{VERSION_COL}_{name}", VERSION_COL)
                    if candidate in columns
                ),
                None,
            )
            column_groups[
                version_col,
                tuple(
                    index
                    for index, names in enumerate(columns_by_input)
                    if name in names
                ),
            ].append(name)
    return column_groups


def drop_version_columns(df: DataFrame) -> DataFrame:
    """Drop the internal version columns for user-facing output."""
    return df.drop(*(name for name in df.columns if name.startswith(VERSION_COL)))


class UpsertResult(NamedTuple):
    """The target after an upsert, split into rows that went through the merge and rows that bypassed it."""

    merged: DataFrame
    untouched: DataFrame

    def rows(self) -> DataFrame:
        """Return all rows, each with its ``action``: ``inserted``, ``updated`` or ``kept``."""
        return self.merged.unionByName(
            self.untouched.withColumn("action", F.lit("kept"))
        )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    mode: UpsertMode = UpsertMode.OVERWRITE,
    order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Upsert source rows in ``order`` into a target with one row per key, and add an ``action`` column.

    The action is ``inserted``, ``updated`` or ``kept``. Source-only columns are dropped, and
    target-only columns are unchanged. Rows with a null key are excluded; use :func:`split_null_keys`
    to retrieve them. If the target has only key columns, new keys are inserted and existing rows are kept.
    """
    accepted_df = split_null_keys(
        clear_null_markers(conform_to_schema(source_df, target_df, keep=order)), keys
    ).accepted
    return upsert_validated_rows(target_df, accepted_df, keys, mode, order).rows()


def upsert_validated_rows(
    target_df: DataFrame,
    accepted_df: DataFrame,
    keys: Sequence[str],
    mode: UpsertMode,
    order: Sequence[str] = LOAD_ORDER,
) -> UpsertResult:
    """Like :func:`upsert`, for rows that already have non-null keys and the target's types.

    The rows are read more than once.
    """
    candidates_df, untouched_df = split_by_bloom_filter(target_df, accepted_df, keys)
    stored_df = candidates_df.withColumn("_stored", F.lit(True))
    columns = list(map(quoted, target_df.columns))
    if set(target_df.columns) == set(keys):
        grouped = stored_df.unionByName(accepted_df, allowMissingColumns=True).groupBy(
            *columns
        )
        action = F.when(F.bool_or("_stored"), "kept").otherwise("inserted")
        return UpsertResult(grouped.agg(action.alias("action")), untouched_df)
    incoming_df = with_versions(accepted_df, keys, order, mode).withColumn(
        "_incoming", F.lit(True)
    )
    action = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(F.col("_incoming"), "updated")
        .otherwise("kept")
    )
    return UpsertResult(
        merge_latest_values([stored_df, incoming_df], keys).select(
            *columns, action.alias("action")
        ),
        untouched_df,
    )
