"""Flatten label-by-metric tables, and join tables by position or key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import quoted, strip
from sheetmill.operators import measures
from sheetmill.operators.cutting import TABLE_KEYS, row_stripe, explode_table_cells
from sheetmill.operators.hot_keys import with_exclusive_prefix_sums
from sheetmill.operators.ordering import RowOrder, block_rows
from sheetmill.runtime import broadcast_if_few_rows, checkpoint_df

BLANK_LABEL = "nan"

_BLOCKS_PER_CROSSING = 8


def flatten_to_long(tables_df: DataFrame) -> DataFrame:
    """Unpivot extracted tables whose labels are not known in advance to one row per ``<metric>_<label>``.

    The first column holds the labels. ``flat_pos`` numbers each table's ``flat_name``s from 1 by first
    appearance, and ``value`` is the text of the last cell with that name.
    """
    cell_position = F.struct("pos", "col_pos")
    long_df = (
        explode_table_cells(
            tables_df.withColumn(
                "label", F.coalesce(F.get("cells", 0)["text"], F.lit(BLANK_LABEL))
            )
        )
        .filter(F.col("col_pos") > 0)
        .groupBy(*TABLE_KEYS, F.concat_ws("_", "header", "label").alias("flat_name"))
        .agg(
            F.min(cell_position).alias("_first"),
            F.max_by("cell.text", cell_position).alias("value"),
        )
    )
    stripe = row_stripe(F.col("_first.pos"))
    ranked_df = with_exclusive_prefix_sums(
        checkpoint_df(long_df), TABLE_KEYS, ["_first"], stripe, {"_earlier": F.lit(1)}
    )
    return ranked_df.withColumn("flat_pos", (F.col("_earlier") + 1).cast("int")).drop(
        "_first", "_earlier"
    )


def flatten_to_wide(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    metrics: Sequence[str],
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Pivot each group to one row with a ``<metric>_<suffix>`` column for every known label.

    Rows are matched by label, not position. Duplicate labels keep the last row by ``pos``; missing labels yield nulls.
    """
    pivot_exprs = []
    for label, suffix in suffixes.items():
        label_position = F.when(F.col("_label") == label, F.col("pos"))
        pivot_exprs += [
            F.max_by(quoted(metric), label_position).alias(f"{metric}_{suffix}")
            for metric in metrics
        ]
    return (
        df.withColumn("_label", strip(F.col(quoted(label_col))))
        .groupBy(*group_cols)
        .agg(*pivot_exprs)
    )


class JoinSide(NamedTuple):
    """One input to a positional join: rows with ``pos``, and the number of leading rows (e.g. totals) to skip."""

    rows: DataFrame
    skip_rows: int = 0


def zip_tables(
    sides: Sequence[JoinSide], group_cols: Sequence[str], assume_small: bool = False
) -> DataFrame:
    """Join tables by row position within each group present in all of them, padding shorter tables with nulls.

    Large tables are detected and split into blocks unless ``assume_small`` is set.
    """
    pos = F.col("pos")
    first_row_count = F.col("_starts")
    union_df, side_by_column = _union_sides(
        [side.rows for side in sides], [*group_cols, "pos"]
    )
    row_offset = F.lit([side.skip_rows for side in sides])[F.col("_side")]
    zipped_df = (
        union_df.withColumns({"_starts": pos == 0, "pos": pos - row_offset})
        .groupBy(*group_cols, "pos")
        .agg(
            *(F.max(quoted(name)).alias(name) for name in side_by_column),
            F.count_if(first_row_count).cast("int").alias("_starts"),
        )
    )
    counted_df = RowOrder(group_cols, ["pos"], assume_small).measure(
        zipped_df, {"_starts": measures.group_total(first_row_count)}
    )
    return counted_df.filter((first_row_count == len(sides)) & (pos >= 0)).drop(
        "_starts"
    )


def join_tables(
    dfs: Sequence[DataFrame],
    group_cols: Sequence[str],
    join_key: str,
    assume_small: bool = False,
) -> DataFrame:
    """Full outer join any number of tables on one column within each group, using a single aggregation.

    The join is null-safe. Duplicate keys within a table keep the last row by ``pos``, and a table missing from a
    group yields nulls. The output ``pos`` is assigned in join key order.
    """
    union_df, side_by_column = _union_sides(dfs, [*group_cols, "pos", join_key])
    side_positions = [
        F.when(F.col("_side") == side, F.col("pos")) for side in range(len(dfs))
    ]
    agg_exprs = [
        F.max_by(quoted(name), side_positions[side]).alias(name)
        for name, side in side_by_column.items()
    ]
    joined_df = union_df.groupBy(*group_cols, quoted(join_key)).agg(*agg_exprs)
    ranked_df = RowOrder(group_cols, [join_key], assume_small).measure(
        joined_df, {"pos": measures.position()}
    )
    return ranked_df.withColumn("pos", F.col("pos").cast("int"))


def _union_sides(
    dfs: Sequence[DataFrame], shared_cols: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Union the inputs, tagged with ``_side``, and map each value column to its side.

    Column names already used by an earlier input get a ``_table<n>`` suffix.
    """
    tagged_dfs, side_by_column = [], {}
    for side, df in enumerate(dfs):
        value_cols = [name for name in df.columns if name not in shared_cols]
        output_names = {
            name: f"{name}_table{side + 1}" if name in side_by_column else name
            for name in value_cols
        }
        side_by_column |= dict.fromkeys(output_names.values(), side)
        renamed_df = df.select(*map(quoted, [*shared_cols, *output_names])).toDF(
            *shared_cols, *output_names.values()
        )
        tagged_dfs.append(renamed_df.withColumn("_side", F.lit(side)))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs),
        side_by_column,
    )


def merge_outer(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Perform a null-safe full outer join, adding each side's suffix to overlapping non-key columns.

    Hot keys are salted on both sides: rows are hashed into buckets, and each pair of left and right buckets is
    joined separately. This bounds the row pairs per task, which adaptive query execution does not do for outer joins.
    """
    if missing_keys := [
        name
        for name in on
        if name not in left_df.columns or name not in right_df.columns
    ]:
        raise ValueError(
            f"both tables need the merge column(s) {', '.join(missing_keys)}"
        )
    join_keys = list(map(quoted, on))
    rows_per_bucket = math.isqrt(
        _BLOCKS_PER_CROSSING * block_rows(left_df.sparkSession)
    )
    hot_keys_df = (
        left_df.select(*join_keys, F.lit(0).alias("_side"))
        .union(right_df.select(*join_keys, F.lit(1)))
        .groupBy(
            *(F.col(key).alias(f"_key{index}") for index, key in enumerate(join_keys))
        )
        .agg(
            F.array(
                *(
                    F.ceil(F.count_if(F.col("_side") == side) / rows_per_bucket)
                    for side in (0, 1)
                )
            ).alias("_strips")
        )
        .filter(F.array_max("_strips") > 1)
    )
    hot_keys_df = broadcast_if_few_rows(checkpoint_df(hot_keys_df))

    bucket_counts = F.col("_strips")
    overlapping_cols = set(left_df.columns) & set(right_df.columns)
    hot_key_condition = [
        F.col(key).eqNullSafe(F.col(f"_key{index}"))
        for index, key in enumerate(join_keys)
    ]
    salted_dfs = []
    output_cols = [
        F.coalesce(f"l.{quoted(name)}", f"r.{quoted(name)}").alias(name) for name in on
    ]
    for side, (df, alias, suffix) in enumerate(
        zip((left_df, right_df), "lr", suffixes)
    ):
        bucket_count, other_bucket_count = (
            F.greatest(bucket_counts[index], F.lit(1)) for index in (side, 1 - side)
        )
        salts = [
            F.pmod(F.xxhash64(*map(quoted, df.columns)), bucket_count),
            F.col("_other"),
        ]
        salted_dfs.append(
            df.join(hot_keys_df, hot_key_condition, "left")
            .withColumn(
                "_other", F.explode(F.sequence(F.lit(0), other_bucket_count - 1))
            )
            .select(
                *map(quoted, df.columns),
                (F.shiftleft(salts[side], 32) + salts[1 - side]).alias("_crossing"),
                (F.coalesce(bucket_counts[1 - side], F.lit(0)) > 0).alias("_paired"),
            )
            .alias(alias)
        )
        output_cols += [
            F.col(f"{alias}.{quoted(name)}").alias(
                f"{name}_{suffix}" if name in overlapping_cols else name
            )
            for name in df.columns
            if name not in on
        ]
    join_condition = [
        F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}"))
        for key in [*join_keys, "_crossing"]
    ]
    # Hashing can leave a bucket empty. Drop the resulting unmatched copies, since those rows match in other buckets.
    is_valid = (F.isnotnull("l._crossing") & F.isnotnull("r._crossing")) | ~F.coalesce(
        "l._paired", "r._paired"
    )
    return (
        salted_dfs[0]
        .join(salted_dfs[1], join_condition, "full")
        .filter(is_valid)
        .select(*output_cols)
    )
