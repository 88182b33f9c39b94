"""Window calculations that stay parallel on skewed data.

A standard window sorts each group in a single task. Here, oversized groups are split into
consecutive blocks. The window is evaluated per block, and each result is then combined with a one-row summary
of the preceding blocks.

As in Spark's range partitioning, block boundaries come from a bounded sample. Every row is still processed,
and results are exact regardless of the boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.operators.measures import WindowAggregate, Measure, WindowFrame
from sheetmill.runtime import task_count

MIN_BLOCK_ROWS_CONF = "spark.sheetmill.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 30_000
MAX_BLOCKS = 8192

_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# For each function name: the Spark aggregate, and the function that merges a later partial result with an earlier one.
_AGGREGATE_FUNCTIONS = {
    "sum": F.try_sum,
    "min": F.min,
    "max": F.max,
    "last": partial(F.last, ignorenulls=True),
}
_COMBINE_FUNCTIONS = {
    "sum": F.try_add,
    "min": F.least,
    "max": F.greatest,
    "last": F.coalesce,
}


@dataclass(frozen=True)
class RowOrder:
    """Window partitioning and ordering. Each group is sorted on ``by`` (ascending, nulls last) and must have no ties.

    Set ``fitted`` when every group is known to be small, such as a short table or a series with one
    row per day. Otherwise :meth:`measure` first checks for large groups, which costs two narrow scans.
    """

    group: Sequence[str]
    by: Sequence[str]
    fitted: bool = False
    blocks: BlockBoundaries | None = None

    def led_by(self, column: str) -> RowOrder:
        """Return an ordering that sorts by ``column`` first and breaks ties with the current ordering."""
        return RowOrder(
            self.group, [column, *self.by], fitted=self.fitted and self.blocks is None
        )

    def window(self) -> WindowSpec:
        """Return the standard window spec, which sorts each group in a single task."""
        return self._window(self.group)

    def fit(self, df: DataFrame) -> RowOrder:
        """Return this ordering with block boundaries for the groups in ``df`` that are too large for one task."""
        if self.fitted:
            return self
        group_key = (
            F.struct(*map(quoted, self.group)) if self.group else F.struct(F.lit(0))
        )
        return replace(
            self,
            fitted=True,
            blocks=compute_block_boundaries(df, group_key, self._place()),
        )

    def measure(self, df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
        """Add or replace one column per measure, with a single shuffle of the rows."""
        order = self.fit(df)
        aggregates = dict.fromkeys(
            agg for measure in measures.values() for agg in measure.folds
        )
        agg_names = {agg: f"_fold{index}" for index, agg in enumerate(aggregates)}
        input_df = df.withColumns({name: agg.value for agg, name in agg_names.items()})
        # Sum bigints as decimals so a total is null only if it overflows bigint, regardless of how the group is split.
        dtypes = dict(input_df.dtypes)
        bigint_sums = {
            agg: name
            for agg, name in agg_names.items()
            if agg.function == "sum" and dtypes[name] == "bigint"
        }
        input_df = input_df.withColumns(
            {name: F.col(name).cast("decimal(20, 0)") for name in bigint_sums.values()}
        )
        windowed_df, results = (
            order._fold_blocks(input_df, agg_names)
            if order.blocks
            else order._fold(input_df, agg_names, self.group)
        )
        results |= {agg: results[agg].try_cast("bigint") for agg in bigint_sums}
        output_cols = {column: quoted(column) for column in df.columns}
        for name, measure in measures.items():
            output_cols[name] = measure.finish(
                *(results[agg] for agg in measure.folds)
            ).alias(name)
        return windowed_df.select(*output_cols.values())

    def _fold(
        self,
        df: DataFrame,
        agg_names: dict[WindowAggregate, str],
        partition_cols: Sequence[str],
    ) -> tuple[DataFrame, dict]:
        window = self._window(partition_cols)
        window_exprs = {}
        for agg, name in agg_names.items():
            frame = (
                agg.span.value
                if isinstance(agg.span, WindowFrame)
                else (1 - agg.span, Window.currentRow)
            )
            window_exprs[f"{name}_own"] = _AGGREGATE_FUNCTIONS[agg.function](name).over(
                window.rowsBetween(*frame)
            )
        return df.withColumns(window_exprs), dict(
            zip(agg_names, map(F.col, window_exprs))
        )

    def _fold_blocks(
        self, df: DataFrame, agg_names: dict[WindowAggregate, str]
    ) -> tuple[DataFrame, dict]:
        padded_df = blocked_df = self.blocks.assign(df).withColumn(
            "_borrowed", F.lit(False)
        )
        unbounded_aggs = {
            agg: name
            for agg, name in agg_names.items()
            if isinstance(agg.span, WindowFrame)
        }
        if rolling_aggs := {
            agg: name
            for agg, name in agg_names.items()
            if agg not in unbounded_aggs and agg.span > 1
        }:
            padded_df = blocked_df.unionByName(
                self._lead_in(blocked_df, rolling_aggs), allowMissingColumns=True
            )
        windowed_df, results = self._fold(padded_df, agg_names, [*self.group, "_block"])
        if unbounded_aggs:
            # Safe to broadcast: there is one summary row per block, and the block count is capped at any data size.
            windowed_df = windowed_df.join(
                F.broadcast(self._summaries(blocked_df, unbounded_aggs)),
                "_block",
                "left",
            )
        for agg, name in unbounded_aggs.items():
            local_result = results[agg]
            carry = F.col(f"{name}_carried")
            if agg.span is WindowFrame.GROUP:
                results[agg] = F.when(F.col("_block").isNull(), local_result).otherwise(
                    carry
                )
            else:
                results[agg] = F.when(
                    F.col("_continues"),
                    _COMBINE_FUNCTIONS[agg.function](local_result, carry),
                ).otherwise(local_result)
        return windowed_df.filter(~F.col("_borrowed")), results

    def _summaries(
        self, blocked_df: DataFrame, agg_names: dict[WindowAggregate, str]
    ) -> DataFrame:
        """For each block, aggregate the group's preceding blocks, or all of its blocks for a whole-group frame."""
        block_exprs, carry_exprs = [], []
        group_window = Window.partitionBy(*map(quoted, self.group)).orderBy("_block")
        for agg, name in agg_names.items():
            agg_expr = _AGGREGATE_FUNCTIONS[agg.function](name)
            block_expr = (
                F.max_by(name, F.when(F.isnotnull(name), self._place()))
                if agg.function == "last"
                else agg_expr
            )
            block_exprs.append(block_expr.alias(name))
            frame = (
                WindowFrame.GROUP
                if agg.span is WindowFrame.GROUP
                else WindowFrame.BEFORE
            )
            carry_exprs.append(
                agg_expr.over(group_window.rowsBetween(*frame.value)).alias(
                    f"{name}_carried"
                )
            )
        return (
            blocked_df.filter(F.col("_block").isNotNull())
            .groupBy(*map(quoted, self.group), "_block")
            .agg(*block_exprs)
            .select(
                "_block",
                (F.row_number().over(group_window) > 1).alias("_continues"),
                *carry_exprs,
            )
        )

    def _lead_in(
        self, blocked_df: DataFrame, agg_names: dict[WindowAggregate, str]
    ) -> DataFrame:
        """Replicate each block's trailing rows to the later blocks whose rolling windows may include them."""
        lookback = max(agg.span for agg in agg_names) - 1
        block_window = Window.partitionBy(*map(quoted, self.group), "_block")
        descending_window = block_window.orderBy(
            *(F.desc_nulls_first(quoted(name)) for name in self.by)
        )
        return (
            blocked_df.filter(F.col("_block").isNotNull())
            .withColumn("_back", F.row_number().over(descending_window))
            .filter(F.col("_back") <= lookback)
            .withColumn(
                "_reached",
                F.collect_set("_block").over(
                    self._window(self.group).rowsBetween(1, lookback)
                ),
            )
            .select(
                *map(quoted, dict.fromkeys([*self.group, *self.by])),
                *agg_names.values(),
                F.explode(F.array_remove("_reached", F.col("_block"))).alias("_block"),
                F.lit(True).alias("_borrowed"),
            )
        )

    def _place(self) -> Column:
        """Build a struct sort key that matches the row ordering."""
        fields = []
        for index, name in enumerate(self.by):
            value = F.col(quoted(name))
            fields += [
                value.isNull().alias(f"null{index}"),
                value.alias(f"value{index}"),
            ]
        return F.struct(*fields)

    def _window(self, partition_cols: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*map(quoted, partition_cols)).orderBy(
            *(F.asc_nulls_last(quoted(name)) for name in self.by)
        )


class BlockBoundaries(NamedTuple):
    """Block lower bounds: at most ``2 * MAX_BLOCKS`` sorted values of ``key``, serialized as JSON."""

    key: Column
    key_type: str
    starts: list[str]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_block`` ID that increases with the row order and is null for groups that are not split."""
        key = F.col("_key")
        search_index = F.col("_passed")
        # Unroll the binary search into one projection per level; unlike a lambda, this supports code generation.
        search_df = df.withColumns({"_key": self.key, "_passed": F.lit(0)})
        for level in reversed(range(len(self.starts).bit_length())):
            pivot = F.get(
                self._as_array(self.starts[2**level - 1 :: 2 ** (level + 1)]),
                search_index,
            )
            search_df = search_df.withColumn(
                "_passed", 2 * search_index + F.when(pivot <= key, 1).otherwise(0)
            )
        block_id = F.when(
            F.get(self._as_array(self.starts)["grp"], search_index - 1) == key["grp"],
            search_index,
        )
        # The explode stops predicate pushdown from inlining the whole search into every filter on the block ID.
        return search_df.withColumn("_block", F.explode(F.array(block_id))).drop(
            "_key", "_passed"
        )

    def _as_array(self, json_keys: list[str]) -> Column:
        return F.from_json(
            F.lit("[" + ",".join(json_keys) + "]"),
            f"array<{self.key_type}>",
            _LOSSLESS_JSON_OPTIONS,
        )


def block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(DEFAULT_MIN_BLOCK_ROWS)))


def compute_block_boundaries(
    df: DataFrame, group_key: Column, sort_key: Column
) -> BlockBoundaries | None:
    """Return block boundaries for groups that are too large for one task, or None if there are none.

    ``group_key`` and ``sort_key`` are structs that define each row's group and its order within that group.
    """
    spark = df.sparkSession
    row_count = df.count()
    block_count = min(
        row_count // block_rows(spark), _BLOCKS_PER_TASK * task_count(spark), MAX_BLOCKS
    )
    if block_count < 2:
        return None
    key = F.struct(group_key.alias("grp"), sort_key.alias("place"))
    step = _SAMPLES_PER_BLOCK
    fraction = min(1.0, block_count * step / row_count)
    sample_df = (
        df.sample(fraction, seed=0)
        .select(key.alias("key"))
        .limit(2 * block_count * step)
    )
    group_window = Window.partitionBy("key.grp")
    rank = F.col("rank")
    size = F.col("size")
    # A null sort key sorts before every row, so a group's first block always includes its first row.
    lower_bound = F.struct(
        F.col("key.grp").alias("grp"),
        F.when(rank > 0, F.col("key.place")).alias("place"),
    )
    (lower_bounds,) = (
        sample_df.withColumn(
            "rank", F.row_number().over(group_window.orderBy("key.place")) - 1
        )
        .withColumn("size", F.count("*").over(group_window))
        .filter((size >= 2 * step) & (rank % step == 0) & (size - rank >= step))
        .agg(
            F.transform(
                F.sort_array(F.collect_list(lower_bound)),
                lambda bound: F.to_json(bound, _LOSSLESS_JSON_OPTIONS),
            )
        )
        .first()
    )
    key_type = sample_df.schema.toNullable().toDDL().removeprefix("key ")
    return BlockBoundaries(key, key_type, lower_bounds) if lower_bounds else None
