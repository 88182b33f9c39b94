"""Skew-resistant joins, group aggregates and running totals that never send all rows of a hot key to one task.

Null keys are treated like any other key. Each function scans its input twice, so the input should be cheap to read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    checkpoint_df,
    task_count,
)

CROWDED_ROWS = 1 << 16

_BUCKET_BITS = 20


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join rows to a table, salting by a hash of ``salt_by`` to distribute each key across tasks.

    A table row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(task_count(rows.sparkSession)))
    )
    aliases = {key: f"_other_{key}" for key in [*keys, "_salt"]}
    *key_conditions, salt_condition = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    # Force sort-merge joins: Spark estimates sizes from the compressed input, and could broadcast as many rows as it has.
    key_salts = (
        salted_rows.select(*aliases)
        .distinct()
        .withColumnsRenamed(aliases)
        .hint("merge")
    )
    replicated_table = key_salts.join(table, key_conditions).drop(*keys).hint("merge")
    return salted_rows.join(
        replicated_table, [*key_conditions, salt_condition], how
    ).drop("_salt", *aliases.values())


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join rows to a materialized lookup table with unique keys, broadcasting it if its measured size is small.

    Otherwise use a shuffle join, salting any key with more than ``CROWDED_ROWS`` rows.
    """
    row_count, size_bytes = table.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    if row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return _left_join(rows, F.broadcast(table), keys)
    num_salts = F.least(
        F.ceil(F.count("*") / CROWDED_ROWS), F.lit(task_count(rows.sparkSession))
    ).alias("_salt")
    hot_keys = F.broadcast(
        checkpoint_df(rows.groupBy(*keys).agg(num_salts).filter(F.col("_salt") > 1))
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted_rows = _left_join(rows, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_table = _left_join(table, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _left_join(
        salted_rows, replicated_table.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def _left_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(aliases), key_conditions or None, "left"
    ).drop(*aliases.values())


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Column | str,
) -> DataFrame:
    """Add aliased group aggregates to each row, equivalent to a window partitioned by the keys."""
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(task_count(rows.sparkSession)))
    )
    aliases = {key: f"_other_{key}" for key in [*keys, "_salt"]}
    group_totals = (
        salted_rows.groupBy(*keys)
        .agg(*aggregates, F.collect_set("_salt").alias("_salt"))
        .withColumn("_salt", F.explode("_salt"))
        .withColumnsRenamed(aliases)
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return salted_rows.join(group_totals, join_conditions).drop(
        "_salt", *aliases.values()
    )


def with_exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stripe: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of ``values`` over the preceding rows in each group. The sums are 0 for a group's first row.

    ``stripe`` must be a number that is non-decreasing in ``order``. Stripes are summed in parallel, then each is
    offset by the totals of the preceding stripes.
    """
    preceding_frame = Window.unboundedPreceding, -1
    stripe_window = (
        Window.partitionBy("_stripe.grp")
        .orderBy("_stripe.number")
        .rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy("_stripe").orderBy(*order).rowsBetween(*preceding_frame)
    )
    striped_rows = rows.withColumn(
        "_stripe", F.struct(F.struct(*keys).alias("grp"), stripe.alias("number"))
    )
    stripe_offsets = (
        striped_rows.groupBy("_stripe")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_stripe",
            F.struct(
                *(F.sum(name).over(stripe_window).alias(name) for name in values)
            ).alias("_shift"),
            F.count("*").over(stripe_window).alias("_stripes"),
        )
        .filter(F.col("_stripes") > 0)
        .drop("_stripes")
    )
    prefix_sums = {
        name: F.coalesce(F.col("_shift")[name], F.lit(0))
        + F.coalesce(F.sum(value).over(row_window), F.lit(0))
        for name, value in values.items()
    }
    return (
        striped_rows.join(stripe_offsets, "_stripe", "left")
        .withColumns(prefix_sums)
        .drop("_stripe", "_shift")
    )


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi join, using a Bloom filter to drop most unmatched rows before the shuffle."""
    return split_by_bloom_filter(rows, lookup, [key])[0].join(lookup, key, how)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches for ``lookup`` and definite non-matches.

    Each lookup key sets three bits in one of 2^20 buckets, so the broadcast Bloom filter holds at most 8 MiB of bits.
    At ten million lookup keys, the false positive rate is about 1 in 15. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*map(quoted, keys))
    one = F.lit(1).cast("long")
    bucket_idx = F.shiftrightunsigned(key_hash, 64 - _BUCKET_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(3)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = F.broadcast(
        lookup.groupBy(bucket_idx.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    may_match = (bucket_idx == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return rows.join(bloom_filter, may_match, "left_semi"), rows.join(
        bloom_filter, may_match, "left_anti"
    )
