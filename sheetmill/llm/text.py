"""Shared text helpers for word splitting, SimHash and repartitioning small inputs. None runs Python on executors."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.runtime import resolve_hadoop_path, task_count

# Tab, line feed, vertical tab, form feed, carriage return and space.
_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]+"
# The typical Parquet row group size. A smaller file is read by a single task.
_SMALL_FILE_BYTES = 128 << 20
_CHUNK_SIZE = 15
_EVERY_4TH_BIT = 0x1111111111111111
_EVERY_32ND_BIT = 0x0000000100000001
_LOW_NIBBLES = 0x0000000F0000000F
_SIGN_BIT = -(2**63)


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame across all cores if it is read from one small file; otherwise return it unchanged."""
    files = df.inputFiles()
    if len(files) != 1:
        return df
    file_system, path = resolve_hadoop_path(df.sparkSession, unquote(files[0]))
    if file_system.getFileStatus(path).getLen() >= _SMALL_FILE_BYTES:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, quoted(df.columns[0])
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN), "")


def hash_stripe(spark: SparkSession, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits into a few equally likely ranges per task, preserving hash order."""
    return F.shiftright(hash_col, 63 - task_count(spark).bit_length())


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed ``bigint``."""
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(
    df: DataFrame,
    keys: Sequence[str],
    num_features: Column,
    hash_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each distinct key with its row count (``copies``) and SimHash ``fingerprint``.

    ``num_features`` is a row's feature count, and ``hash_fn`` returns the 64-bit hash of the feature at an index. A
    fingerprint bit is set if it is set in more than half of the hashes. A row without features has fingerprint 0, and
    duplicate rows do not change the fingerprint.

    Spark interprets higher-order array functions, which is many times slower than codegen, and exploding to one row per
    feature produces too many rows. Features are therefore chunked 15 per row. Their bits are summed in 4-bit counters,
    packed 16 per ``bigint``, which are then widened to 32 bits and summed by a regular aggregation.
    """
    start, total = F.col("_first"), F.col("_count")
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(_CHUNK_SIZE)
    )
    chunks = df.withColumn("_count", num_features).withColumn(
        "_first", F.explode(chunk_starts)
    )
    hashed_df = chunks.select(
        *keys,
        start,
        F.least(total - start, F.lit(_CHUNK_SIZE)).alias("_size"),
        *(
            F.when(start + n < total, hash_fn(start + n))
            .otherwise(0)
            .alias(f"_hash{n}")
            for n in range(_CHUNK_SIZE)
        ),
    )

    hashes = [F.col(f"_hash{n}") for n in range(_CHUNK_SIZE)]
    narrow_counters = []
    for bit in range(4):
        head, *rest = (
            F.shiftright(value, bit).bitwiseAND(_EVERY_4TH_BIT) for value in hashes
        )
        # The highest counter includes the sign bit. Flip that bit during the addition to avoid overflow.
        packed_sum = reduce(operator.add, rest, head.bitwiseXOR(_SIGN_BIT))
        narrow_counters.append(packed_sum.bitwiseXOR(_SIGN_BIT).alias(f"_narrow{bit}"))
    wide_counters = [
        F.sum(
            F.shiftright(f"_narrow{bit % 4}", bit & ~3).bitwiseAND(_LOW_NIBBLES)
        ).alias(f"_wide{bit}")
        for bit in range(32)
    ]
    # Bias both packed counters so that bit 30 is set exactly when a count exceeds half the number of features.
    bias = (2**30 - 1 - F.shiftright(F.sum("_size"), 1)) * _EVERY_32ND_BIT
    bit_counts_df = (
        hashed_df.select(*keys, start, "_size", *narrow_counters)
        .groupBy(*keys)
        .agg(
            *wide_counters,
            bias.alias("_head_start"),
            F.count_if(start == 0).alias("copies"),
        )
    )
    majority_bits = (
        F.shiftleft(
            F.shiftright(F.col(f"_wide{bit}") + F.col("_head_start"), 30).bitwiseAND(
                _EVERY_32ND_BIT
            ),
            bit,
        )
        for bit in range(32)
    )
    fingerprint = reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits)
    return bit_counts_df.select(*keys, "copies", fingerprint.alias("fingerprint"))
