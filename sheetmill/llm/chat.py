"""Deduplicate chat logs by prefix and render them as training text.

A service that logs every request stores a snapshot of the conversation after each turn. Rolling hashes over the turns
identify conversations that are a prefix of a longer one, an anti-join keeps the maximal ones, and only those are
rendered. No text is shuffled before the rendering step, only hashes.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.llm.text import repartition_small_file
from sheetmill.operators.hot_keys import with_exclusive_prefix_sums
from sheetmill.runtime import ScratchSpace, checkpoint_df

_TURN_ORDER = ["turn", "digest"]


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def maximal_chats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, in ChatML with the spans of assistant turns.

    The result is written to ``output`` if provided.
    """
    chats_df = format_conversations(
        repartition_small_file(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
    if output:
        chats_df.write.parquet(output)
    return chats_df


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stripe_turns: int = 1024,
) -> DataFrame:
    """Deduplicate the conversations in ``conv_id, turn, role, text`` rows and render each as a single string.

    A conversation is dropped if its roles and texts, in turn order, are a prefix of a longer conversation or duplicate
    one with a smaller id. Returns ``conv_id, n_turns, text, trained_spans``. Each span holds zero-based ``start`` and
    ``end`` code point offsets covering the text and closing of a turn that contributes to the loss. Turn numbers only
    determine order. Long conversations are hashed in parallel, in stripes of ``stripe_turns`` turn numbers, but the
    rendered text is a single value and must fit in one task.

    Null text defaults to an empty string, a null role to ``unknown`` and a null turn to 0. Rows with a null id form one
    conversation. Duplicate rows count once. Distinct rows that share a turn number are all kept and ordered
    deterministically by content hash. Text is never truncated or escaped, empty input produces empty output, and other
    columns are ignored.
    """
    high_hash, low_hash = (F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2))
    cleaned_df = (
        turns_df.select("conv_id", "turn", "role", "text")
        .fillna({"turn": 0, "role": "unknown", "text": ""})
        .withColumns(
            {
                "chat": F.struct("conv_id"),
                "digest": F.struct(high_hash.alias("high"), low_hash.alias("low")),
            }
        )
    )
    digests_df = cleaned_df.select(
        "conv_id",
        (F.col("turn") / stripe_turns).cast("long").alias("stripe"),
        *_TURN_ORDER,
    )
    with ScratchSpace(turns_df.sparkSession) as scratch:
        maximal_df = checkpoint_df(_find_maximal_chats(digests_df.distinct(), scratch))
    return _render_chats(
        cleaned_df.repartition("chat").join(maximal_df, "chat", "left_semi").distinct(),
        template,
    )


def _find_maximal_chats(digests_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``chat`` that is neither a prefix of a longer one nor a duplicate of one with a smaller id.

    A prefix hash is the sum of wide hashes of each turn and its position. Extending it takes a single addition, and
    the stripes of a long conversation can be summed in parallel.
    """
    stripe = F.col("stripe")
    positions_df = scratch.save(
        with_exclusive_prefix_sums(
            digests_df, ["conv_id"], _TURN_ORDER, stripe, {"position": F.lit(1)}
        )
    )
    high_hash, low_hash = (
        F.xxhash64("position", f"digest.{field}") for field in ("high", "low")
    )
    turn_hash = (
        high_hash.cast("decimal(19, 0)") * F.lit(Decimal(2**32))
        + F.shiftright(low_hash, 32)
    ).cast("decimal(29, 0)")
    turn_hashes_df = positions_df.select(
        "conv_id", stripe, "position", turn_hash.alias("term")
    )
    prefixes_df = scratch.save(
        with_exclusive_prefix_sums(
            turn_hashes_df, ["conv_id"], ["position"], stripe, {"before": F.col("term")}
        )
    )

    proper_prefixes_df = (
        prefixes_df.filter(F.col("position") > 0)
        .select(F.col("before").alias("hash"))
        .distinct()
    )
    return (
        prefixes_df.groupBy("conv_id")
        .agg(F.sum("term").alias("hash"))
        .groupBy("hash")
        .agg(F.min(F.struct("conv_id")).alias("chat"))
        .join(proper_prefixes_df, "hash", "left_anti")
        .select("chat")
    )


def _render_chats(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each chat as a single string, with the spans that contribute to the training loss."""
    header = F.col("head")
    body = F.col("body")
    end = F.col("end")
    cumulative_window = (
        Window.partitionBy("chat")
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.when(
        F.col("trained"), F.struct((end - F.length(body)).alias("start"), end)
    )
    turn = F.struct(
        *_TURN_ORDER, F.concat(header, body).alias("text"), span.alias("span")
    )
    return (
        turns_df.select(
            "chat",
            *_TURN_ORDER,
            F.concat(F.lit(template.opening), "role", F.lit(template.separator)).alias(
                "head"
            ),
            F.concat("text", F.lit(template.closing)).alias("body"),
            F.col("role").isin(list(template.trained_roles)).alias("trained"),
        )
        .withColumn(
            "end", F.sum(F.length(header) + F.length(body)).over(cumulative_window)
        )
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "chat.*",
            F.size("turns").alias("n_turns"),
            F.array_join("turns.text", "").alias("text"),
            F.array_compact("turns.span").alias("trained_spans"),
        )
    )
