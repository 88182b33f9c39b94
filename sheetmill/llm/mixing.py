"""Weighted source mixing in fixed-length blocks, using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard draws
multinomial block counts from the sources. A source's draws are numbered across all shards and mapped to its blocks by
a different pseudorandom permutation in each epoch, so blocks are sampled without replacement within an epoch.
Blocks are then joined to shard slots by index. Tokens are words delimited by ASCII whitespace.

Random sampling alone would miss a small source's target by a wide margin, so each source is capped at its quota and any
shortfall goes into a few trailing shards. A source's last block is truncated to meet its target word count exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.llm.text import hash_stripe, split_on_whitespace, repartition_small_file
from sheetmill.operators import measures
from sheetmill.operators.hot_keys import with_exclusive_prefix_sums
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import broadcast_if_few_rows, checkpoint_df, task_count

SOURCE_WEIGHTS = (5, 2, 1)

_PERMUTATION_STEPS = 48
_SHARDS_PER_STRIPE = 4096
_DRAW_RANGES = 4096


def build_source_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the weighted mix and return each document's sampled word count, with its source's size and target.

    If ``output`` is given, the mixed blocks are also written there, repartitioned by shard and sorted by shard and slot.
    """
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    mix = plan_weighted_mix(docs)
    if output:
        mix.blocks(docs).repartition("shard").sortWithinPartitions(
            "shard", "slot"
        ).write.parquet(output)
    return mix.usage()


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1, and at most three epochs per source."""
    sizes = measure(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. It contains no text, so planning shuffles only a few numbers per document.

    ``sources`` has ``source, source_size, target``. ``spans`` has one row per run of a document's words in a sampled
    block: ``shard, slot, source, epoch, doc, start`` (in the document), ``length`` and ``offset`` (in the block).
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken`` per document; ``taken`` includes repeated words."""
        sampled_counts = self.spans.groupBy("doc").agg(F.sum("length").alias("taken"))
        return (
            self.sizes.join(sampled_counts, "doc", "left")
            .join(
                self.sources.withColumnRenamed("source", "name"),
                F.col("source").eqNullSafe(F.col("name")),
            )
            .select(
                "doc.doc_id",
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixed data as one ``shard, slot, source, words`` row per sampled block."""
        span = F.struct("shard", "slot", "start", "length", "offset")
        spans_by_doc = self.spans.groupBy("doc").agg(
            F.collect_list(span).alias("spans")
        )
        return (
            docs.select(_document_key(), "source", "text")
            .dropDuplicates(["doc"])
            .join(spans_by_doc, "doc")
            # The explode makes Spark split each text once rather than once per span.
            .select(
                "source",
                "spans",
                F.explode(F.array(split_on_whitespace(F.col("text")))).alias("words"),
            )
            .select("source", "words", F.inline("spans"))
            .withColumn("words", F.slice("words", F.col("start") + 1, F.col("length")))
            .groupBy("shard", "slot", "source")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("offset", "words")))["words"]
                ).alias("words")
            )
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as whole documents, emitting a row of ``docs`` each time its middle word is sampled."""
        contains_midpoint = F.floor(F.col("size") / 2).between(
            F.col("start"), F.col("start") + F.col("length") - 1
        )
        repeat_counts = (
            self.spans.filter(contains_midpoint)
            .groupBy("doc")
            .agg(F.count("*").cast("int").alias("repeats"))
        )
        return (
            docs.select(_document_key(), F.struct("*").alias("given"))
            .join(repeat_counts, "doc")
            .dropDuplicates(["doc"])
            .select(F.inline(F.array_repeat("given", F.col("repeats"))))
        )


def measure(docs: DataFrame) -> DataFrame:
    """Count the words in ``doc_id, source, text`` rows and return a checkpointed ``doc, source, size`` DataFrame.

    Null and empty texts have size 0, and null is treated as a separate source. Rows with the same id, source and text
    are deduplicated. Other columns are ignored.
    """
    word_count = F.size(split_on_whitespace(F.col("text"))).cast("long")
    return checkpoint_df(
        docs.select(_document_key(), "source", word_count.alias("size")).distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` by cycling ``pattern`` over the sorted sources, nulls last."""
    sources = checkpoint_df(sizes.select("source").distinct())
    weight_index = (F.col("place") % len(pattern)).cast("int")
    ranked_sources = RowOrder([], ["source"]).measure(
        sources, {"place": measures.position()}
    )
    return ranked_sources.select(
        "source", F.get(F.lit(list(pattern)), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count in ``sizes``, allocated by the ``source, weight`` rows.

    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed among the others by weight. Sources
    without a positive weight are excluded, and multiple weights for a source are summed. The result is deterministic for
    the same data and seed, regardless of partitioning. Long documents span several blocks; empty input gives no blocks.
    """
    source_size, words, blocks, quota = map(
        F.col, ["source_size", "words", "blocks", "quota"]
    )
    # A source's quota is all its blocks for each full epoch, plus enough blocks to cover the remaining words.
    required_blocks = F.floor(words / source_size) * blocks + F.ceil(
        words % source_size / block_words
    )
    sources = (
        _compute_source_targets(sizes, weights, fraction, max_epochs)
        .withColumns(
            {
                "words": F.rint("target").cast("long"),
                "blocks": F.ceil(source_size / block_words),
            }
        )
        .withColumn("quota", F.when(words == 0, 0).otherwise(required_blocks))
        .withColumn("is_named", F.isnotnull("source"))
    )
    sources = RowOrder([], ["is_named", "source"]).measure(
        sources, {"tickets": measures.running_sum(quota)}
    )
    sources = broadcast_if_few_rows(
        checkpoint_df(sources.withColumn("first_ticket", F.col("tickets") - quota))
    )

    draw = F.col("draw")
    epoch = F.col("epoch")
    index = F.col("index")
    same_source = F.col("source").eqNullSafe(F.col("name"))
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source", draw), "source", draw
    )
    full_blocks = F.floor(source_size / block_words)
    permuted_index = permute_index(
        index, full_blocks, F.xxhash64(F.lit(seed), "source", epoch)
    )
    slots = (
        _generate_draws(sources, shard_blocks, seed)
        # A few count rows explode into many draws, so the partition count must not depend on input size.
        .repartition(task_count(sizes.sparkSession), "shard")
        .join(sources.withColumnRenamed("source", "name"), same_source)
        .withColumns({"epoch": F.floor(draw / blocks), "index": draw % blocks})
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source",
            epoch,
            # Any partial block comes last in every epoch, so a draw's number determines how many words precede it.
            F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            (words - epoch * source_size - index * block_words).alias("words_left"),
        )
    )

    block_spans = _compute_block_spans(sizes, block_words, seed).withColumnsRenamed(
        {"source": "name", "block": "number"}
    )
    spans = (
        slots.join(
            block_spans, same_source & F.col("block").eqNullSafe(F.col("number"))
        )
        .filter(F.col("offset") < F.col("words_left"))
        .withColumn("length", F.least("length", F.col("words_left") - F.col("offset")))
        .drop("name", "number", "words_left")
    )
    return MixPlan(sizes, sources.select("source", "source_size", "target"), spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each step pairs up all indices and a hash decides
    whether to swap each pair, so it works for any size and needs neither a lookup table nor a sort.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.shiftright(F.xxhash64(key, step), 1) - position, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_STEPS)), index, swap_or_not
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes different documents with the same id."""
    return F.struct("doc_id", F.xxhash64("source", "text").alias("version")).alias(
        "doc"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap / weight. Capping the first k and allocating the remainder by weight never
    overestimates the scale factor and is exact for the correct k, so the factor is the maximum of these estimates.
    """
    weight, cap = F.col("weight"), F.col("cap")
    weights = (
        weights.filter(weight > 0)
        .groupBy(F.col("source").alias("name"))
        .agg(F.sum(weight.cast("double")).alias("weight"))
    )
    sources = checkpoint_df(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, F.col("source").eqNullSafe(F.col("name")), "left")
        .withColumn(
            "cap",
            F.when(weight.isNull(), 0).otherwise(max_epochs * F.col("source_size")),
        )
        .withColumn("roomiest_first", -cap / weight)
    )
    total_words, total_cap = (
        total or 0 for total in sources.agg(F.sum("source_size"), F.sum(cap)).first()
    )
    running_sums = {
        "their_caps": measures.running_sum(cap),
        "their_weight": measures.running_sum(weight),
    }
    scale_estimate = F.try_divide(
        float(fraction) * total_words - (total_cap - F.col("their_caps")),
        "their_weight",
    )
    (scale,) = (
        RowOrder([], ["roomiest_first", "source"])
        .measure(sources, running_sums)
        .agg(F.max(scale_estimate))
        .first()
    )
    target = F.when(weight.isNull(), 0).otherwise(F.least(cap, weight * F.lit(scale)))
    return sources.select("source", "source_size", target.alias("target"))


def _generate_draws(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return ``shard, source, draw`` rows, numbering each source's draws from 0 to ``quota - 1``."""
    quota, first_ticket, ticket, draw_count, first_draw = map(
        F.col, ["quota", "first_ticket", "ticket", "drawn", "first"]
    )
    active_sources = sources.filter(quota > 0).select("source", quota, first_ticket)
    num_slots = active_sources.agg(F.sum(quota)).first()[0] or 0

    # Each slot draws a random integer (ticket) and each source owns a quota-sized range, so shard counts are multinomial.
    bucket_width = num_slots // _DRAW_RANGES + 1
    last_ticket = first_ticket + quota - 1
    buckets = F.sequence(
        F.floor(first_ticket / bucket_width), F.floor(last_ticket / bucket_width)
    )
    source_buckets = active_sources.withColumn("ticket_range", F.explode(buckets))
    tickets = sources.sparkSession.range(num_slots).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(num_slots)).alias("ticket"),
    )
    in_source_range = (
        F.floor(ticket / bucket_width) == F.col("ticket_range")
    ) & ticket.between(first_ticket, last_ticket)
    counts = (
        tickets.join(source_buckets, in_source_range)
        .groupBy("shard", "source", "quota")
        .agg(F.count("*").alias("drawn"))
    )
    counts = checkpoint_df(counts)
    random_draws = (
        with_exclusive_prefix_sums(
            counts,
            ["source"],
            ["shard"],
            F.floor(F.col("shard") / _SHARDS_PER_STRIPE),
            {"first": draw_count},
        )
        .filter(first_draw < quota)
        .select(
            "shard",
            "source",
            F.explode(
                F.sequence(first_draw, F.least(first_draw + draw_count, quota) - 1)
            ).alias("draw"),
        )
    )

    totals = counts.groupBy(F.col("source").alias("name")).agg(
        F.sum(draw_count).alias("drawn")
    )
    draws_per_shard = F.ceil(shard_blocks * quota / num_slots)
    trailing_shard = math.ceil(num_slots / shard_blocks) + F.floor(
        (F.col("draw") - draw_count) / draws_per_shard
    )
    shortfall_draws = (
        active_sources.join(totals, F.col("source").eqNullSafe(F.col("name")), "left")
        .fillna({"drawn": 0})
        .filter(draw_count < quota)
        .withColumn("draw", F.explode(F.sequence(draw_count, quota - 1)))
        .select(trailing_shard.alias("shard"), "source", "draw")
    )
    return random_draws.union(shortfall_draws)


def _compute_block_spans(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document word spans that make up each ``source, block``."""
    doc_offset = F.col("at")
    size = F.col("size")
    block = F.col("block")
    non_empty_docs = sizes.filter(size > 0).withColumn(
        "turn", F.xxhash64(F.lit(seed), "doc")
    )
    stripe = hash_stripe(sizes.sparkSession, F.col("turn"))
    span_start = F.greatest(doc_offset, block * block_words)
    span_end = F.least(doc_offset + size, (block + 1) * block_words)
    return (
        with_exclusive_prefix_sums(
            non_empty_docs, ["source"], ["turn", "doc"], stripe, {"at": size}
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(doc_offset / block_words),
                    F.floor((doc_offset + size - 1) / block_words),
                )
            ),
        )
        .withColumns(
            {
                "start": span_start - doc_offset,
                "length": span_end - span_start,
                "offset": span_start % block_words,
            }
        )
        .select("source", "block", "doc", "size", "start", "length", "offset")
    )
