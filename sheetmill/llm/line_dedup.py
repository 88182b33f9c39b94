"""Corpus-wide exact and fuzzy line deduplication, using only DataFrame operations.

Each line is normalised to its lowercase words. Two lines are linked if their normalised texts are similar by edit
distance, and the first occurrence in each connected component is kept.

By the pigeonhole principle, k edits leave one of a line's k + 1 blocks intact, so similar lines share long n-grams.
Every n-gram of a line is hashed, and those with the smallest hashes, its *anchors*, are used as join keys. SimHash
blocks are unsuitable here: changing one word flips several bits of a line's fingerprint.

The first pass sorts each anchor's lines by length and compares each with its predecessor, which connects a cluster of
near-duplicates of any size in linear time. The second pass compares the anchor's remaining pairs, skipping those already
in the same component. Its runtime is quadratic in the number of dissimilar lines that share a passage. These pairs are
evaluated in the task that generates them, so only matches are stored, and the lines are shuffled in bounded batches.

There are no false positives, and no false negatives as long as the edits leave a shared anchor intact. Pairs with changed
words or a few typos are therefore found at any length, but a pair with edits in most of its words can be missed.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.llm.components import connected_components
from sheetmill.llm.text import repartition_small_file
from sheetmill.operators.hot_keys import lookup_join, split_by_bloom_filter
from sheetmill.runtime import (
    ScratchSpace,
    checkpoint_df,
    rebind_to_session,
    clone_session,
    task_count,
)

_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "no"]
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_OTHER_CHARACTER = r"[^\p{L}\p{M}\p{N}]"
# Matches any word separator other than a single space. The leading ASCII class is a fast path for most characters.
_GAP = rf"(?![{string.ascii_lowercase}]| {_WORD_CHARACTER}){_OTHER_CHARACTER}+"
_WIDTH_STEP, _WIDEST = 4, 20
_VERY_SHORT, _SHORT = 14, 32
_LOOKAHEAD_WORDS = 8
_CELL_SIDE = 512
# Up to this many characters are always shuffled in a single batch.
_SMALLEST_WAVE = 1 << 27
# Up to this edit threshold, the exact edit distance is cheaper to compute than its upper bounds.
_FEW_EDITS = 200
# Second-pass pairs rarely match, and upper bounds can only confirm a match, so they pay off at a much higher threshold.
_FEW_EDITS_ACROSS_GROUPS = 2000
# Number of preceding anchors stored with each line, used to skip redundant comparisons.
_RECALLED_ANCHORS = 6
_SETTINGS = {
    # Every step is materialised as a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # A join can only spill the rows buffered for one key once they exceed this count.
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": 8 * _CELL_SIDE,
    # The JVM does not JIT-compile larger methods, so the per-pair predicate would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}


def fuzzy_line_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all documents with duplicate and near-duplicate lines removed, and write them to ``output`` if given."""
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text"))
    if output:
        deduplicated.write.parquet(output)
    return deduplicated


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    anchors: int = 28,
    tile_size: int = 1 << 16,
) -> DataFrame:
    """Deduplicate lines across ``doc_id, text`` rows and add ``n_lines`` and ``n_removed`` columns.

    Candidate lines match if ``1 - edit distance / longer length`` of their normalised texts is at least
    ``min_similarity``; the search is designed for 0.8 and above. More ``anchors`` per line improve recall for pairs with
    many scattered edits. Anchors with more than ``tile_size`` lines are split across tasks. The first occurrence by
    ``doc_id`` (nulls first) and line number is kept unchanged. Lines without a letter or digit are always kept.

    Null text stays null, text with all lines removed becomes empty, and empty input gives empty output. Texts and lines
    may have any length. Rows with the same id and text are treated as one document and get the same result. Other
    columns are preserved, except that existing ``n_lines`` and ``n_removed`` columns are replaced.
    """
    spark = clone_session(docs.sparkSession, _SETTINGS)
    texts = rebind_to_session(
        spark, docs.select("doc_id", F.hash("text").alias("version"), "text")
    )
    lines = texts.select(
        *_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("no", "line")
    )
    content_lines = lines.filter(F.col("line").rlike(_WORD_CHARACTER))
    normalised_cols = F.struct(*_PLACE).alias("place"), F.trim(
        F.regexp_replace(F.lower("line"), _GAP, " ")
    ).alias("normal")
    distinct_lines = (
        content_lines.select(*normalised_cols)
        # Grouping by a 128-bit hash is much cheaper than grouping by the normalised text.
        .groupBy(
            F.xxhash64("normal").alias("digest"),
            F.xxhash64(F.lit(1), "normal").alias("second_digest"),
        ).agg(F.min("place").alias("place"), F.first("normal").alias("normal"))
    )
    with ScratchSpace(spark) as scratch:
        with ScratchSpace(spark) as anchor_scratch:
            anchor_index = anchor_scratch.save(
                _extract_anchors(distinct_lines, anchors, min_similarity)
            )
            members = scratch.save(
                _in_order(
                    _members(anchor_index, tile_size, anchor_scratch), min_similarity
                )
            )
            first_occurrences = scratch.save(
                anchor_index.filter(F.col("start") == 0).select("place.*")
            )
        adjacent_pairs = scratch.save(_neighbours(members, min_similarity))
        unresolved = members.filter("unsettled").select("anchor", "line.*")
        candidate_keys = adjacent_pairs.select(F.inline(F.array("a", "b"))).union(
            unresolved.select("place.*")
        )
        candidate_lines = scratch.save(
            split_by_bloom_filter(lines, candidate_keys, _PLACE)[0].select(
                *normalised_cols
            )
        )
        components = scratch.save(
            connected_components(_verified(adjacent_pairs, candidate_lines))
        )
        grids = _build_comparison_grids(
            unresolved, components, candidate_lines, min(tile_size, _CELL_SIDE), scratch
        )
        edges = [
            scratch.save(_links_across_groups(batch, min_similarity))
            for batch in _split_into_batches(grids)
        ]
        near_duplicates = components.union(
            connected_components(reduce(DataFrame.union, edges))
        )
        removed = (
            content_lines.select(_PLACE)
            .subtract(first_occurrences)
            .union(near_duplicates.select("node.*"))
        )
        removed = checkpoint_df(
            removed.groupBy(_DOCUMENT).agg(F.collect_set("no").alias("removed"))
        )
    return _drop_removed_lines(docs, removed)


def _extract_anchors(
    distinct_lines: DataFrame, anchors: int, min_similarity: float
) -> DataFrame:
    """Return ``anchor, place, length, start`` for each line's first n-gram and about ``anchors`` more.

    Short lines need narrow n-grams so that some survive an edit, while long lines need wide ones to avoid chance matches.
    The width therefore grows each time the length doubles, and a line that could match one of the next width gets anchors
    of both. One edit can change every n-gram of a very short line, so its deletion variants are also used as anchors.
    """
    length, width, start, anchor = map(F.col, ["length", "width", "start", "anchor"])

    def build_line_spec(line_length: Column) -> Column:
        ngram_width = F.least(
            _WIDTH_STEP * F.greatest(F.ceil(F.log2(line_length)) - 3, F.lit(1)),
            F.lit(_WIDEST),
        )
        return F.struct(
            F.col("normal").alias("text"), ngram_width.cast("int").alias("width")
        )

    def build_variant_spec(variant: Column) -> Column:
        return F.struct(variant.alias("text"), F.lit(_WIDEST).alias("width"))

    base_spec = build_line_spec(length)
    longer_spec = build_line_spec(length / min_similarity)
    variants = F.when(
        length <= _VERY_SHORT, _deletion_variants(F.col("normal"), min_similarity)
    ).otherwise(F.array())
    ngram_specs = F.when(
        base_spec["width"] == longer_spec["width"], F.array(base_spec)
    ).otherwise(F.array(base_spec, longer_spec))
    # UTF-16 allows slicing an n-gram by byte offset, without scanning the preceding text.
    utf16_bytes = F.encode(F.concat(F.lit(" "), "text", F.lit(" ")), "UTF-16LE")
    last_start = F.greatest(F.shiftright(F.octet_length("units"), 1) - width, F.lit(0))
    sample_rate = F.least(anchors / (last_start + 1), F.lit(1.0))
    return (
        distinct_lines.withColumn("length", F.length("normal"))
        .select(
            "place",
            length,
            F.inline(F.concat(ngram_specs, F.transform(variants, build_variant_spec))),
        )
        .withColumn("units", utf16_bytes)
        .withColumn("limit", ((2 * sample_rate - 1) * (2.0**63 - 1024)).cast("long"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn(
            "anchor", F.xxhash64(F.substring("units", 2 * start + 1, 2 * width))
        )
        # Always keep the first n-gram: a line with few distinct n-grams may have no hash below the limit.
        .filter((anchor <= F.col("limit")) | (start == 0))
        .select(anchor, "place", length, start)
    )


def _deletion_variants(line: Column, min_similarity: float) -> Column:
    """Return a very short line's deletion variants within the edit threshold. Similar lines share at least one."""

    def generate_single_deletions(text: Column) -> Column:
        # The position past the end yields the unchanged text.
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )

    variants = F.array(line)
    for _ in range(int(_VERY_SHORT * (1.0 - min_similarity) + 1e-9)):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return F.filter(
        variants, lambda text: F.length(text) >= F.length(line) * min_similarity - 1e-9
    )


def _members(
    anchor_index: DataFrame, tile_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines of each repeated anchor, with its ``first`` and ``last`` offset in the line and a ``tile`` key.

    Hot anchors are salted into several tiles. Each anchor distributes its lines differently, which connects the tiles.
    """
    size = F.col("size")
    shared_anchors = scratch.save(
        anchor_index.groupBy("anchor").agg(F.count("*").alias("size")).filter(size > 1)
    )
    hot_anchors = shared_anchors.select(
        "anchor", F.ceil(size / tile_size).alias("tiles")
    ).filter(F.col("tiles") > 1)
    candidates = lookup_join(
        split_by_bloom_filter(anchor_index, shared_anchors, ["anchor"])[0],
        hot_anchors,
        ["anchor"],
        "place",
    )
    tile = F.xxhash64("anchor", F.pmod(F.xxhash64("place", "anchor"), "tiles")).alias(
        "tile"
    )
    return (
        candidates.select(
            "anchor",
            tile,
            F.col("tiles").isNotNull().alias("is_split"),
            "place",
            "length",
            "start",
        )
        .repartition("tile")
        .groupBy("anchor", "tile", "is_split", "place", "length")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )


def _in_order(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``line`` of an ``anchor`` with the ``previous`` line in its tile, ordered by length.

    A line is flagged ``unsettled`` unless length alone rules out all of the anchor's lines except its two neighbours.
    """
    length = F.col("length")
    line = F.struct("place", "length", "first", "last")
    # Short lines often tie on length and are cheap to compare, so break ties differently for each anchor.
    tiebreaker = F.when(length <= _SHORT, F.xxhash64("tile", "place"))
    by_length = Window.partitionBy("tile").orderBy(length, tiebreaker, "place")
    lag_length = F.lag(length, 2).over(by_length)
    lead_length = F.lead(length, 2).over(by_length)
    may_match_shorter = length - lag_length <= _max_edit_distance(
        length, min_similarity
    )
    may_match_longer = lead_length - length <= _max_edit_distance(
        lead_length, min_similarity
    )
    is_unresolved = (F.col("is_split") | may_match_shorter | may_match_longer).alias(
        "unsettled"
    )
    return members.select(
        "anchor",
        line.alias("line"),
        F.lag(line).over(by_length).alias("previous"),
        is_unresolved,
    )


def _neighbours(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return the keys ``a < b`` of adjacent lines in a tile, with their edit threshold in ``edits``.

    These pairs only seed the connected components. :func:`_links_across_groups` evaluates all remaining pairs.
    """
    previous = F.col("previous")
    current = F.col("line")
    edits = _max_edit_distance(current["length"], min_similarity)
    line_keys = previous["place"], current["place"]
    return (
        members.filter(
            _is_aligned(
                previous, current, current["length"] - previous["length"], edits
            )
        )
        .select(
            F.least(*line_keys).alias("a"),
            F.greatest(*line_keys).alias("b"),
            edits.alias("edits"),
        )
        .distinct()
    )


def _build_comparison_grids(
    members: DataFrame,
    groups: DataFrame,
    suspects: DataFrame,
    cell_side: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the lines of anchors that span several components, with their text, ``root`` and ``earlier`` anchors.

    An anchor's pairs form a grid: lines outside its ``largest`` component are hashed into ``rows`` and all lines into
    ``columns``. Each cell has about ``cell_side`` by ``cell_side`` lines, or more if cells would outnumber tasks.
    """
    root = F.col("root")
    size = F.col("size")
    count = F.col("count")
    num_tasks = task_count(members.sparkSession)
    joined = members.join(groups.toDF("place", "root").hint("merge"), "place", "left")
    labelled = scratch.save(joined.withColumn("root", F.coalesce(root, "place")))
    grid_shapes = scratch.save(
        labelled.groupBy("anchor", root)
        .count()
        .groupBy("anchor")
        .agg(F.sum(count).alias("size"), F.max(F.struct(count, root)).alias("largest"))
        .withColumn(
            "rows",
            F.least(
                F.ceil((size - F.col("largest.count")) / cell_side),
                F.lit(math.isqrt(num_tasks)),
            ),
        )
        .filter(F.col("rows") > 0)
        .withColumn(
            "columns", F.ceil(F.least(size / cell_side, num_tasks / F.col("rows")))
        )
        .select("anchor", F.col("largest.root").alias("largest"), "rows", "columns")
    )
    lookback_window = (
        Window.partitionBy("place")
        .orderBy("first", "anchor")
        .rowsBetween(-_RECALLED_ANCHORS, -1)
    )
    return scratch.save(
        lookup_join(labelled, grid_shapes, ["anchor"], "place")
        .filter(F.col("rows").isNotNull())
        .withColumn(
            "earlier",
            F.collect_list(F.struct("anchor", "first", "last")).over(lookback_window),
        )
        .join(suspects.dropDuplicates(["place"]).hint("merge"), "place")
    )


def _split_into_batches(grids: DataFrame) -> list[DataFrame]:
    """Replicate each ``line`` to every ``cell`` in its grid row and column, and split the cells into sequential batches.

    A line's text is shuffled once per cell. Each batch holds about twice the total text of all lines, at any scale.
    """
    rows, columns, cell, length = map(F.col, ["rows", "columns", "cell", "length"])
    in_largest = (F.col("root") == F.col("largest")).alias("in_largest")
    row = F.when(~in_largest, F.pmod(F.xxhash64("place"), rows))
    column = F.pmod(F.xxhash64("place"), columns)
    column_cells = F.sequence(column, rows * columns - 1, columns)
    cells = F.when(in_largest, column_cells).otherwise(
        F.array_union(column_cells, F.sequence(row * columns, (row + 1) * columns - 1))
    )
    length_at_first_anchor = F.when(F.size("earlier") == 0, length)
    shuffled_chars, input_chars = grids.agg(
        F.sum(length.cast("long") * F.size(cells)), F.sum(length_at_first_anchor)
    ).first()
    num_batches = math.ceil(
        (shuffled_chars or 1) / max(2 * (input_chars or 0), _SMALLEST_WAVE)
    )
    side_flags = (F.floor(cell / columns) == row).alias("in_row"), (
        cell % columns == column
    ).alias("in_column")
    line = F.struct(
        "length", "first", "last", "earlier", "normal", "root", in_largest, *side_flags
    ).alias("line")
    replicated = grids.withColumn("cell", F.explode(cells)).select("anchor", cell, line)
    return [
        replicated.filter(F.pmod(F.xxhash64(cell, "anchor"), num_batches) == batch_id)
        for batch_id in range(num_batches)
    ]


def _links_across_groups(wave: DataFrame, min_similarity: float) -> DataFrame:
    """Return the component roots ``a, b`` of similar lines that share a cell but belong to different components.

    Every such pair has a line outside the anchor's largest component, so only those lines are paired with all others.
    Each line carries its text, so only matching pairs are ever shuffled or stored.
    """
    line, left, right = map(F.col, ["line", "one", "other"])
    # A few rows can produce many pairs, so the partition count must not depend on input size.
    cells = wave.repartition(task_count(wave.sparkSession), "anchor", "cell")

    def select_join_side(alias: str, side_flag: str) -> DataFrame:
        # Unlike a filter, explode is not pushed below the shuffle, so both sides reuse the same exchange.
        return cells.select(
            "anchor",
            "cell",
            F.explode(F.when(line[side_flag], F.array(line))).alias(alias),
        ).hint("merge")

    edits = _max_edit_distance(
        F.greatest(left["length"], right["length"]), min_similarity
    )
    length_diff = right["length"] - left["length"]
    should_compare = (
        _is_aligned(left, right, length_diff, edits)
        & (right["in_largest"] | (left["root"] < right["root"]))
        & ~_aligned_at_earlier_anchor(
            left["earlier"], right["earlier"], length_diff, edits
        )
    )
    pairs = select_join_side("one", "in_row").join(
        select_join_side("other", "in_column"), ["anchor", "cell"]
    )
    # Dissimilar lines differ most at the end farthest from their shared passage.
    suffixes_first = 2 * left["first"] < left["length"]
    matches = _similar(
        pairs,
        left["normal"],
        right["normal"],
        edits,
        should_compare,
        suffixes_first,
        _FEW_EDITS_ACROSS_GROUPS,
    )
    return matches.select(left["root"].alias("a"), right["root"].alias("b")).distinct()


def _aligned_at_earlier_anchor(
    ones: Column, others: Column, length_diff: Column, edits: Column
) -> Column:
    """Check whether two lines align at an earlier shared anchor, in which case they are compared there.

    Lines containing the same passage share a run of anchors, but the shorter line has additional anchors in between.
    """

    def has_aligned_match(entry: Column) -> Column:
        return F.exists(
            others,
            lambda other: (entry["anchor"] == other["anchor"])
            & _is_aligned(entry, other, length_diff, edits),
        )

    return F.exists(ones, has_aligned_match)


def _max_edit_distance(longer_length: Column, min_similarity: float) -> Column:
    return (longer_length * (1.0 - min_similarity) + 1e-9).cast("int")


def _is_aligned(
    entry: Column, other: Column, length_diff: Column, edits: Column
) -> Column:
    """Check whether ``edits`` can cover two lines' length differences both before and after a shared anchor."""
    min_shift = other["first"] - entry["last"]
    max_shift = other["last"] - entry["first"]
    return (
        (F.abs(length_diff) <= edits)
        & (2 * min_shift <= length_diff + edits)
        & (2 * max_shift >= length_diff - edits)
    )


def _verified(pairs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the pairs ``a, b`` whose edit distance is within their ``edits`` threshold."""
    a_lines, b_lines = (
        suspects.dropDuplicates(["place"]).toDF(side, f"{side}_line") for side in "ab"
    )
    # Even a few rows can be expensive to compare, so the partition count must not depend on input size.
    text_pairs = (
        pairs.join(a_lines, "a")
        .repartition(task_count(pairs.sparkSession), "b")
        .join(b_lines, "b")
    )
    return _similar(
        text_pairs, F.col("a_line"), F.col("b_line"), F.col("edits"), F.lit(True)
    ).select("a", "b")


def _similar(
    pairs: DataFrame,
    left: Column,
    right: Column,
    edits: Column,
    is_due: Column,
    endings_first: Column | bool = False,
    few_edits: int = _FEW_EDITS,
) -> DataFrame:
    """Return the pairs that satisfy ``is_due`` and are within ``edits``. Distance bounds resolve most of them."""
    a_words = F.col("a_words")
    b_words = F.col("b_words")
    is_long = edits > few_edits
    words = F.when(
        is_long,
        F.struct(
            F.split(left, " ").alias("a_words"), F.split(right, " ").alias("b_words")
        ),
    )
    is_match_by_bound = (_wordwise_edit_distance(a_words, b_words) <= edits) | (
        _edit_distance_upper_bound(a_words, b_words) <= edits
    )
    is_within_distance = _is_within_edit_distance(left, right, edits, endings_first)
    return (
        # Spark may reorder ANDed predicates, which would evaluate the expensive check first.
        pairs.filter(F.when(is_due, is_long | is_within_distance))
        # inline_outer stops Spark from copying the splits into the lambdas, where they would run for every word.
        .select("*", F.inline_outer(F.array(words))).filter(
            ~is_long | is_match_by_bound | is_within_distance
        )
    )


def _is_within_edit_distance(
    left: Column, right: Column, edits: Column, endings_first: Column | bool = False
) -> Column:
    """Check whether the edit distance is at most ``edits``.

    Trimming the same number of characters from the same end of both texts never increases their distance. Prefixes and
    suffixes are therefore compared first, which rejects most dissimilar texts at a fraction of the cost.
    """
    lengths = F.length(left), F.length(right)
    remaining_edits = edits - F.abs(lengths[0] - lengths[1])
    trim_length = F.greatest(
        F.least(*lengths) - F.shiftright(7 * remaining_edits + edits, 2) - 4, F.lit(0)
    )

    def get_affixes(use_suffix: Column) -> list[Column]:
        start = F.when(use_suffix, trim_length + 1).otherwise(1)
        return [
            F.substr(text, start, length - trim_length)
            for text, length in zip((left, right), lengths)
        ]

    text_pairs = (
        get_affixes(F.lit(endings_first)),
        get_affixes(~F.lit(endings_first)),
        (left, right),
    )
    first_check, second_check, full_check = (
        F.call_function("levenshtein", *texts, edits) >= 0 for texts in text_pairs
    )
    return F.when(first_check, F.when(second_check, full_check))


def _wordwise_edit_distance(left_words: Column, right_words: Column) -> Column:
    """Sum the edit distances between words at the same position, or return null if the word counts differ."""
    costs = F.zip_with(
        left_words,
        right_words,
        lambda left, right: F.when(left != right, F.levenshtein(left, right)),
    )
    total = F.aggregate(F.array_compact(costs), F.lit(0), lambda acc, cost: acc + cost)
    return F.when(F.size(left_words) == F.size(right_words), total)


def _edit_distance_upper_bound(left_words: Column, right_words: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time, which is enough to resolve most long pairs.

    Words of the left text are greedily matched, in order, within a short lookahead in the right text. Between two
    matches, the unmatched text on one side is replaced by the unmatched text on the other.
    """
    zero = F.lit(0)

    def make_state(right_pos: Column, gap: Column, cost: Column) -> Column:
        return F.struct(right_pos.alias("passed"), gap.alias("gap"), cost.alias("cost"))

    def align_word(state: Column, word: Column) -> Column:
        right_pos = state["passed"]
        gap = state["gap"]
        cost = state["cost"]
        match_offset = F.array_position(
            F.slice(right_words, right_pos + 1, _LOOKAHEAD_WORDS), word
        ).cast("int")
        skipped_chars = F.length(
            F.array_join(F.slice(right_words, right_pos + 1, match_offset), " ")
        ) - F.length(word)
        return (
            F.when(
                (gap == 0) & (F.get(right_words, right_pos) == word),
                make_state(right_pos + 1, zero, cost),
            )
            .when(
                match_offset > 0,
                make_state(
                    right_pos + match_offset,
                    zero,
                    cost + F.greatest(gap, skipped_chars),
                ),
            )
            .otherwise(make_state(right_pos, gap + F.length(word) + 1, cost))
        )

    def add_trailing_cost(state: Column) -> Column:
        remaining_words = F.slice(right_words, state["passed"] + 1, F.size(right_words))
        return state["cost"] + F.greatest(
            state["gap"], F.length(F.array_join(remaining_words, " ")) + 1
        )

    return F.aggregate(
        left_words, make_state(zero, zero, zero), align_word, add_trailing_cost
    )


def _drop_removed_lines(docs: DataFrame, removed_lines: DataFrame) -> DataFrame:
    """Drop the lines listed in ``removed`` from each document and add ``n_lines`` and ``n_removed``."""
    input_df = docs.drop("n_lines", "n_removed")
    input_row = F.col("given")
    removed = F.col("removed")
    lines = F.split("given.text", "\n")
    removals = removed_lines.toDF("its_doc_id", "its_version", "removed").hint(
        "shuffle_hash"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    # The single-element array binds the lines to a lambda variable, so the text is split only once.
    text = F.when(removed.isNull(), input_row["text"]).otherwise(
        F.transform(F.array(lines), rebuild_text)[0]
    )
    newline_count = F.octet_length(input_row["text"]) - F.octet_length(
        F.replace(input_row["text"], F.lit("\n"))
    )
    return (
        input_df.select(
            F.struct("*").alias("given"), "doc_id", F.hash("text").alias("version")
        )
        .join(
            removals,
            [F.col(name).eqNullSafe(F.col(f"its_{name}")) for name in _DOCUMENT],
            "left",
        )
        # The explode blocks pushdown of downstream filters on the text, which would otherwise rebuild it twice.
        .withColumn("text", F.explode(F.array(text)))
        .select(
            *(
                (F.col("text") if name.lower() == "text" else input_row[name]).alias(
                    name
                )
                for name in input_df.columns
            ),
            F.coalesce(newline_count + 1, F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(removed), F.lit(0)).alias("n_removed"),
        )
    )
