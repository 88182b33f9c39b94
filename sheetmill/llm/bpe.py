"""Byte-level BPE encoding and decoding, using a trie of distinct words.

Removing the last token from a BPE encoding gives the encoding of the preceding bytes. A word's encoding is therefore
determined by the last token of each of its prefixes, which can be computed from those of the shorter prefixes. A
depth-first traversal propagates this state down the trie, so each shared prefix is processed only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from sheetmill.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    iter_slices,
)
from sheetmill.llm.text import repartition_small_file

VOCABULARY_FILE = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20

# Each task clears its cache of encoded words once the estimated size exceeds this limit.
_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 200
_DECODE_BATCH_ROWS = 256
_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
# English contractions that byte-level vocabularies treat as separate words.
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text.

    The result is written to ``output`` if provided. The vocabulary is loaded from ``tokenizer_dir``, which defaults to
    the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    docs_df = repartition_small_file(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    encoded_df = encode_texts(docs_df, vocabulary_path).select("doc_id", "token_ids")
    digests_df = decode_ids(encoded_df, vocabulary_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    if output:
        digests_df.write.parquet(output)
    return digests_df


def encode_texts(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, matching the tokenizers library with no special tokens inserted.

    Added tokens that appear in the text map to their own ids. Null and empty texts produce empty arrays, and empty
    input produces empty output. Texts and words may have any length. Rows are encoded independently, including
    duplicates, without a shuffle. Other columns are preserved; an existing ``token_ids`` column is replaced.
    """
    vocabulary = _broadcast_vocabulary(docs_df.sparkSession, vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(**vocabulary.value)
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield encoder.encode(texts[batch_slice])

    # The explode prevents Spark from re-evaluating the UDF for each downstream reference to token_ids.
    return docs_df.withColumn(
        "token_ids", F.explode(F.array(encode_udf(F.make_valid_utf8("text"))))
    )


def decode_ids(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, null and empty arrays decode to an empty string, and invalid UTF-8 is replaced
    with U+FFFD. Rows are decoded independently, without a shuffle. Other columns are preserved; an existing
    ``decoded`` column is replaced.
    """
    vocabulary = _broadcast_vocabulary(encoded_df.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spellings = pa.array([*vocabulary.value["spellings"], b""], pa.large_binary())
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                yield decode_batch(ids[start : start + _DECODE_BATCH_ROWS], spellings)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def read_vocabulary(vocabulary_path: str) -> dict[str, list]:
    """Load and validate a vocabulary file.

    Returns ``spellings`` (token bytes indexed by id), ``merges`` (left, right and merged ids in rank order) and
    ``added`` (ids of the added tokens).
    """
    if os.path.getsize(vocabulary_path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary_path} is too large to send to every executor")
    with open(vocabulary_path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    # Printable bytes map to themselves; the rest are represented by code points starting at 256.
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), 256)
    )
    added = {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    id_to_bytes = added | {
        i: token.translate(unicode_to_byte).encode("latin-1")
        for token, i in token_to_id.items()
        if i not in added
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    defined_ids = {token_to_id[character] for character in ByteLevel.alphabet()}
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                "each token must be made by one merge, from tokens that were made before it"
            )
        defined_ids.add(merged)
    spellings = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return {"spellings": spellings, "merges": merges, "added": list(added)}


def decode_batch(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    """Decode each list of ids to text. ``spellings`` must end with an empty entry, which is used for unknown ids."""
    unknown_id = len(spellings) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    data, token_offsets = to_byte_buffer(
        spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    text_bytes = to_binary_array(
        data,
        token_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


class Encoder:
    """Batch BPE encoder with a size-limited cache of encoded words."""

    def __init__(
        self,
        spellings: list[bytes],
        merges: list[tuple[int, int, int]],
        added: list[int],
    ):
        self._lengths = list(map(len, spellings))
        self._of_byte = {
            token[0]: i
            for i, token in enumerate(spellings)
            if len(token) == 1 and i not in added
        }
        self._merged = {(left, right): merged for left, right, merged in merges}
        self._rank = [-1] * len(spellings)
        self._right_part = [None] * len(spellings)
        for rank, (_, right, merged) in enumerate(merges):
            self._rank[merged], self._right_part[merged] = rank, right
        self._added = {spellings[token_id]: [token_id] for token_id in added}
        self._splitter = _PreTokenizer(self._added)
        self._known = dict(self._added)
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = self._splitter.word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = dict(self._added), 0
        uncached_words = [word for word in distinct_words if word not in self._known]
        self._known.update(self.walk(Trie.of(uncached_words)))
        self._known_bytes += 8 * sum(map(len, uncached_words)) + _BYTES_PER_ENTRY * len(
            uncached_words
        )
        ids = pa.array(
            [self._known[word] for word in distinct_words], pa.list_(pa.int32())
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def walk(self, root: Trie) -> Iterator[tuple[bytes, list[int]]]:
        """Traverse the trie depth-first, yielding each word with its token ids.

        ``last_tokens[n]`` is the last token in the encoding of the current path's first n bytes.
        """
        last_tokens: list[int | None] = [None]
        stack = [(0, root)]
        while stack:
            parent_depth, node = stack.pop()
            del last_tokens[parent_depth + 1 :]
            for byte in node.prefix[parent_depth:]:
                last_tokens.append(self.next_state(last_tokens, byte))
            if node.is_word:
                yield node.prefix, self._traced(last_tokens)
            stack.extend((len(node.prefix), child) for child in node.children.values())

    def next_state(self, last_tokens: list[int | None], byte: int) -> int:
        """Return the last token of the current path after appending ``byte``.

        Until the new token merges with its left neighbour, the preceding bytes merge independently of it. That
        neighbour starts as a single byte and is the right operand of successive merges that produce their last token.
        The new token merges with the earliest token in this chain for which the merge ranks before the chain's next one.
        """
        token, next_token = None, self._of_byte[byte]
        while next_token != token:
            token = next_token
            left = last_tokens[len(last_tokens) - self._lengths[token]]
            rank_limit = len(self._rank)
            while left is not None:
                merged = self._merged.get((left, token))
                if merged is not None and self._rank[merged] < rank_limit:
                    next_token = merged
                left, rank_limit = self._right_part[left], self._rank[left]
        return token

    def _traced(self, last_tokens: list[int | None]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return ids[::-1]


class Trie:
    """A radix trie node. Non-branching paths are compressed into a single edge to save memory on long words."""

    __slots__ = ("prefix", "children", "is_word")

    def __init__(self, prefix: bytes):
        self.prefix = prefix
        self.children: dict[int, Trie] = {}
        self.is_word = False

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Trie:
        root = cls(b"")
        for word in words:
            root.insert(word)
        return root

    def insert(self, word: bytes) -> None:
        node = self
        while (depth := len(node.prefix)) < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = Trie(word)
            elif not word.startswith(child.prefix):
                split_node = node.children[word[depth]] = Trie(
                    os.path.commonprefix([word, child.prefix])
                )
                split_node.children[child.prefix[len(split_node.prefix)]], child = (
                    child,
                    split_node,
                )
            node = child
        node.is_word = True


class _PreTokenizer:
    """Splits texts into added tokens, contractions, and runs of letters, digits, symbols or whitespace.

    When a word follows a whitespace run, the run's last character is split off. If it is a space, it becomes the
    word's leading space.
    """

    def __init__(self, added: Iterable[bytes]):
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or rb"(?!)"
        )
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._of_byte = np.append(
            self._kinds_of(np.arange(128)), np.zeros(128, np.uint8)
        )

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw_bytes = data.tobytes()
        char_classes = self._kind_of_each_byte(data)
        added_spans = self._added_spans(raw_bytes, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(added_spans, np.int64)
        ] = True

        is_boundary = is_hard_boundary.copy()
        is_class_change = char_classes[:-1] != char_classes[1:]
        is_boundary[1:-1] |= is_class_change & (data[:-1] != ord(" "))
        last_space_offsets = np.flatnonzero(
            is_class_change & (char_classes[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_space_offsets] >> 6 == 0b10).any():
            last_space_offsets -= is_continuation_byte
        is_boundary[last_space_offsets] = True
        candidate_spans = (
            match.span() for match in _CONTRACTION_PATTERN.finditer(raw_bytes)
        )
        contraction_spans = [
            (start, end)
            for start, end in candidate_spans
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any()
        ]
        for start, end in contraction_spans + added_spans:
            is_boundary[start + 1 : end], is_boundary[end] = False, True
        return np.flatnonzero(is_boundary)

    def _added_spans(
        self, raw_bytes: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        text_spans = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in self._added.finditer(raw_bytes, start, end)
        ]

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._of_byte[data]
        non_ascii_offsets = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_offsets] = np.repeat(
            self._kinds_of(code_points),
            2 + np.searchsorted([0x7FF, 0xFFFF], code_points),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points and cache the results.

        Uses the tokenizers library because its Unicode version may differ from Python's.
        """
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            examples = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
            matching_classes = (
                char_class
                for char_class, example in examples.items()
                if self._is_one_word(example + chr(code_point))
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds[code_points]

    def _is_one_word(self, text: str) -> bool:
        return len(self._library.pre_tokenize_str(text)) == 1


def _broadcast_vocabulary(spark: SparkSession, vocabulary_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported_options += (
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and set(
        ByteLevel.alphabet()
    ) <= set(model["vocab"])
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "the vocabulary must be byte-level BPE, without a normalizer, a prefix space or word marks"
        )
