import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm.packing import (
    WordEncoder,
    assemble_sequences,
    best_fit_packing,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    get_vocabulary_path,
)
from tests.support.compare import collect_rows, collect_sorted_tuples

VOCABULARY_PATH = get_vocabulary_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = WordEncoder(REFERENCE_TOKENIZER)
SAMPLE_FRAGMENTS = [
    *" \n\t\r.,'<|as1É梦\u00a0\u2003\u3000\x85\x1c",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def reference_best_fit_bin_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes.remove(max(candidates))
        bin_sizes.append(max(candidates, default=0) + length)
    return sorted(bin_sizes)


def get_contiguous_bin_sizes(pieces):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    assert sorted(bin_sizes) == list(range(len(bin_sizes)))
    return sorted(bin_sizes.values())


def assert_encoding_matches_reference(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_reference_best_fit_decreasing(lengths):
    pieces = [
        (
            step.first_bin + index // step.per_bin,
            step.first_offset + index % step.per_bin * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), 24)
        for index in range(step.end_rank - step.first_rank)
    ]
    assert get_contiguous_bin_sizes(pieces) == reference_best_fit_bin_sizes(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(
            plan_best_fit(
                {length: 10**11 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(SAMPLE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
@example(["\n\n", "0", "a  ", "", "b"])
def test_word_encoder_matches_reference_tokenizer(texts):
    assert_encoding_matches_reference(ENCODER, REFERENCE_TOKENIZER, texts)


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    assert_encoding_matches_reference(
        WordEncoder(tokenizer), tokenizer, [*EDGE_CASE_TEXTS[1:], " spaced start"]
    )


def test_packing_preserves_edge_case_long_and_duplicate_documents(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 3000), " a" * 31, " a" * 32, " a" * 63]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "length offset piece token_ids"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(docs_df, VOCABULARY_PATH, 32),
            "offset draw rank first_bin",
        ),
        32,
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 32 + 1, len(token_ids) + 1, 32)
        ):
            piece_tokens = token_ids[max(0, end - 32) : end]
            expected[
                doc_id,
                piece_index,
                end - len(piece_tokens),
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
            ] += 1
    assert (
        Counter(
            collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "token_ids")
        )
        == expected
    )
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    assert get_contiguous_bin_sizes(placements) == reference_best_fit_bin_sizes(
        [length for *_, length in placements], 32
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    for sequence_id, offset, token_ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_pieces_with_invalid_lengths_get_null_placements(spark):
    packed_df = pack_pieces(
        create_df(spark, [(None,), (0,), (3,), (9,)], "length int"), 8
    )
    assert collect_sorted_tuples(packed_df) == [
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
        (9, None, None),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(tokenize_and_split(create_df(spark, []), VOCABULARY_PATH)).count()
        == 0
    )


def test_plan_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_best_fit({9: 1}, 8)


def test_sample_packing_preserves_tokens_and_matches_reference_best_fit(
    spark, sample_dir
):
    docs = read_sample_rows(sample_dir, "documents")
    tokens_by_doc = {
        doc["doc_id"]: [
            *REFERENCE_TOKENIZER.encode(doc["text"], add_special_tokens=False).ids,
            0,
        ]
        for doc in docs
    }
    pieces = collect_rows(best_fit_packing(spark, sample_dir))
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *piece_tokens)
        )
    bin_sizes = get_contiguous_bin_sizes(
        (piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces
    )
    assert sum(bin_sizes) == sum(map(len, tokens_by_doc.values()))
    assert bin_sizes == reference_best_fit_bin_sizes(
        [piece["length"] for piece in pieces], 2048
    )
