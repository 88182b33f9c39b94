import hashlib
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm.bpe import (
    Encoder,
    Trie,
    bpe_round_trip,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    get_vocabulary_path,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

VOCABULARY_PATH = get_vocabulary_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = Encoder(**read_vocabulary(VOCABULARY_PATH))
SAMPLE_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0=-*.'a1sté梦²",
    "ab",
    "the",
    "'ll",
    "'re",
    "'S",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
FRAGMENTS = st.sampled_from(SAMPLE_FRAGMENTS) | st.text(max_size=3)
REPEATED_FRAGMENTS = st.builds(
    lambda fragment, repeats: fragment * repeats,
    FRAGMENTS,
    st.sampled_from([1, 1, 1, 1, 2, 3, 17, 300]),
)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(REPEATED_FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=5
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_concatenated_vocabulary_tokens_match_reference_tokenizer():
    tokens = [
        REFERENCE_TOKENIZER.decode([token_id]).strip()
        for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())
    ]
    texts = ["".join(tokens[offset::997]) for offset in range(997)]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_shared_prefixes_are_encoded_once():
    words = [b"inter", b"internal", b"international", b"interval", b"into", b"in"]
    with mock.patch.object(
        ENCODER, "next_state", wraps=ENCODER.next_state
    ) as next_state_spy:
        assert dict(ENCODER.walk(Trie.of(words))) == {
            word: library_ids(word.decode()) for word in words
        }
    assert next_state_spy.call_count == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_edge_case_long_and_duplicate_rows_round_trip_in_one_pass(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 20_000).replace(" ", ""),
        " " * 100_000,
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (4, "one")]
    encoded = encode_texts(
        with_conflicting_columns(create_df(spark, rows), "token_ids decoded"),
        VOCABULARY_PATH,
    )
    decoded = decode_ids(encoded, VOCABULARY_PATH)
    expected = sorted((doc_id, library_ids(text), text or "") for doc_id, text in rows)
    assert collect_sorted_tuples(decoded, "doc_id", "token_ids", "decoded") == expected
    assert (
        "Exchange" not in get_executed_plan(decoded)
        and get_executed_plan(decoded).count("token_ids(") == 1
    )


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark):
    id_lists = [
        None,
        [],
        [None, 262],
        [-1, 50257, 10**9, 50256],
        library_ids("梦想")[:-1],
        list(range(256)),
    ]
    df = create_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, token_ids array<int>"
    )
    filtered_id_lists = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    expected = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(filtered_id_lists)
    ]
    assert (
        collect_sorted_tuples(decode_ids(df, VOCABULARY_PATH), "doc_id", "decoded")
        == expected
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(get_vocabulary_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            decode_ids(
                encode_texts(create_df(spark, []), VOCABULARY_PATH), VOCABULARY_PATH
            )
        )
        == []
    )


def test_sample_documents_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = library_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted(expected)
