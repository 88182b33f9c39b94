from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sheetmill.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_merge_tables,
    token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    get_vocabulary_path,
)
from tests.support.compare import collect_sorted_tuples

VOCABULARY_PATH = get_vocabulary_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=VOCABULARY_PATH)
COUNTER = TokenCounter(REFERENCE_TOKENIZER, **build_merge_tables(REFERENCE_TOKENIZER))
FRAGMENTS = st.sampled_from(
    [*" \n\r\t=-*.a1é梦▁", "ab", "the", "tion", ");"]
) | st.text(max_size=3)
REPEATED_FRAGMENTS = st.builds(
    lambda fragment, repeats: fragment * repeats,
    FRAGMENTS,
    st.sampled_from([1, 1, 1, 2, 3, 17, 300]),
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(REPEATED_FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=5
    )
)
def test_bpe_token_counts_match_reference_tokenizer(texts):
    assert COUNTER.count(texts).tolist() == [
        len(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


def test_handles_edge_case_long_and_duplicate_rows_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 20_000).replace(" ", ""),
        " " * 100_000,
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (4, "one")]
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, rows), "n_tokens"), VOCABULARY_PATH
    )
    expected = sorted(
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or ""))) for doc_id, text in rows
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == expected
    assert "Exchange" not in get_executed_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(count_tokens(create_df(spark, []), VOCABULARY_PATH)) == []
    )


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected_counts = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            len(REFERENCE_TOKENIZER.encode(doc["text"])),
        )
        for doc in docs
    ]
    assert collect_sorted_tuples(token_counts(spark, sample_dir)) == sorted(
        (*row, row[2] > 4096) for row in expected_counts
    )
