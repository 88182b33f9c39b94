"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from sheetmill.llm.chat import ChatTemplate, format_conversations, maximal_chats
from tests.llm.corpus import create_df, read_sample_rows, with_conflicting_columns
from tests.support.compare import collect_rows, collect_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_format_chats(rows):
    turns_by_conv_id = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_conv_id[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    proper_prefixes = {
        turns[:end] for turns in turns_by_conv_id.values() for end in range(len(turns))
    }
    min_id_by_turns = {
        turns: conv_id
        for conv_id, turns in reversed(turns_by_conv_id.items())
        if turns not in proper_prefixes
    }
    return {conv_id: "".join(turns) for turns, conv_id in min_id_by_turns.items()}


def collect_texts(formatted_df):
    texts = collect_sorted_tuples(formatted_df, "conv_id", "text")
    assert len(dict(texts)) == len(texts)
    return dict(texts)


@pytest.mark.parametrize("stripe_turns", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, stripe_turns):
    rng = random.Random(1)
    rows = [
        (conv_id, turn, rng.choice(["user"] * 5 + ["assistant"]), rng.choice("aaab"))
        for conv_id in range(300)
        for turn in sorted(rng.sample(range(-2, 12), rng.randint(1, 7)))
    ]
    turns = with_conflicting_columns(
        create_df(spark, rows + rows[:50], SCHEMA), "stripe chat digest position"
    )
    assert collect_texts(
        format_conversations(turns, stripe_turns=stripe_turns)
    ) == reference_format_chats(rows)


def test_deduplication_respects_order_roles_and_turn_boundaries(spark):
    conversations = [
        ["u:a", "u:b"],
        ["u:b", "u:a"],
        ["u:ab"],
        ["ua:"],
        ["u:a"],
        ["u:a", "u:b"],
        ["v:a"],
    ]
    rows = [
        (conv_id, turn, *message.split(":"))
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    assert list(
        collect_texts(format_conversations(create_df(spark, rows, SCHEMA)))
    ) == [0, 1, 2, 3, 6]


def test_spans_cover_messages_from_trained_roles(spark):
    long_answer = "é\U0001f600" * 200_000
    rows = [
        (1, 3, "bot", long_answer),
        (1, 0, "user", "梦 [bot] fake"),
        (1, 1, "bot", None),
        (1, 2, "user", ""),
    ]
    template = ChatTemplate("[", "] ", "$'\\\n", ("bot",))
    (row,) = collect_rows(
        format_conversations(create_df(spark, rows, SCHEMA), template)
    )
    span_texts = [
        row["text"][span["start"] : span["end"]] for span in row["trained_spans"]
    ]
    assert (row["n_turns"], span_texts) == (
        4,
        [template.closing, long_answer + template.closing],
    )


def test_handles_nulls_and_tied_turn_numbers(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, None, None, None),
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
    ]
    rows += [(2, 5, "user", "y"), (2, 5, "user", "x"), (2, 6, "user", "z")]
    actual = collect_texts(
        format_conversations(create_df(spark, rows, SCHEMA), ChatTemplate("", ":", ";"))
    )
    assert actual.pop(2) in ("user:x;user:y;user:z;", "user:y;user:x;user:z;")
    assert actual == {None: "unknown:;user:b;"}


def test_sparse_turn_numbers_produce_one_text_per_conversation(spark):
    rows = [
        (1, 1000, "user", "why?"),
        (1, 2000, "assistant", "so."),
        (1, 2**62, "user", "ah"),
    ]
    actual = format_conversations(
        create_df(spark, rows, SCHEMA), ChatTemplate("", ":", ";")
    )
    assert collect_sorted_tuples(actual, "n_turns", "text") == [
        (3, "user:why?;assistant:so.;user:ah;")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(format_conversations(create_df(spark, [], SCHEMA))) == []
    )


def test_sample_conversations_match_reference_prefix_search(spark, sample_dir):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert collect_texts(maximal_chats(spark, sample_dir)) == reference_format_chats(
        rows
    )
