"""Small synthetic corpora and reference implementations of steps shared by several operators."""

import os
import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sheetmill.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "It's  a\n\nline,  isn't it?\r\nYes.  \n",
    "ÉCOLE école\u00a0naïve\u2003straße İ 12.5% \u0085x",
    "梦想 שלום привет мир \U0001f9ff\U0010fffd \x00\x1f",
    "a  <|endoftext|> b<|endoftext|>. <s>x</s> <unk> <0x41> ▁▁a",
]


def create_df(spark, rows, schema="doc_id bigint, text string"):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def with_conflicting_columns(df, column_names):
    """Add string columns whose names collide with columns created by an operator."""
    return df.withColumns(
        dict.fromkeys(
            [*column_names.split(), "_salt", "_stripe", "odd.name"], F.lit("unrelated")
        )
    )


def get_vocabulary_path(file_name):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_sample_rows(sample_dir, table_name):
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(text, seed, num_edits=1):
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for word in generate_words(f"edit {seed}", num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[word], [word, words[index]], []])
    return " ".join(words)


def compute_simhash(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left].update(components[right])
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
