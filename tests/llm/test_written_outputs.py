"""What each job saves when it is given an output folder."""

from pathlib import Path

import pytest

from sheetmill.llm.chat import maximal_chats
from sheetmill.llm.embedding_dedup import embedding_groups
from sheetmill.llm.line_dedup import fuzzy_line_dedup
from sheetmill.llm.mixing import build_source_mix
from sheetmill.llm.packing import best_fit_packing
from sheetmill.llm.simhash_dedup import simhash_groups
from sheetmill.llm.token_counts import token_counts
from sheetmill.llm.toxicity import toxicity_scores
from sheetmill.llm.url_filter import url_verdicts
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.running import run_checks_concurrently

JOBS = [
    embedding_groups,
    fuzzy_line_dedup,
    maximal_chats,
    simhash_groups,
    token_counts,
    toxicity_scores,
    url_verdicts,
]


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("outputs")
    jobs = {job.__name__: job for job in JOBS}

    def run(name):
        returned = jobs[name](spark, small_dir, str(folder / name))
        return collect_sorted_tuples(returned), collect_sorted_tuples(
            spark.read.parquet(str(folder / name))
        )

    return run_checks_concurrently(request, run)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_the_saved_rows_are_the_returned_ones(runs, name):
    returned, saved = runs[name].result()
    assert saved and saved == returned


def test_saved_blocks_hold_all_taken_words(spark, small_dir, tmp_path):
    usage = collect_rows(build_source_mix(spark, small_dir, str(tmp_path / "blocks")))
    blocks = collect_rows(spark.read.parquet(str(tmp_path / "blocks")))
    assert (
        sum(len(block["words"]) for block in blocks)
        == sum(doc["taken"] for doc in usage)
        > 0
    )


def test_saved_sequences_hold_all_tokens(spark, small_dir, tmp_path):
    pieces = collect_rows(
        best_fit_packing(spark, small_dir, str(tmp_path / "sequences"))
    )
    sequences = collect_rows(spark.read.parquet(str(tmp_path / "sequences")))
    assert (
        sum(len(row["token_ids"]) for row in sequences)
        == 4 * sum(piece["length"] for piece in pieces)
        > 0
    )
