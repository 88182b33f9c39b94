import math
import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from sheetmill.llm.toxicity import (
    fit_toxicity,
    score_toxicity,
    build_toxicity_model,
    toxicity_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_sorted_tuples

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grobnik", "zarfwit", "blüngle"]
NON_TOXIC_WORDS = generate_words(0, 150)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_document(seed, insult="", sentences=6):
    rng = random.Random(seed)
    parts = [" ".join(rng.choices(NON_TOXIC_WORDS, k=7)) for _ in range(sentences)]
    parts[rng.randrange(sentences)] += f" {insult}".rstrip()
    return ". ".join(parts) + "."


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (
            doc_id,
            generate_document(
                doc_id, TOXIC_WORDS[doc_id % 3] if doc_id % 5 == 0 else ""
            ),
        )
        for doc_id in range(300)
    ]
    mislabelled_ids = {1, 2, 10}
    labels = [
        (doc_id, int((doc_id % 5 == 0) != (doc_id in mislabelled_ids)))
        for doc_id in range(300)
    ]
    docs += [docs[0], (None, "no id"), (300, None), (301, "")]
    labels += [(0, 0), (3, None), (None, 1), (300, 0), (301, 1), (999, 1)]
    return with_conflicting_columns(
        create_df(spark, docs), "toxic digest size"
    ), with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA), "text")


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    text = f"Ünï 梦 {generate_document(1000)} You Blüngle! {generate_document(1001)}\nsuch a grobnik"
    (row,) = collect_rows(
        score_toxicity(
            create_df(spark, [(0, "é"), (1, text)]).coalesce(1), model
        ).filter("predicted = 1")
    )
    assert [text[span["start"] : span["end"]] for span in row["offending"]] == [
        "You Blüngle! ",
        "such a grobnik",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = collect_rows(
        score_toxicity(
            create_df(spark, [(0, "zarfwit. harmless. zarfwit")]), model, threshold=0
        )
    )
    assert len(row["offending"]) == 3
    assert row["score"] == pytest.approx(
        1 - math.prod(1 - span["score"] for span in row["offending"])
    )


def reference_score(text, model):
    """Return the noisy-OR of the per-sentence logistic scores, each relative to a bias-only baseline."""
    weights = dict(zip(model.features.tolist(), model.weights))
    non_toxic_prob = 1.0
    for sentence in re.split(r"\n|[.!?] ", text.lower()):
        words = set(re.findall(r"\w+", sentence))
        stems = (
            (word[: prefix_length or None].encode(), prefix_length)
            for word in words
            for prefix_length in (0, 4, 5, 6)
        )
        weight_sum = sum(
            weights.get(xxhash.xxh3_64_intdigest(*stem), 0) for stem in stems
        )
        non_toxic_prob *= (1 + math.exp(-6)) / (1 + math.exp(weight_sum - 6))
    return 1 - non_toxic_prob


def test_scores_match_reference_implementation(spark, model):
    insults = [
        "",
        "grobnik",
        "Zarfwits",
        "blüngle blüngle",
        "grob\nzarf",
        "zarfwit! grobnik",
    ]
    texts = [
        generate_document(seed, insult)
        for seed, insult in enumerate(insults * 10, 5000)
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(create_df(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [reference_score(text, model) for text in texts], abs=1e-9
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    def run_scoring_job(data_dir, flipped):
        data_dir.mkdir()
        docs = [
            {
                "odd.name": 0,
                "doc_id": n,
                "text": generate_document(n, "grobnik" * (n % 5 == 0)),
            }
            for n in range(-50, 150)
        ]
        labels = [
            {"doc_id": n, "toxic": int((n % 5 == 0) != (flipped and is_held_out(n)))}
            for n in range(-50, 150)
        ]
        for name, rows in {"documents": docs, "labels": labels}.items():
            pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
        return collect_sorted_tuples(
            toxicity_scores(spark, str(data_dir)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )

    baseline = run_scoring_job(tmp_path / "true", flipped=False)
    assert baseline == run_scoring_job(tmp_path / "flipped", flipped=True)
    assert [(row[1], row[3]) for row in baseline] == [
        (is_held_out(n), int(n % 5 == 0)) for n in range(-50, 150)
    ]


def test_large_documents_do_not_dominate_training_sample(spark):
    docs = [
        (n, generate_document(n, "grobnik" * (n < 8), sentences=1 if n < 60 else 400))
        for n in range(200)
    ]
    labels_df = create_df(spark, [(n, int(n < 8)) for n in range(200)], LABEL_SCHEMA)
    trained_model = fit_toxicity(create_df(spark, docs), labels_df, max_bytes=30_000)
    assert collect_sorted_tuples(
        score_toxicity(create_df(spark, [(0, "grobnik")]), trained_model), "predicted"
    ) == [(1,)]


def test_edge_case_and_long_texts_are_flagged_only_when_toxic(spark, model):
    long_text = generate_document(2000, sentences=30_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(99, f"{long_text} grobnik")] * 2,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_df(spark, rows), "score predicted offending"),
        model,
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id == 99)) for doc_id, _ in rows
    ]
    assert collect_sorted_tuples(scored_df.filter("doc_id < 2"), "score") == [
        (0.0,),
        (0.0,),
    ]
    assert "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_bytes": 400}])
def test_training_sample_respects_size_limits(examples, bound):
    assert len(fit_toxicity(*examples, **bound).features) == 0


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark, model):
    empty_model = fit_toxicity(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_tuples(
        score_toxicity(create_df(spark, [(1, "grobnik")]), empty_model),
        "score",
        "predicted",
    ) == [(0.0, 0)]
    assert collect_sorted_tuples(score_toxicity(create_df(spark, []), model)) == []


def test_held_out_precision_and_recall_on_larger_sample(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out = collect_sorted_tuples(
        toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9


def test_common_insults_from_larger_sample_are_flagged_in_isolation(spark, sample_dir):
    # Synthetic single-word texts, using words that the sample labels mark as toxic.
    texts = "moron idiot clown pathetic scum loser trash stupid worthless disgusting".split()
    trained_model = build_toxicity_model(spark, sample_dir.replace("sf0.01", "sf0.1"))
    assert collect_sorted_tuples(
        score_toxicity(create_df(spark, enumerate(texts)), trained_model), "predicted"
    ) == [(1,)] * len(texts)
