import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sheetmill.llm.embedding_dedup import (
    Tile,
    embedding_groups,
    group_by_cosine,
    find_candidate_pairs,
    quantise,
)
from tests.llm.corpus import (
    create_df,
    read_sample_rows,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_duplicate_groups(rows, threshold=0.93):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, label, vector) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    blocking_keys = {
        index: (rows[index][1], len(unit_vector))
        for index, unit_vector in unit_vectors.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if blocking_keys[a] == blocking_keys[b]
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = Counter(index for edge in edges for index in edge)
    component_ids = find_connected_components(
        [row[0] for row in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return sorted(
        (vec_id, degrees[index], component_ids[vec_id], vec_id == component_ids[vec_id])
        for index, (vec_id, *_) in enumerate(rows)
    )


def generate_clustered_vectors(num_vectors, dim, seed=0):
    """Generate vectors around a few centroids, with many pairwise cosine similarities close to 0.93."""
    rng = np.random.default_rng(seed)
    return rng.normal(size=(8, dim))[
        rng.integers(8, size=num_vectors)
    ] + 0.3 * rng.normal(size=(num_vectors, dim))


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_few_false_positives(width):
    vectors = generate_clustered_vectors(300, width)
    tile = Tile(np.arange(300), np.ones(300), vectors, *quantise(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = {
        pair for batch in find_candidate_pairs(tile, tile, 0.93) for pair in zip(*batch)
    }
    assert tile.codes.dtype == np.int8
    assert (
        set(zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.93)))
        <= candidates
        <= set(zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.9)))
    )


@pytest.mark.parametrize("tile_size", [23, 4096])
def test_degrees_and_groups_match_reference_with_edge_case_and_duplicate_rows(
    spark, tile_size
):
    rows = [
        (index, min(index % 3, 1), vector)
        for index, vector in enumerate(generate_clustered_vectors(200, 16).tolist())
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300] * 2,
        [1e-300] * 2,
        [1.0],
    ]
    rows += [
        (300 + index, 1, vector) for index, vector in enumerate(edge_case_vectors * 2)
    ]
    rows += [(400 + index, 0, rows[0][2]) for index in range(80)] + [
        rows[1],
        *[(500, None, [1.0, 1.0])] * 2,
    ]
    embeddings = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "identity node copies kept n_links component_id"
    )
    assert collect_sorted_tuples(
        group_by_cosine(embeddings, tile_size=tile_size)
    ) == reference_duplicate_groups(rows)


def test_threshold_is_inclusive_and_null_id_is_not_kept(spark):
    embeddings = create_df(spark, [(1, 0, [1.0, 0.0]), (None, 0, [3.0, 4.0])], SCHEMA)
    assert collect_sorted_tuples(group_by_cosine(embeddings, threshold=0.6)) == [
        (None, 1, 1, False),
        (1, 1, 1, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_tuples(group_by_cosine(create_df(spark, [], SCHEMA))) == []


def test_sample_vector_groups_match_brute_force_reference(spark, sample_dir):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    assert collect_sorted_tuples(
        embedding_groups(spark, sample_dir)
    ) == reference_duplicate_groups(rows)
