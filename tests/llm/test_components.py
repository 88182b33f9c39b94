import random

from sheetmill.llm.components import connected_components
from tests.llm.corpus import create_df, find_connected_components
from tests.support.compare import collect_sorted_tuples


def test_path_star_and_random_graphs_match_reference_components(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (999, node) for node in range(100, 300)
    ]
    edges += [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)
    ] + [(7, 8), (700, 700)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_df(spark, [*edges, (None, 5), (800, None)], "a int, b int")
    )
    assert collect_sorted_tuples(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(create_df(spark, [], "a string, b string")).count() == 0
