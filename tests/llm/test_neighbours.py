from __future__ import annotations

import math

import numpy as np
import pytest

from caretally.llm import queries
from caretally.llm.neighbours import build_index, search_index
from caretally.llm.proximity_graph import GraphSettings, build_graph, robust_prune
from caretally.llm.recipes import read_table
from tests.llm.support import table
from tests.support import rows_of, get_sample_folder


def reference_search(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        top_k = [
            candidate for candidate in np.lexsort((ids, -scores)) if candidate != query
        ][:k]
        results += [
            (ids[query], rank, ids[neighbour], scores[neighbour])
            for rank, neighbour in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    "shape", ["unequal norms", "one crowded spot", "one repeated vector"]
)
def test_recall_against_brute_force_over_shards_and_query_blocks(spark, shape):
    random = np.random.default_rng(13)
    vectors = random.normal(size=(3_000, 32))
    if shape == "unequal norms":
        vectors *= random.lognormal(sigma=0.5, size=(3_000, 1))
    else:
        vectors[::3] = vectors[0] + random.normal(size=(1_000, 32)) * 0.01 * (
            shape == "one crowded spot"
        )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, "embeddings", rows)
    result_df = search_index(
        build_index(embeddings_df, 1_500),
        embeddings_df.filter("vec_id % 20 = 0"),
        block_queries=60,
    )
    assert recall(rows_of(result_df), reference_search(rows, 20, 20)) >= 0.95


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (3, [-2.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [1.0, -math.inf]),
    ]
    other_ignored_rows = [
        (None, [1.0, 0.0]),
        valid_rows[1],
        (2, [5.0, 5.0]),
        (11, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = table(
        spark, "embeddings", valid_rows + invalid_rows + other_ignored_rows
    )
    index = build_index(embeddings_df, 2)
    assert rows_of(search_index(index, embeddings_df)) == reference_search(
        valid_rows, 1, 20
    )
    assert search_index(index, table(spark, "embeddings", [])).isEmpty()


def test_relaxed_pruning_keeps_an_edge_that_strict_pruning_drops():
    points = np.array([[0, 0], [1, 0], [2, 0], [0.7, 1], [-3, 0]], np.float32)
    for alpha, expected in [(1.0, [1, 4]), (1.2, [1, 4, 3])]:
        (neighbours,) = robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, 2, 1, -1]]),
            GraphSettings(alpha=alpha),
        )
        assert neighbours[neighbours >= 0].tolist() == expected


def test_all_nodes_are_reachable_in_sparse_graph():
    graph = build_graph(
        np.random.default_rng(14).normal(size=(300, 8)),
        GraphSettings(2, 0, 4, entry_points=1),
    )
    assert sorted(graph.search(graph.points[:1], 300)[0][0]) == list(range(300))


def test_nearest_neighbours_query_meets_recall_target(spark):
    folder = get_sample_folder("sf0.1")
    expected = reference_search(
        rows_of(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), 20, 20
    )
    assert recall(rows_of(queries.nearest_neighbours(spark, folder)), expected) >= 0.98
