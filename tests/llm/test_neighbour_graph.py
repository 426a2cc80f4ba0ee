"""Test graph-based nearest neighbour search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.neighbour_graph import build_graph
from tetralake.sources.tables import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, matrix, first_id=0):
    return create_local_dataframe(spark, enumerate(matrix.tolist(), first_id), SCHEMA)


def recall(result_df, query_vectors, matrix, k):
    """Validate the ranks, IDs and scores of a search result and return its recall@k."""
    neighbours, hits = defaultdict(list), 0
    for query_id, *rest in collect_sorted_rows(result_df):
        neighbours[query_id].append(rest)
    assert set(neighbours) == set(query_vectors)
    for query_id, vector in query_vectors.items():
        ranks, ids, scores = zip(*neighbours[query_id])
        exact_scores = (matrix * vector).sum(axis=1)
        assert ranks == tuple(range(1, k + 1)) and len(set(ids) - {query_id}) == k
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert sorted(zip(scores, ids), key=lambda pair: (-pair[0], pair[1])) == list(
            zip(scores, ids)
        )
        nearest = [
            n
            for n in np.argsort(-exact_scores, kind="stable")[: k + 1]
            if n != query_id
        ][:k]
        hits += len(set(nearest) & set(ids))
    return hits / (k * len(query_vectors))


def test_recall_with_varying_norms_and_duplicate_vectors(shuffling):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(sigma=0.4, size=(3000, 1))
    matrix[::3] = 2 * matrix[0]
    matrix[1:900:3] = matrix[1] + rng.normal(size=(300, 24)) / 100
    embeddings_df = table(shuffling, matrix)
    result_df = build_graph(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0")
    )
    assert (
        recall(result_df, {n: matrix[n] for n in range(0, 3000, 20)}, matrix, 20)
        >= 0.95
    )


def test_nn_descent_improves_edge_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(6000, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-matrix[:200] @ matrix.T)[:, 1:6]
    expected_edges = {
        (host, node) for host, row in enumerate(nearest.tolist()) for node in row
    }

    def compute_edge_recall(rounds):
        nodes_df = build_graph(table(spark, matrix), degree=10, rounds=rounds).residents
        edges_df = nodes_df.selectExpr("explode(hosts) AS host", "node").filter(
            "host < 200"
        )
        return len(expected_edges & set(collect_sorted_rows(edges_df))) / len(
            expected_edges
        )

    assert compute_edge_recall(0) < 0.3 and compute_edge_recall(3) > 0.95


def test_widens_narrow_beam_for_out_of_sample_queries(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(600, 32))
    query_vectors = rng.normal(size=(30, 32))
    graph = build_graph(table(spark, matrix), degree=8, rounds=1)
    result_df = graph.search(
        table(spark, query_vectors, 1000), k=5, beam=1, min_recall=0.97
    )
    assert recall(result_df, dict(enumerate(query_vectors, 1000)), matrix, 5) >= 0.95


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark, folder_with):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (1, [2, -5]),
        (2, [2]),
        (20, [-1e150, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [*valid_rows, *zip(range(40, 200, 20), invalid_vectors), (None, [9, 9])]
    tables = folder_with(embeddings=create_local_dataframe(spark, rows, SCHEMA))
    result_df = queries.graph_neighbours(spark, tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert collect_sorted_rows(result_df) == [
        *[(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 3, 2), (0, 4, 20, -1e150)],
        *[
            (20, 1, 0, -1e150),
            (20, 2, 1, -2e150),
            (20, 3, 2, -2e150),
            (20, 4, 3, -2e150),
        ],
    ]


@pytest.mark.parametrize("size", [0, 1])
def test_returns_no_neighbours_when_graph_has_no_other_vectors(spark, size):
    embeddings_df = table(spark, np.ones((1, 3)))
    assert build_graph(embeddings_df.limit(size)).search(embeddings_df).isEmpty()


def test_index_stores_each_vector_once_and_supports_tiled_search(
    shuffling, monkeypatch
):
    monkeypatch.setattr("tetralake.llm.neighbour_graph._QUERIES_PER_GROUP", 20)
    matrix = np.random.default_rng(3).normal(size=(1000, 16))
    embeddings_df = table(shuffling, matrix)
    graph = build_graph(embeddings_df, rounds=1)
    index_stats = graph.packed.selectExpr("count(*)", "sum(length(vectors))").first()
    assert graph.blocks > 1 and tuple(index_stats) == (graph.blocks, 4 * matrix.size)
    result_df = graph.search(embeddings_df.filter("vec_id % 20 = 0"))
    assert (
        recall(result_df, {n: matrix[n] for n in range(0, 1000, 20)}, matrix, 20)
        >= 0.95
    )
