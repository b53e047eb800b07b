"""Tests for projection-based nearest neighbour search, using exact inner products as the reference."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.kd_tree import KdIndex, snap_to_grid
from cinetally.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from cinetally.llm.tables import read_corpus_table
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def recall(result, rows, k):
    """Return recall@k, asserting that the scores and ranks of all returned neighbours are correct."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == set(ids[ids % 20 == 0])
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
            for row in neighbours
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [row.vec_id in exact_top_k for row in neighbours]
    return np.mean(hits)


def test_chi_square_quantiles_match_published_tables():
    quantiles = [
        chi_square_quantile(p, dof) for p, dof in [(0.95, 1), (0.95, 16), (0.5, 7)]
    ]
    assert quantiles == pytest.approx([3.8415, 26.2962, 6.3458], abs=1e-4)


@pytest.mark.parametrize("count", [1, 5000])
def test_kd_tree_shell_query_matches_brute_force(count):
    points = np.random.default_rng(0).standard_normal((count, 3))
    points[: count // 3] = 0.5
    points = snap_to_grid(points)
    targets = np.array([[1.0, 1, 1], [0.5, 0.5, 0.5], [9, 0, 0]])
    tree = KdIndex(points, leaf_size=8)
    sq_distances = ((targets[:, None] - points) ** 2).sum(axis=2)
    for inner, outer in pairwise([-1, 0, 0.75, 3, math.inf]):
        batches = tree.shell(
            targets, np.full(3, inner), np.full(3, outer), np.arange(3)
        )
        expected = np.nonzero((sq_distances > inner) & (sq_distances <= outer))
        assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
            zip(*expected)
        )


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "unequal_lengths", "many_copies"]
)
def test_recall_across_many_cells(spark, as_if_large, shape):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 32))
    if shape == "clustered":
        matrix = (
            0.1 * matrix + rng.standard_normal((25, 32))[rng.integers(25, size=3000)]
        )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "unequal_lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    if shape == "many_copies":
        matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, rows)
    settings = SearchSettings(block_rows=200, batch_queries=40, sample_rows=500)
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, settings
    )
    assert recall(result, rows, 20) >= 0.9


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, [2]),
        (4, [-1, 5, 1]),
        (None, [9, 9]),
    ]
    vectors_df = embeddings(spark, rows + list(enumerate(invalid_vectors, start=5)))
    result = nearest_neighbours(vectors_df.filter("vec_id not in (3, 4)"), vectors_df)
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert_rows_equal(
        result, expected + [(2, 1, 3, 4.0), (2, 2, 4, 3.0), (2, 3, 1, 2.0)]
    )


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0])])
    for query_df, index_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(query_df, index_df).collect() == []


def test_query_recall_on_sample_embeddings(spark, medium_dir):
    rows = [
        row[:2] for row in read_corpus_table(spark, medium_dir, "embeddings").collect()
    ]
    assert recall(queries.approximate_neighbours(spark, medium_dir), rows, 20) >= 0.9
