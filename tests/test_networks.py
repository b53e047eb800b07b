"""Tests for iterative graph jobs that have no SQL equivalent, against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from cinetally import sql_parts
from cinetally.networks import communities, consensus, queries, structure
from tests.support.compare import assert_rows_equal, fetch_rows
from tests.support.data import create_df


@pytest.mark.usefixtures("as_if_large")
def test_effects_match_closed_form_ridge_solution(spark, odd_dir, tmp_path):
    rows = fetch_rows(
        odd_dir, f"SELECT user_id, movie_id, rating FROM {sql_parts.USER_RATINGS}"
    )
    user_counts = Counter(row[0] for row in rows)
    movie_counts = Counter(row[1] for row in rows)
    one_hot_rows = [
        [row[0] == u for u in user_counts] + [row[1] == m for m in movie_counts]
        for row in rows
    ]
    design_matrix = np.array(one_hot_rows, dtype=float)
    ratings = np.array([row[2] for row in rows])
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings - ratings.mean())
    )

    debiased_df = queries.debiased_movie_ratings(spark, odd_dir, str(tmp_path))
    expected = zip(
        movie_counts,
        movie_counts.values(),
        (ratings.mean() + effects[len(user_counts) :]).tolist(),
    )
    assert_rows_equal(debiased_df, expected, tolerance=1e-6)
    user_effects_df = spark.read.parquet(str(tmp_path / "user_effects.parquet"))
    assert_rows_equal(
        user_effects_df,
        zip(user_counts, user_counts.values(), effects.tolist()),
        tolerance=1e-6,
    )
    assert spark.read.parquet(str(tmp_path / "fit_report.parquet")).first().converged


def test_fit_reports_non_convergence_at_max_iterations(spark):
    ratings_df = create_df(
        spark, "ratings", [(n % 4, n % 7, float(n % 5), 1) for n in range(60)]
    )
    report = consensus.fit_effects(ratings_df, max_iterations=1).fit_report.first()
    assert (report.converged, report.iterations) == (False, 1)


def test_k_core_prunes_entire_chain_and_keeps_cycle(spark):
    cycle_rows = [
        (1, 1, 3.0, 1),
        (1, 2, 3.0, 1),
        (2, 1, 3.0, 1),
        (2, 2, 3.0, None),
        (2, 2, 4.0, 2),
    ]
    chain_rows = [
        (user, movie, 3.0, 1) for user in (3, 4, 5) for movie in (user - 1, user)
    ]
    ignored_rows = [(None, 5, 3.0, 1), (1, 5, None, 1), (5, 5, 3.0, 1)]
    core = structure.dense_rating_core(
        create_df(spark, "ratings", cycle_rows + chain_rows + ignored_rows), 2
    )
    assert_rows_equal(
        core.members, [(kind, n, 2) for kind in ("user", "movie") for n in (1, 2)]
    )
    assert_rows_equal(core.ratings, cycle_rows)


def test_recovers_planted_communities_despite_hub_movie(spark):
    rng = random.Random(11)
    edges = {
        (user, movie)
        for user in range(150)
        for movie in range(60)
        if rng.random() < (0.6 if user % 3 == movie % 3 else 0.02)
    } | {(user, 999) for user in range(150)}
    rows = [(*edge, 4.5, 1) for edge in edges] + [(None, 1, 5.0, 1), (200, 1, 1.0, 1)]
    result = communities.taste_communities(create_df(spark, "ratings", rows))

    community_by_node = {
        (row.kind, row.id): row.community for row in result.members.collect()
    }
    assert len(community_by_node) == 150 + 61
    counts_by_group = [
        Counter(community_by_node["user", u] for u in range(group, 150, 3))
        for group in range(3)
    ]
    majority_counts = dict(counts.most_common(1)[0] for counts in counts_by_group)
    assert len(majority_counts) == 3
    assert min(majority_counts.values()) >= 45

    edge_communities = [
        (community_by_node["user", user], community_by_node["movie", movie])
        for user, movie in edges
    ]
    user_degrees, movie_degrees = map(Counter, zip(*edge_communities))
    null_model_fraction = (
        sum(user_degrees[c] * movie_degrees[c] for c in user_degrees)
        / len(edge_communities) ** 2
    )
    modularity = np.mean([a == b for a, b in edge_communities]) - null_model_fraction
    assert sum(row.modularity for row in result.communities.collect()) == pytest.approx(
        modularity
    )
    assert modularity > 0.5
