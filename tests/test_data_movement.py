"""Tests that iterative jobs and similarity searches avoid unnecessary shuffles."""

from contextlib import suppress

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.learning import rating_model
from cinetally.networks import communities, consensus, structure
from cinetally.operators import bipartite
from cinetally.similarity import nearest_vectors
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df


class PlanCaptured(Exception):
    """Raised to stop a job early once its physical plan has been captured."""


@pytest.fixture
def ratings(spark):
    return create_df(
        spark, "ratings", [(n % 11, n % 7, 3.0 + n % 3, n) for n in range(60)]
    )


@pytest.fixture
def assert_users_stay(monkeypatch, capsys, as_if_large):
    """Assert that a job's first movie-user-movie round trip does not shuffle on user_id."""

    def assert_no_user_shuffle(module, job):
        plans, original_checkpoint = [], module.checkpoint

        def checkpoint_spy(df):
            df.explain()
            plans.append(capsys.readouterr().out)
            if "Join [movie_id" in plans[-1] and "Join [user_id" in plans[-1]:
                raise PlanCaptured
            return original_checkpoint(df)

        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
        with suppress(PlanCaptured):
            job()
        assert "Join [movie_id" in plans[-1] and "Join [user_id" in plans[-1]
        assert "hashpartitioning(user_id" not in plans[-1]

    return assert_no_user_shuffle


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "longest_history", [5, 300], ids=["ordinary users", "a hot user"]
)
def test_round_trip_matches_two_joins(spark, longest_history):
    pairs = {(n % 41, n % 13) for n in range(200)} | {
        (0, n) for n in range(longest_history)
    }
    edges_df = create_df(spark, "user_id long, movie_id long", pairs)
    values_df = create_df(
        spark, "movie_id long, value long", [(n, n * n) for n in range(1, 300)]
    )
    sum_expr = F.sum("value")
    user_totals_df = (
        edges_df.join(values_df, "movie_id")
        .groupBy("user_id")
        .agg(sum_expr.alias("value"))
    )
    expected = (
        edges_df.join(user_totals_df, "user_id")
        .groupBy("movie_id")
        .agg(sum_expr)
        .collect()
    )
    with bipartite.BipartiteGraph(edges_df) as graph:
        assert_rows_equal(
            graph.round_trip(values_df, {"value": sum_expr}, value=sum_expr), expected
        )
        assert_rows_equal(
            graph.send(graph.send(values_df, value=sum_expr), value=sum_expr), expected
        )


def test_rating_model_avoids_user_shuffle(ratings, assert_users_stay):
    assert_users_stay(rating_model, lambda: rating_model.RatingModel.fit(ratings))


@pytest.mark.parametrize("tasks", [1, 3])
def test_query_vector_is_routed_once_per_task_when_cell_spans_tasks(spark, tasks):
    vectors = (
        np.eye(4)[[0] * 90 + [1, 2, 3] * 10]
        + np.random.default_rng(0).random((120, 4)) / 9
    )
    rows = [
        (n, vector.tolist(), int(vector.argmax()), n)
        for n, vector in enumerate(vectors)
    ]
    points = create_df(
        spark, "id long, vector array<double>, cell int, lot long", rows
    ).toArrow()
    index = nearest_vectors._Index(
        np.eye(4, dtype=np.float32), np.array([90, 10, 10, 10]), tasks
    )
    routed_rows = [
        row
        for batch in index.route(points.to_batches(), 4)
        for row in batch.to_pylist()
    ]
    assigned_tasks = [row["task"] for row in routed_rows if row["cell"] is not None]
    probes = sorted(
        (row["id"], row["task"]) for row in routed_rows if row["cell"] is None
    )
    assert np.bincount(assigned_tasks).tolist() == [120 // tasks] * tasks
    assert probes == [(n, task) for n in range(120) for task in range(tasks)]


def test_fit_effects_avoids_user_shuffle(ratings, assert_users_stay):
    assert_users_stay(consensus, lambda: consensus.fit_effects(ratings))


def test_taste_communities_avoids_user_shuffle(ratings, assert_users_stay):
    assert_users_stay(communities, lambda: communities.taste_communities(ratings))


def test_movie_influence_rank_avoids_user_shuffle(ratings, assert_users_stay):
    assert_users_stay(structure, lambda: structure.movie_influence_rank(ratings))


def test_trust_weighted_ratings_avoids_user_shuffle(ratings, assert_users_stay):
    assert_users_stay(consensus, lambda: consensus.trust_weighted_ratings(ratings))
