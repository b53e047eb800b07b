"""Tests that sketches and approximate searches stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally import sql_parts
from cinetally.similarity import queries as similarity
from cinetally.similarity.nearest_vectors import CosineSearch
from cinetally.similarity.sql import EXACT_TWIN_ACCOUNTS
from cinetally.similarity.twins import DuplicateAccountSearch
from cinetally.sketches import audience, distributions
from cinetally.sketches import queries as sketches
from cinetally.sources.tables import read_table
from tests.support.brute_force import load_genome_matrix
from tests.support.compare import fetch_rows
from tests.support.data import create_df, write_data_folder


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_approx_genre_audience_per_year_and_overall(spark, odd_dir):
    exact_rows = fetch_rows(
        odd_dir,
        f"""SELECT genre, period, count(*), count(DISTINCT user_id) FROM (
            SELECT *, unnest([year({sql_parts.utc_date("rated_at")})::VARCHAR, 'all']) AS period
            FROM {sql_parts.explode_by_genre(sql_parts.USER_RATINGS)} WHERE rated_at IS NOT NULL)
        GROUP BY ALL""",
    )
    estimated_rows = sketches.approx_genre_audience(spark, odd_dir).collect()
    for actual, expected in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert is_within_tolerance(actual.approx_users, expected[3])


def test_audience_overlap_covers_every_genre_pair(spark, odd_dir):
    genre_likes_sql = sql_parts.explode_by_genre(sql_parts.LIKES)
    genre_rows = fetch_rows(
        odd_dir, f"SELECT genre, list(user_id) FROM {genre_likes_sql} GROUP BY genre"
    )
    users_by_genre = {genre: set(users) for genre, users in genre_rows}
    rows = sorted(sketches.approx_audience_overlap(spark, odd_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(users_by_genre), 2))
    for genre_a, genre_b, union_size, intersection_size in rows:
        assert is_within_tolerance(
            union_size, len(users_by_genre[genre_a] | users_by_genre[genre_b])
        )
        assert is_within_tolerance(
            intersection_size, len(users_by_genre[genre_a] & users_by_genre[genre_b])
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    def create_likes(movie_id, start, end):
        columns = [F.col("id"), F.lit(movie_id).cast("long"), F.lit(5.0)]
        return (
            spark.range(start, end)
            .select(*columns)
            .toDF("user_id", "movie_id", "rating")
        )

    movies_df = create_df(spark, "movies", [(1, "A", "X"), (2, "B", "Y")])
    ratings_df = create_likes(1, 0, 200_000).union(create_likes(2, 150_000, 300_000))
    [(_, _, union_size, intersection_size)] = audience.estimate_audience_overlap(
        movies_df, ratings_df
    ).collect()
    assert is_within_tolerance(union_size, 300_000)
    assert is_within_tolerance(intersection_size, 50_000, scale=300_000)


def test_quantiles_are_input_values_within_rank_error(spark, odd_dir):
    large_tag_df = spark.range(200_000).select(
        "id", F.lit(999).cast("long"), F.sin("id") ** 4
    )
    scores_df = read_table(spark, odd_dir, "genome_scores").union(large_tag_df)
    values_by_tag = (
        scores_df.dropna(subset="relevance")
        .toPandas()
        .groupby("tag_id")
        .relevance.agg(sorted)
    )
    rows = distributions.estimate_relevance_quantiles(scores_df).collect()
    assert {row.tag_id: row.num_scores for row in rows} == values_by_tag.map(
        len
    ).to_dict()
    for row in rows:
        sorted_values = values_by_tag[row.tag_id]
        for name, quantile in distributions.QUANTILES.items():
            assert row[name] in sorted_values
            assert (
                bisect_left(sorted_values, row[name])
                <= (quantile + 0.005) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, row[name])
                >= (quantile - 0.005) * len(sorted_values) - 1
            )


def test_finds_heavy_hitters_when_movies_far_outnumber_counters(spark):
    rng = random.Random(3)
    movie_ids = [
        *range(100, 80_000),
        *(int(rng.paretovariate(0.6)) for _ in range(40_000)),
    ]
    rng.shuffle(movie_ids)
    rows = [(None, movie, 1.0, None) for movie in movie_ids] + [(1, -1, None, 1)] * 1000
    estimated_counts = dict(
        distributions.find_most_rated_movies(
            create_df(spark, "ratings", rows)
        ).collect()
    )
    exact_counts = Counter(movie_ids)
    total = len(movie_ids)
    assert {movie for movie, n in exact_counts.items() if n > 0.002 * total} <= set(
        estimated_counts
    )
    for movie, estimate in estimated_counts.items():
        assert exact_counts[movie] >= 0.001 * total
        assert abs(estimate - exact_counts[movie]) <= 0.001 * total


def assert_approximate_nearest_neighbors(neighbors_df, index_by_id, matrix):
    """Assert that non-zero vectors get ranked neighbors with exact cosines and recall@10 >= 0.9."""
    norms = np.linalg.norm(matrix, axis=1)
    neighbors_by_id = defaultdict(list)
    for row in sorted(neighbors_df.collect(), key=lambda row: row["rank"]):
        neighbors_by_id[row[0]].append(row)
    assert set(neighbors_by_id) == {
        vector_id for vector_id, n in index_by_id.items() if norms[n] > 0
    }
    k, hits = min(10, len(neighbors_by_id) - 1), []
    for vector_id, rows in neighbors_by_id.items():
        index = index_by_id[vector_id]
        cosines = {
            other_id: matrix[index]
            @ matrix[index_by_id[other_id]]
            / norms[index]
            / norms[index_by_id[other_id]]
            for other_id in neighbors_by_id.keys() - {vector_id}
        }
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert len({row.other_id for row in rows}) == k
        similarities = [row.similarity for row in rows]
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [cosines[row.other_id] for row in rows], abs=1e-12
        )
        hits += [value >= sorted(cosines.values())[-k] - 1e-9 for value in similarities]
    assert np.mean(hits) >= 0.9


def test_approx_similar_movies_has_high_recall(spark, medium_dir):
    neighbors_df = similarity.approx_similar_movies(spark, medium_dir)
    assert_approximate_nearest_neighbors(neighbors_df, *load_genome_matrix(medium_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("distinct", [3, 300])
def test_cosine_search_handles_random_duplicate_and_zero_vectors(spark, distinct):
    noise = np.random.default_rng(5).normal(size=(distinct, 16))
    matrix = np.vstack(
        [noise, np.tile(noise[0], (distinct // 2, 1)), np.zeros((2, 16))]
    )
    vectors_df = create_df(
        spark, "id long, vector array<double>", enumerate(matrix.tolist())
    )
    neighbors_df = CosineSearch(tile_rows=40).search(vectors_df)
    assert_approximate_nearest_neighbors(
        neighbors_df, {n: n for n in range(len(matrix))}, matrix
    )


def assert_near_duplicate_recall(pairs_df, data_dir):
    exact_pairs = set(fetch_rows(data_dir, EXACT_TWIN_ACCOUNTS))
    actual_pairs = list(map(tuple, pairs_df.collect()))
    assert len(actual_pairs) == len(set(actual_pairs))
    assert set(actual_pairs) <= exact_pairs
    assert len(actual_pairs) >= 0.95 * len(exact_pairs) > 0


def test_finds_near_duplicate_accounts_in_small_dataset(spark, small_dir):
    assert_near_duplicate_recall(
        similarity.approx_twin_accounts(spark, small_dir), small_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_account_search_handles_identical_and_long_histories(spark, tmp_path):
    histories = [range(25)] * 30 + [range(20)] * 3 + [range(19)] * 2
    histories += [range(100 + offset, 200 + offset) for offset in range(15)]
    rows = [
        (user, movie, 3.0, 1)
        for user, movies in enumerate(histories)
        for movie in movies
    ]
    rows_with_nulls = [(None, movie, 3.0, 1) for movie in range(25)] + [
        (33, 19, None, 1)
    ]
    data_dir = write_data_folder(tmp_path, ratings=rows + rows[:40] + rows_with_nulls)
    pairs_df = DuplicateAccountSearch(tile_rows=4, piece_rows=16).search(
        read_table(spark, data_dir, "ratings")
    )
    assert_near_duplicate_recall(pairs_df, data_dir)
