"""Tests against hand-computed results for a small synthetic dataset with ties, nulls and duplicates."""

import hashlib
import math
from datetime import date

import pytest

from cinetally.cli import available_queries
from cinetally.functions.times import DAY
from tests.support.compare import assert_rows_equal
from tests.support.data import write_data_folder

QUERIES = available_queries()

JANUARY = date(1970, 1, 1)
FEBRUARY = date(1970, 2, 1)
FEB = 31 * DAY
ALPHA_TITLE = "Alpha (1994) "

# Movies 1, 2 and 3 have mean ratings 3, 4 and 1. Movie 3 is not in `movies`; movie 4 has no ratings.
TABLES = {
    "movies": [
        (1, ALPHA_TITLE, "B|A|A|"),
        (1, "Alph", None),
        (2, "Beta", "A"),
        (4, " BETA", ""),
    ],
    "ratings": [
        *[(1, 1, 2.0, 0), (1, 1, 4.0, 0), (2, 1, 5.0, FEB), (None, 1, 1.0, None)],
        *[(1, 2, 4.0, DAY), (1, 2, 4.0, DAY), (2, 3, 1.0, FEB), (3, 3, None, 0)],
    ],
    "genome_tags": [(1, "calm"), (1, "Calm"), (2, None), (9, "Café")],
    "genome_scores": [
        *[
            (1, 1, 0.5),
            (1, 1, 0.25),
            (1, 2, 0.5),
            (2, 1, 1.0),
            (2, 1, 1.0),
            (2, 2, 0.0),
        ],
        *[(None, 2, 2.25), (3, 1, None)],
    ],
    "user_tags": [
        *[(1, 1, " CAFÉ", 0), (2, 1, "café", FEB - 1)],
        *[(None, 2, "café", DAY), (1, 5, "", 2 * FEB)],
    ],
    "movie_links": [(2, "07", None), (6, "07", 8), (1, "7", None)],
    "movie_lines": [(1, "02,Beta,B"), (2, "x,Bad,A")],
    "rating_lines": [(1, 1, "1,2,3.0,5"), (2, 1, "1,02,x"), (3, 1, "1, 3,1.0")],
}

EXPECTED = {
    "top_movies_per_genre": [
        ("A", 1, 2, "Beta", 68 / 22, 4.0, 2),
        ("A", 2, 1, ALPHA_TITLE, 3.0, 3.0, 4),
        ("B", 1, 1, ALPHA_TITLE, 3.0, 3.0, 4),
        ("null", 1, 3, None, 61 / 21, 1.0, 1),
    ],
    "genre_audience": [
        ("A", 2, 6, 20 / 6, 3.5),
        ("B", 2, 4, 3.0, 3.0),
        ("null", 1, 1, 1.0, 1.0),
    ],
    "genre_ratings_by_month": [
        ("A", JANUARY, 4, 3.5, 2, 3.5),
        ("A", FEBRUARY, 1, 5.0, 2, 23 / 6),
        ("B", JANUARY, 2, 3.0, 1, 3.0),
        ("B", FEBRUARY, 1, 5.0, 1, 11 / 3),
        ("null", FEBRUARY, 1, 1.0, 1, 1.0),
    ],
    "genre_decade_totals": [
        ("genre_decade", "A", "1990", 3.0, 1, 4),
        ("genre_decade", "B", "1990", 3.0, 1, 4),
        ("genre_decade", "A", "unknown", 4.0, 1, 2),
        ("genre_decade", "null", "unknown", 1.0, 1, 1),
        ("genre", "A", "*", 3.5, 2, 6),
        ("genre", "B", "*", 3.0, 1, 4),
        ("genre", "null", "*", 1.0, 1, 1),
        ("decade", "*", "1990", 3.0, 1, 4),
        ("decade", "*", "unknown", 2.5, 2, 3),
        ("total", "*", "*", 8 / 3, 3, 7),
    ],
    "genre_pair_ratings": [("A", "B", 1, 3.0, 4, 1.5)],
    "restate_genre_ratings": [
        ("A", 10 / 3, 3.0, 3, 2),
        ("B", 3.0, 3.5, 1, 2),
        ("null", 1.0, 1.0, 1, 1),
    ],
    "movie_summary": [
        (1, ALPHA_TITLE, 1994, ["A", "B"], 4, 3.0, 1, 2),
        (2, "Beta", None, ["A"], 2, 4.0, 1, 1),
        (4, " BETA", None, ["null"], 0, None, None, 0),
    ],
    "movie_rating_spread": [
        (1, 4, 1.75, 3.0, 4.25, 1.0, math.sqrt(10 / 3)),
        (2, 2, 4.0, 4.0, 4.0, 4.0, 0.0),
        (3, 1, 1.0, 1.0, 1.0, 1.0, None),
    ],
    "rating_vs_running_mean": [
        *[(1, 1, 2.0, 0, 0, None), (1, 1, 4.0, 0, 0, None), (2, 1, 5.0, FEB, 2, 3.0)],
        *[
            (1, 2, 4.0, DAY, 0, None),
            (1, 2, 4.0, DAY, 0, None),
            (2, 3, 1.0, FEB, 0, None),
        ],
    ],
    "genome_vectors": [(1, [0.5, 0.5], 2, math.sqrt(0.5)), (2, [1.0, 0.0], 2, 1.0)],
    "top_tags": [(1, 1, "calm", 2.75, 4), (2, 2, None, 2.75, 3)],
    "movie_top_tags": [
        *[(1, 1, 1, "calm", 0.5), (1, 2, 2, None, 0.5)],
        *[(2, 1, 1, "calm", 1.0), (2, 2, 2, None, 0.0)],
    ],
    "tag_top_movies": [
        *[(1, 1, 2, 1.0, "Beta", 2, 4.0), (1, 2, 1, 0.5, ALPHA_TITLE, 4, 3.0)],
        *[(2, 1, 1, 0.5, ALPHA_TITLE, 4, 3.0), (2, 2, 2, 0.0, "Beta", 2, 4.0)],
    ],
    "genre_tag_profile": [
        *[("A", 1, "calm", 2, 0.75, 1.0), ("A", 2, None, 2, 0.25, 1.0)],
        *[("B", 1, "calm", 1, 0.5, 2 / 3), ("B", 2, None, 1, 0.5, 2.0)],
    ],
    "tag_rating_effect": [(1, "calm", 2, 11 / 3, 1.0), (2, None, 2, 3.0, -1.0)],
    "tag_correlations": [(1, 2, 2, -1.0)],
    "free_tag_vocabulary": [("café", 3, 2, 2, 9)],
    "rating_at_tag_time": [
        (*TABLES["user_tags"][0], 4.0, 0),
        *[(*row, None, None) for row in TABLES["user_tags"][1:]],
    ],
    "audit_values": [
        *[("rating_null", 8, 2), ("rating_scale", 8, 0), ("rating_repeat", 8, 2)],
        *[("score_null", 8, 2), ("score_range", 8, 1), ("score_repeat", 8, 2)],
        *[("movie_year", 4, 3), ("movie_genres", 4, 2), ("movie_repeat", 4, 1)],
        *[("tag_name", 4, 1), ("tag_repeat", 4, 1)],
    ],
    "audit_references": [
        *[("ratings", "movies", 3, 2), ("genome_scores", "movies", 3, 1)],
        *[("user_tags", "movies", 5, 1), ("movie_links", "movies", 6, 1)],
        *[("movies", "ratings", 4, 1), ("genome_tags", "genome_scores", 9, 1)],
    ],
    "audit_genome_density": [
        *[(1, 1, 2, "conflicting", 0.25, 0.5), (2, 1, 2, "repeated", 1.0, 1.0)],
        *[(3, 1, 0, "missing", None, None), (3, 2, 0, "missing", None, None)],
    ],
    "genre_rating_drift": [
        ("A", 10 / 3, 3, None, 0, None),
        ("B", 3.0, 1, 3.0, 1, None),
        ("null", 1.0, 1, None, 0, None),
    ],
    "duplicate_movie_groups": [(movie, 2, 3, 2, 4.0) for movie in (2, 4, 6)],
    "distinct_file_ids": [("movies.csv", 2), ("ratings.csv", 2)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on TABLES, with optional per-table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_data_folder(tmp_path, **TABLES | overrides)
    )


def lot(movie_id):
    return hashlib.md5(b"42:movies:%d" % movie_id).hexdigest()


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_rows_equal(run(name), EXPECTED[name])


def test_sample_movies_per_genre_ranks_by_hash(run):
    first, second = sorted([(1, 4), (2, 2)], key=lambda movie: lot(movie[0]))
    expected = [("A", first[0], 1, first[1]), ("A", second[0], 2, second[1])]
    assert_rows_equal(
        run("sample_movies_per_genre"), [*expected, ("B", 1, 1, 4), ("null", 4, 1, 0)]
    )


def test_genre_report_on_sample_preserves_commas_in_genres(run):
    sampled_id, *_, unsampled_id = sorted(range(100), key=lot)
    movies = [
        (sampled_id, "A", 'Slow, "quiet"'),
        (unsampled_id, "B", 'Slow, "quiet"|Loud'),
    ]
    ratings = [
        (1, sampled_id, 1.0, 1),
        (1, sampled_id, 3.0, 1),
        (1, unsampled_id, 5.0, 1),
    ]
    expected = [('Slow, "quiet"', 3.5, 2, 2.0, 1, 2), ("Loud", 5.0, 1, None, 0, 0)]
    assert_rows_equal(
        run("genre_report_on_sample", movies=movies, ratings=ratings), expected
    )


def test_influence_rank_propagates_through_shared_user(run):
    movie_1_rank = 1.0
    for _ in range(10):
        movie_1_rank = 0.15 + 0.85 * (
            movie_1_rank / 2 + (movie_1_rank / 2 + 2 - movie_1_rank) / 2
        )
    assert_rows_equal(
        run("movie_influence_rank"), [(1, 2, movie_1_rank), (2, 1, 2 - movie_1_rank)]
    )


def test_trust_weighted_ratings_downweights_outlier_user(run):
    score = 3.0
    for _ in range(4):
        majority_weight = 2 / (0.25 + (4 - score) ** 2)
        outlier_weight = 1 / (0.25 + (1 - score) ** 2)
        score = (4 * majority_weight + outlier_weight) / (
            majority_weight + outlier_weight
        )
    ratings = [
        (1, 1, 3.0, 1),
        (1, 1, 5.0, 1),
        (2, 1, 4.0, 1),
        (3, 1, 1.0, 1),
        (None, 1, 1.0, 1),
    ]
    assert_rows_equal(
        run("trust_weighted_ratings", ratings=ratings), [(1, 3, 3.0, score)]
    )


def test_rating_burst_must_exceed_trailing_28_day_count(run):
    daily_ratings = [(0, 10, 1.0), (28, 10, 2.0), (29, 11, 5.0), (99, 9, 5.0)]
    ratings = [
        (n % 3 or None, 1, rating, day * DAY)
        for day, count, rating in daily_ratings
        for n in range(count)
    ]
    expected = [
        (1, JANUARY, 10, 1.0, 2, 0, None),
        (1, date(1970, 1, 30), 11, 5.0, 2, 10, 2.0),
    ]
    assert_rows_equal(run("rating_bursts", ratings=ratings), expected)


def test_running_mean_handles_min_and_max_timestamps(run):
    min_long = -(2**63)
    ratings = [
        (1, 1, 1.0, min_long),
        (1, 1, 2.0, min_long),
        (1, 1, 3.0, min_long + 1),
        (1, 1, 4.0, ~min_long),
    ]
    prior_stats = [(0, None), (0, None), (2, 1.5), (3, 2.0)]
    expected = [(*row, *stats) for row, stats in zip(ratings, prior_stats)]
    assert_rows_equal(run("rating_vs_running_mean", ratings=ratings), expected)


def test_extreme_rating_does_not_corrupt_cumulative_mean_of_other_months(run):
    ratings = [
        (1, 2, 4.0, 0),
        (1, 2, 1e17, FEB),
        (1, 2, 2.0, 2 * FEB),
        (1, 2, 2.0, 2 * FEB),
    ]
    monthly_df = run("genre_ratings_by_month", ratings=ratings)
    assert_rows_equal(monthly_df.select("avg_to_date"), [(4.0,), (5e16,), (2.5e16,)])


def test_frequent_itemsets_require_min_support_of_twenty_users(run):
    users_by_movie = {9: range(21), 10: range(20), 11: range(1, 25)}
    ratings = [
        (user, movie, 4.0, 1)
        for movie in users_by_movie
        for user in users_by_movie[movie]
    ] * 2
    expected = [("9|10", 2, 20, 0.8), ("9|11", 2, 20, 0.8)]
    assert_rows_equal(run("frequent_liked_sets", ratings=ratings), expected)
