"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally import sql_parts
from cinetally.learning import from_genome, genome_structure, queries, suspicion, topics
from cinetally.learning.genome_extension import extend_genome
from cinetally.learning.rating_model import RatingModel
from cinetally.learning.ridge import RidgeModel
from cinetally.sources.tables import read_table
from tests.support.brute_force import load_genome_matrix, rmse
from tests.support.compare import assert_rows_equal, fetch_rows
from tests.support.data import create_df, write_data_folder

HOLDOUT_SQL = f"(SELECT * FROM {sql_parts.USER_RATINGS} WHERE (user_id::HUGEINT + movie_id) % 10 = 0)"
TRAINING_SQL = f"(SELECT * FROM {sql_parts.USER_RATINGS} WHERE (user_id::HUGEINT + movie_id) % 10 <> 0)"


@pytest.mark.usefixtures("as_if_large")
def test_rating_model_predicts_in_range_with_cold_start_and_outliers(spark):
    rows = [
        (user, 1, 10.0, None) if user % 2 else (user, 2, -1.0, 1)
        for user in range(1200)
    ]
    outliers = [(1, 1, 1e12, 1)]
    model = RatingModel.fit(
        create_df(spark, "ratings", rows + outliers), rank=2, iterations=1
    )
    pairs_df = create_df(
        spark, "user_id long, movie_id long", [(-5, 1), (-5, 2), (-5, -5)]
    )
    assert_rows_equal(
        model.predict(pairs_df), [(-5, 1, 5.0), (-5, 2, 0.5), (-5, -5, 4.5)]
    )


def test_predict_genres_has_high_holdout_auc(spark, medium_dir):
    predictions_pdf = queries.predict_genres(spark, medium_dir).toPandas()
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        len(predictions_pdf)
        == predictions_pdf.movie_id.nunique() * predictions_pdf.genre.nunique()
    )
    labeled_pdf = predictions_pdf.dropna().astype({"actual": bool})
    assert (labeled_pdf.movie_id % 5 == 0).all()
    auc_scores = []
    for _, group in labeled_pdf.groupby("genre"):
        positives = group.probability[group.actual]
        negatives = group.probability[~group.actual]
        if len(positives) and len(negatives):
            auc_scores.append(np.mean(positives.values[:, None] > negatives.values))
    assert np.mean(auc_scores) > 0.85


def test_movie_mean_model_beats_baseline_and_predicts_same_after_reload(
    spark, medium_dir, tmp_path
):
    predictions_df = queries.predict_movie_mean(spark, medium_dir, str(tmp_path))
    holdout_pdf = predictions_df.where("num_ratings >= 10").toPandas()
    model = RidgeModel.load(spark, str(tmp_path / "model"))
    assert (holdout_pdf.movie_id % 5 == 0).all()
    baseline_rmse = rmse(model.means, holdout_pdf.actual)
    assert rmse(holdout_pdf.predicted, holdout_pdf.actual) < 0.7 * baseline_rmse

    vectors_df = from_genome.build_model_vectors(
        model, read_table(spark, medium_dir, "genome_scores")
    )
    rescored_df = vectors_df.select("movie_id", model.predict("vector", 0.5, 5)[0])
    expected = predictions_df.select("movie_id", "predicted").collect()
    assert_rows_equal(
        rescored_df.join(predictions_df, "movie_id", "left_semi"), expected
    )


def test_extend_genome_beats_tag_mean_baseline(spark, medium_dir):
    holdout_pdf = (
        queries.extend_genome(spark, medium_dir).where("actual IS NOT NULL").toPandas()
    )
    training_sql = f"{sql_parts.GENOME_CELLS} WHERE movie_id % 5 <> 0"
    tag_means = dict(
        fetch_rows(
            medium_dir,
            f"SELECT tag_id, avg(relevance) FROM {training_sql} GROUP BY ALL",
        )
    )
    baseline_rmse = rmse(holdout_pdf.tag_id.map(tag_means), holdout_pdf.actual)
    assert rmse(holdout_pdf.predicted, holdout_pdf.actual) < 0.95 * baseline_rmse


@pytest.mark.parametrize(
    ("query", "held_out", "outcomes"),
    [
        (queries.predict_movie_mean, "movie_id % 5 = 0", ["actual"]),
    ],
)
def test_holdout_ratings_do_not_leak_into_predictions(
    spark, tmp_path, query, held_out, outcomes
):
    rng = random.Random(6)
    pairs = [(user, movie) for user in range(30) for movie in rng.sample(range(50), 30)]
    ratings_df = create_df(
        spark, "ratings", [(*pair, rng.randint(1, 10) / 2, 1) for pair in pairs]
    )
    scores = [(movie, tag, rng.random()) for movie in range(50) for tag in range(3)]
    flipped_df = ratings_df.withColumn(
        "rating", F.expr(f"IF({held_out}, 5.5 - rating, rating)")
    )
    original_dir, flipped_dir = (
        write_data_folder(tmp_path / name, ratings=df.collect(), genome_scores=scores)
        for name, df in [("first", ratings_df), ("second", flipped_df)]
    )
    expected = query(spark, original_dir).drop(*outcomes).collect()
    assert expected
    assert_rows_equal(
        query(spark, flipped_dir).drop(*outcomes), expected, tolerance=1e-7
    )


def test_extend_genome_uses_rare_terms_as_features(spark):
    movies_df = create_df(
        spark, "movies", [(movie, None, None) for movie in range(1, 104)]
    )
    scores = [(movie, 1, float(movie in (1, 2, 3, 4))) for movie in range(1, 100)]
    common_tags = [
        (1, movie, f"common {n}", 1) for movie in range(1, 104) for n in range(450)
    ]
    rare_tags = [(1, movie, "rare", 1) for movie in (1, 2, 3, 4, 101)]
    ratings_df = create_df(spark, "ratings", [])
    tags_df = create_df(spark, "user_tags", common_tags + rare_tags)
    predictions_df = extend_genome(
        create_df(spark, "genome_scores", scores), movies_df, ratings_df, tags_df
    )[1]
    assert_rows_equal(
        predictions_df.where("movie_id IN (101, 102)"),
        [(101, 1, 1.0), (102, 1, 0.0)],
        0.05,
    )


def test_models_handle_extreme_relevance_outliers(spark):
    scores = [(movie, tag, movie % 2 * 0.8) for movie in range(40) for tag in (1, 2)]
    scores_df = create_df(
        spark, "genome_scores", [*scores, (1, 1, 1e300), (10, 2, -1e300)]
    )
    movies_df = create_df(
        spark, "movies", [(movie, None, "AB"[movie % 2]) for movie in range(40)]
    )
    for row in from_genome.predict_genres(scores_df, movies_df)[1].collect():
        assert (row.probability > 0.5) == row.actual
    coordinates_df = genome_structure.genome_components(scores_df).coordinates
    assert_rows_equal(
        coordinates_df.where("movie_id = 1"), [(1, 1, 1e300 * 39 / 40, 1.0)]
    )


def test_ridge_recovers_linear_coefficients_and_ignores_noise(spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(400, 3))
    labels = np.column_stack([features @ [1, -2, 0] + 3, rng.normal(size=400)])
    schema = "movie_id long, vector array<double>, labels array<double>"
    training_df = create_df(
        spark, schema, zip(range(400), features.tolist(), labels.tolist())
    )
    model = RidgeModel.fit(training_df, ["a", "b", "c"], ["rule", "noise"])
    np.testing.assert_allclose(model.weights, [[1, 0], [-2, 0], [0, 0]], atol=0.08)
    np.testing.assert_allclose(model.explained, [1, 0], atol=0.02)


def test_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, medium_dir, tmp_path
):
    index_by_id, matrix = load_genome_matrix(medium_dir)
    rows = sorted(queries.cluster_movies(spark, medium_dir, str(tmp_path)).collect())
    assert [row.movie_id for row in rows] == list(index_by_id)
    assignments = np.array([row.cluster for row in rows])
    centroids = np.array(
        [matrix[assignments == cluster_id].mean(axis=0) for cluster_id in range(12)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(rows)), assignments]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.8 * np.sum(
        (matrix - matrix.mean(axis=0)) ** 2
    )
    clusters_df = spark.read.parquet(str(tmp_path / "clusters.parquet")).drop("tag_ids")
    assert_rows_equal(
        clusters_df,
        zip(range(12), np.bincount(assignments).tolist(), centroids.tolist()),
    )


@pytest.mark.parametrize("distinct", [3, 12])
def test_one_cluster_per_distinct_vector_when_at_most_k(spark, distinct):
    values = [10.0**-n for n in range(distinct)] + [1.0] * 200
    scores_df = create_df(
        spark, "genome_scores", [(n, 1, value) for n, value in enumerate(values)]
    )
    rows = genome_structure.cluster_movies(scores_df).movie_clusters.collect()
    assert {row.cluster for row in rows} == set(range(distinct))
    assert max(row.distance for row in rows) < 1e-12


def test_principal_components_match_numpy_svd(spark, odd_dir):
    index_by_id, matrix = load_genome_matrix(odd_dir)
    centered = matrix - matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:5]]
    expected = [
        (movie, n + 1, float(centered[index] @ axis), float(variance_ratios[n]))
        for movie, index in index_by_id.items()
        for n, axis in enumerate(axes)
    ]
    assert_rows_equal(queries.genome_components(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("values", "components"), [([0.1] * 9, set()), ([0.1, 0.7] * 4, {1})]
)
def test_zero_variance_components_are_dropped(spark, values, components):
    scores = [
        (movie, tag, value) for movie, value in enumerate(values) for tag in range(6)
    ]
    result = genome_structure.genome_components(
        create_df(spark, "genome_scores", scores)
    )
    assert {row.component for row in result.coordinates.collect()} == components


def test_topic_model_separates_two_vocabularies(spark):
    rng = random.Random(4)
    vocabularies = [
        ["ship", "Sea", "storm", "harbour"],
        ["robot", " laser", "ORBIT", "alien"],
    ]
    rows = [
        (user, movie, rng.choice(vocabularies[movie % 2]), 1)
        for movie in range(80)
        for user in range(8)
    ]
    edge_case_rows = [
        (None, 100, "only here", None),
        (1, 101, " ", 1),
        (1, 102, None, 1),
    ] + rows[:1] * 300
    result = topics.free_tag_topics(
        create_df(spark, "user_tags", rows + edge_case_rows), count=2
    )

    weights_pdf = result.movie_topics.toPandas().pivot(
        index="movie_id", columns="topic", values="weight"
    )
    assert list(weights_pdf.index) == [*range(80), 100]
    np.testing.assert_allclose(weights_pdf.sum(axis=1), 1)
    assert result.movie_topics.where("movie_id = 100").first().num_terms == 1
    dominant_topic = weights_pdf.idxmax(axis=1)
    assert [dominant_topic[movie] for movie in range(80)] == [
        dominant_topic[0],
        1 - dominant_topic[0],
    ] * 40
    top_terms = {row.topic: set(row.terms[:4]) for row in result.topics.collect()}
    assert top_terms[dominant_topic[0]] == {"ship", "sea", "storm", "harbour"}


def test_suspicion_score_flags_only_campaign_and_repeat_raters(spark):
    rng, seconds_per_day = random.Random(9), 86_400
    organic_rows = [
        (
            user,
            movie,
            2.5 + movie % 3 + rng.choice([-1, 0, 0.5]),
            rng.randrange(900) * seconds_per_day,
        )
        for user in range(100)
        for movie in rng.sample(range(20), rng.choice([1, 3, 15]))
    ]
    premiere_rows = [
        (user, 50, rng.choice([2.0, 3.0, 5.0]), 7 * seconds_per_day)
        for user in range(40)
    ]
    campaign_rows = [(user, 2, 0.5, 950 * seconds_per_day) for user in range(200, 230)]
    duplicate_rows = [(300, 3, 5.0, None)] * 12
    invalid_rows = [(None, 1, 5.0, 1), (400, 1, None, 1)]
    ratings_df = create_df(
        spark,
        "ratings",
        organic_rows + premiere_rows + campaign_rows + duplicate_rows + invalid_rows,
    )
    scores_by_user = {
        row.user_id: row
        for row in suspicion.suspicious_rater_scores(ratings_df).collect()
    }

    assert set(scores_by_user) == {*range(100), *range(200, 230), 300}
    assert all(
        (row.score > 0.5) == (user >= 200) for user, row in scores_by_user.items()
    )
    assert (scores_by_user[200].main_sign, scores_by_user[300].main_sign) == (
        "campaign_evidence",
        "repeat_share",
    )
