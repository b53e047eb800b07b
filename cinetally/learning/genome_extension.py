"""Predict tag relevance for movies that the genome does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.insights.free_tags import with_terms
from cinetally.insights.genome import genome_vectors, tag_means
from cinetally.learning.holdout import is_held_out_movie
from cinetally.learning.ridge import RidgeModel
from cinetally.operators.unions import union_all
from cinetally.operators.vectors import (
    MAX_SQUARE_MATRIX_DIM,
    constant_array,
    densify,
    build_sparse_vectors,
)
from cinetally.plans.ratings import (
    RATING_MIDPOINT,
    movie_genres,
    compute_movie_avg_ratings,
)
from cinetally.plans.tags import genome_cells
from cinetally.workspace import checkpoint, materialize

_RATING_FEATURES = ["rating:mean", "rating:count"]


def extend_genome(
    scores: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    user_tags: DataFrame,
    num_hash_buckets: int = 1_024,
) -> tuple[RidgeModel, DataFrame]:
    """Train a model that predicts each tag's relevance from genres, ratings and free-text tags.

    Returns the model and (movie_id, tag_id, predicted) for each catalogue movie outside the
    training set. Genres and terms are feature-hashed into `num_hash_buckets` buckets, so the
    model size is independent of the vocabulary size.
    """
    train_scores = scores.filter(~is_held_out_movie())
    vectors, tag_ids = genome_vectors(
        train_scores, missing=float("nan"), max_tags=MAX_SQUARE_MATRIX_DIM
    )
    mean_relevances = constant_array(tag_means(train_scores, tag_ids), "double")
    labels = checkpoint(
        vectors.select(
            "movie_id", F.zip_with("vector", mean_relevances, F.nanvl).alias("labels")
        )
    )

    feature_names = [
        *_RATING_FEATURES,
        *(f"hashed:{n}" for n in range(num_hash_buckets)),
    ]
    feature_values = _movie_features(movies, ratings, user_tags, num_hash_buckets)
    sparse_vectors = materialize(
        build_sparse_vectors(feature_values, "movie_id", "position", "value")
    )

    def with_features(df: DataFrame) -> DataFrame:
        return densify(
            df.join(sparse_vectors, "movie_id", "left"), range(len(feature_names))
        )

    model = RidgeModel.fit(
        with_features(labels), feature_names, list(map(str, tag_ids))
    )
    movies_to_score = (
        movies.select("movie_id").distinct().join(labels, "movie_id", "left_anti")
    )
    predictions = F.arrays_zip(
        constant_array(tag_ids, "bigint"), model.predict("vector", 0, 1)
    )
    return model, with_features(movies_to_score).select(
        "movie_id", F.inline(predictions).alias("tag_id", "predicted")
    )


def with_actual_relevance(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join the held-out relevance scores to the predictions as `actual`."""
    held_out = genome_cells(scores.filter(is_held_out_movie())).toDF(
        "movie_id", "tag_id", "actual"
    )
    return predictions.join(held_out, ["movie_id", "tag_id"], "left")


def _movie_features(
    movies: DataFrame, ratings: DataFrame, user_tags: DataFrame, num_hash_buckets: int
) -> DataFrame:
    """Return (movie_id, position, value) features, scaled to roughly match a 0/1 genre flag."""

    def hash_feature(df: DataFrame, col_name: str, value: Column) -> DataFrame:
        # Signed hashing makes colliding features cancel out in expectation.
        hash_code = F.xxhash64(F.lit(col_name), col_name)
        position = len(_RATING_FEATURES) + F.pmod(
            hash_code, F.lit(num_hash_buckets)
        ).cast("int")
        signed_value = F.when(hash_code < 0, -value).otherwise(value)
        return df.select(
            "movie_id", position.alias("position"), signed_value.alias("value")
        )

    count = F.col("num_ratings")
    shrunk_mean = (F.col("avg_rating") - RATING_MIDPOINT) * (count / (count + 5))
    rating_features = F.posexplode(F.array(shrunk_mean, F.log1p(count) / 5)).alias(
        "position", "value"
    )
    term_counts = with_terms(user_tags, "movie_id").groupBy("movie_id", "term").count()
    # Saturate the term frequency so that 1,000 occurrences weigh only slightly more than 10.
    term_weight = F.col("count") / (F.col("count") + 1)
    feature_dfs = [
        compute_movie_avg_ratings(ratings).select("movie_id", rating_features),
        hash_feature(movie_genres(movies), "genre", F.lit(1.0)),
        hash_feature(term_counts, "term", term_weight),
    ]
    return (
        union_all(feature_dfs)
        .groupBy("movie_id", "position")
        .agg(F.sum("value").alias("value"))
    )
