"""Predict a movie's genres and mean rating from its genome vector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.insights.genome import genome_vectors, build_vectors
from cinetally.learning.holdout import is_held_out_movie
from cinetally.learning.ridge import RidgeModel
from cinetally.operators.joins import attach_labels
from cinetally.operators.vectors import (
    MAX_SQUARE_MATRIX_DIM,
    collect_axis_values,
    constant_array,
)
from cinetally.plans.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_MIDPOINT,
    compute_movie_avg_ratings,
)
from cinetally.workspace import checkpoint

# Genre labels that are treated as missing values.
PLACEHOLDER_LABELS = ["", "(no genres listed)"]


def build_model_vectors(model: RidgeModel, scores: DataFrame) -> DataFrame:
    """Build (movie_id, vector) rows in a saved model's feature order, for inference."""
    tag_ids = [int(feature) for feature in model.features]
    return build_vectors(scores.filter(F.col("tag_id").isin(tag_ids)), tag_ids).drop(
        "num_cells"
    )


def predict_genres(
    scores: DataFrame, movies: DataFrame, min_percent: int = 5
) -> tuple[RidgeModel, DataFrame]:
    """Train a classifier for the genres found in at least `min_percent`% of the training movies.

    Returns the model and (movie_id, genre, probability, actual) for held-out and unlabelled
    movies. `actual` is null for unlabelled movies.
    """
    vectors, tag_ids = genome_vectors(scores, max_tags=MAX_SQUARE_MATRIX_DIM)
    split_genres = F.split(F.coalesce("genres", F.lit("")), r"\|")
    dataset = checkpoint(
        attach_labels(vectors, movies, "movie_id", "genres").select(
            "movie_id",
            "vector",
            F.array_except(split_genres, F.lit(PLACEHOLDER_LABELS)).alias("genres"),
        )
    )
    is_labelled = F.size("genres") > 0
    is_train = is_labelled & ~is_held_out_movie()
    train_df = dataset.filter(is_train)
    frequent_genres = (
        train_df.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .count()
        .filter(100 * F.col("count") >= min_percent * train_df.count())
    )
    targets = collect_axis_values(frequent_genres, "genre", MAX_SQUARE_MATRIX_DIM)
    genre_names = constant_array(targets, "string")
    labels = F.transform(
        genre_names, lambda genre: F.array_contains("genres", genre).cast("double")
    )
    model = RidgeModel.fit(
        train_df.withColumn("labels", labels), list(map(str, tag_ids)), targets
    )

    predictions = F.arrays_zip(genre_names, model.probabilities("vector"))
    actual = F.when(is_labelled, F.array_contains("genres", F.col("genre")))
    return model, (
        dataset.filter(~is_train)
        .select(
            "movie_id", "genres", F.inline(predictions).alias("genre", "probability")
        )
        .select("movie_id", "genre", "probability", actual.alias("actual"))
    )


def predict_movie_mean(
    scores: DataFrame, ratings: DataFrame, min_ratings: int = 10
) -> tuple[RidgeModel, DataFrame]:
    """Regress mean rating on genome vectors, training on movies with at least `min_ratings`.

    Returns the model and (movie_id, num_ratings, actual, predicted) for the genome movies
    outside the training set.
    """
    vectors, tag_ids = genome_vectors(scores, max_tags=MAX_SQUARE_MATRIX_DIM)
    dataset = checkpoint(
        vectors.join(compute_movie_avg_ratings(ratings), "movie_id", "left").fillna(
            0, ["num_ratings"]
        )
    )
    is_train = (F.col("num_ratings") >= min_ratings) & ~is_held_out_movie()
    train_df = dataset.filter(is_train).withColumn("labels", F.array("avg_rating"))
    model = RidgeModel.fit(
        train_df, list(map(str, tag_ids)), ["avg_rating"], RATING_MIDPOINT
    )
    return model, dataset.filter(~is_train).select(
        "movie_id",
        "num_ratings",
        F.col("avg_rating").alias("actual"),
        model.predict("vector", MIN_RATING, MAX_RATING)[0].alias("predicted"),
    )
