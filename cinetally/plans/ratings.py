"""Rating aggregations per movie and per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.catalogue import (
    UNKNOWN_GENRE,
    distinct_genre_labels,
    genre_labels,
    genres_or_unknown,
)
from cinetally.operators.aggregates import mean_and_count, mean_of_means, max_per_key
from cinetally.operators.joins import attach_labels, lookup_join
from cinetally.operators.skew import sum_clustered

# A rating at or above this threshold counts as a like.
MIN_LIKED_RATING = 4.0

# Bounds of the documented rating scale, which uses half-star increments.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2


def compute_movie_avg_ratings(ratings: DataFrame) -> DataFrame:
    """Return (movie_id, avg_rating, num_ratings) over non-null ratings, including duplicates."""
    return mean_and_count(ratings, "movie_id", "rating", "avg_rating", "num_ratings")


def with_genres(movie_stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `genres` to per-movie stats. Movies missing from the catalogue get the unknown genre."""
    joined = attach_labels(movie_stats, movies, "movie_id", "genres")
    return joined.withColumn("genres", genres_or_unknown(F.col("genres")))


def movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (movie_id, avg_rating, num_ratings, genres) for every rated movie.

    Movies missing from the catalogue are included. Ratings are aggregated to one row per movie
    before the join, so it stays one-to-one and popular movies cannot skew it.
    """
    return with_genres(compute_movie_avg_ratings(ratings), movies)


def genre_ratings(rated_movies: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `movie_ratings` to (genre, avg_rating, num_movies, num_ratings).

    A genre's rating is the unweighted mean of its movies' averages, so a heavily rated movie cannot
    dominate it. A movie counts in full toward each genre it lists, and twice for one listed twice.
    `group_cols` are additional grouping columns.
    """
    exploded = rated_movies.withColumn(
        "genre", F.explode(genre_labels(F.col("genres")))
    )
    return mean_of_means(
        exploded, [*group_cols, "genre"], "avg_rating", "num_ratings", "num_movies"
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Replace the `genres` string with a `genre` column, with one row per distinct genre."""
    labels = distinct_genre_labels(F.col("genres"))
    return df.withColumn("genre", F.explode(labels)).drop("genres")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return (movie_id, genre) for each distinct genre of every movie in the catalogue."""
    return explode_genres(max_per_key(movies, "movie_id", "genres"))


def with_genre_labels(
    events: DataFrame, movies: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add a `labels` array of distinct genres to `events`, which may have many rows per movie.

    `probe` is passed through to `lookup_join`.
    """
    genre_lookup = max_per_key(movies, "movie_id", "genres").select(
        "movie_id", distinct_genre_labels(F.col("genres")).alias("labels")
    )
    joined = lookup_join(events, genre_lookup, ["movie_id"], "left", probe)
    return joined.withColumn("labels", F.coalesce("labels", F.lit([UNKNOWN_GENRE])))


def explode_events_by_genre(
    events: DataFrame, movies: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Explode events, such as ratings, into one row per distinct `genre` of their movie."""
    labelled = with_genre_labels(events, movies, probe)
    return labelled.withColumn("genre", F.explode("labels")).drop("labels")


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null `rating` and `rated_at`."""
    return ratings.filter(F.isnotnull("rating") & F.isnotnull("rated_at"))


def filter_user_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_id` and `rating`."""
    return ratings.filter(F.isnotnull("user_id") & F.isnotnull("rating"))


def compute_user_movie_totals(ratings: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, votes, total): the rating count and sum per user and movie."""
    measures = {"votes": F.lit(1), "total": F.col("rating")}
    return sum_clustered(
        filter_user_ratings(ratings), ["user_id", "movie_id"], measures
    )


def compute_user_movie_avg_ratings(ratings: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, vote): the average rating per user and movie."""
    avg_rating = (F.col("total") / F.col("votes")).alias("vote")
    return compute_user_movie_totals(ratings).select("user_id", "movie_id", avg_rating)


def likes(ratings: DataFrame) -> DataFrame:
    """Return distinct (user_id, movie_id) pairs with any rating of at least `MIN_LIKED_RATING`."""
    liked = filter_user_ratings(ratings).filter(F.col("rating") >= MIN_LIKED_RATING)
    return liked.select("user_id", "movie_id").distinct()


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie.

    Null timestamps sort as oldest, and ties go to the higher rating.
    """
    return (
        filter_user_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at")
    )
