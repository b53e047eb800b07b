"""Analyses by genre. Ratings are pre-aggregated per movie before being exploded by genre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.catalogue import (
    distinct_genre_labels,
    genre_labels,
    genres_or_unknown,
    release_year_text,
)
from cinetally.functions.times import utc_month
from cinetally.operators.aggregates import max_per_key
from cinetally.operators.joins import attach_labels
from cinetally.operators.ranking import top_n_per_group
from cinetally.operators.skew import reduce_clustered
from cinetally.plans.ratings import (
    explode_events_by_genre,
    compute_movie_avg_ratings,
    movie_ratings,
    explode_genres,
    filter_timestamped_ratings,
    filter_user_ratings,
    with_genres,
)
from cinetally.workspace import checkpoint

# Placeholder for a dimension that is rolled up in a subtotal row.
ALL_LABEL = "*"


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, limit: int = 10, prior_votes: int = 20
) -> DataFrame:
    """Return the top movies in each genre, ranked by Bayesian average rating.

    Each movie gets `prior_votes` extra ratings at the overall mean, which damps small samples.
    """
    totals = (
        ratings.filter(F.isnotnull("rating"))
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("total"), F.count("*").alias("num_ratings"))
    )
    overall_mean = totals.agg(F.sum("total") / F.sum("num_ratings")).scalar()
    total = F.col("total")
    count = F.col("num_ratings")
    scored = totals.withColumns(
        {
            "score": (total + prior_votes * overall_mean) / (count + prior_votes),
            "avg_rating": total / count,
        }
    )
    candidates = explode_genres(
        attach_labels(scored, movies, "movie_id", "title", "genres")
    )
    ranked = top_n_per_group(
        candidates, ["genre"], [F.round("score", 9).desc(), "movie_id"], limit
    )
    return ranked.select(
        "genre", "rank", "movie_id", "title", "score", "avg_rating", "num_ratings"
    )


def genre_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's exact distinct user count and its weighted and unweighted mean rating."""
    genre_stats = (
        explode_genres(movie_ratings(movies, ratings))
        .groupBy("genre")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            F.sum(F.col("avg_rating") * F.col("num_ratings")).alias("total"),
            F.avg("avg_rating").alias("unweighted_avg"),
        )
    )
    user_movies = filter_user_ratings(ratings).select("user_id", "movie_id")
    user_genres = explode_events_by_genre(user_movies, movies).select(
        "user_id", "genre"
    )
    user_counts = (
        reduce_clustered(
            user_genres, "user_id", lambda df: df.distinct(), probe=user_movies
        )
        .groupBy("genre")
        .agg(F.count("*").alias("num_users"))
    )
    return genre_stats.join(user_counts, "genre", "left").select(
        "genre",
        F.coalesce("num_users", F.lit(0)).alias("num_users"),
        "num_ratings",
        (F.col("total") / F.col("num_ratings")).alias("weighted_avg"),
        "unweighted_avg",
    )


def genre_ratings_by_month(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's mean of movie means, both per month and cumulatively to month end.

    A movie's cumulative mean changes only in months in which it is rated. Each such month
    contributes a delta to the movie's genres, and a running sum of the deltas gives the cumulative
    value without forward-filling every movie across every month.
    """
    movie_window = Window.partitionBy("movie_id").orderBy("month_start")
    mean_to_date = F.sum("total").over(movie_window) / F.sum("num_ratings").over(
        movie_window
    )
    previous_mean = F.lag("mean_to_date").over(movie_window)
    movie_months = (
        filter_timestamped_ratings(ratings)
        .groupBy("movie_id", utc_month(F.col("rated_at")).alias("month_start"))
        .agg(F.sum("rating").alias("total"), F.count("*").alias("num_ratings"))
        .withColumn("mean_to_date", mean_to_date)
        .withColumn("earlier_mean", previous_mean)
    )
    genre_months = (
        explode_genres(with_genres(movie_months, movies))
        .groupBy("genre", "month_start")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            F.avg(F.col("total") / F.col("num_ratings")).alias("avg_rating"),
            F.count_if(F.isnull("earlier_mean")).alias("new_movies"),
            F.sum(F.col("mean_to_date") - F.coalesce("earlier_mean", F.lit(0))).alias(
                "movement"
            ),
        )
    )
    genre_window = Window.partitionBy("genre").orderBy("month_start")
    movies_to_date = F.sum("new_movies").over(genre_window)
    return genre_months.select(
        "genre",
        "month_start",
        "num_ratings",
        "avg_rating",
        movies_to_date.alias("movies_to_date"),
        (F.sum("movement").over(genre_window) / movies_to_date).alias("avg_to_date"),
    )


def genre_decade_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the mean of movie means by genre and release decade, with subtotals per `level`.

    A cube over the exploded genres would count a movie once per genre in the decade subtotals.
    Instead, each movie gets an extra row with a null genre that represents all genres.
    """
    year = release_year_text(F.col("title"))
    decade = F.coalesce(F.concat(F.substring(year, 1, 3), F.lit("0")), F.lit("unknown"))
    rated_movies = attach_labels(
        compute_movie_avg_ratings(ratings), movies, "movie_id", "title", "genres"
    )
    aggregated = (
        _aggregate_by_label_set(rated_movies.withColumn("decade", decade), "decade")
        .withColumn(
            "genre", F.explode(F.array_append("labels", F.lit(None).cast("string")))
        )
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(*_rollup_aggregates())
    )
    level = (
        F.when(F.isnotnull("genre") & F.isnotnull("decade"), "genre_decade")
        .when(F.isnotnull("genre"), "genre")
        .when(F.isnotnull("decade"), "decade")
        .otherwise("total")
    )
    return aggregated.select(level.alias("level"), "*").fillna(
        ALL_LABEL, ["genre", "decade"]
    )


def genre_pair_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute rating statistics and co-occurrence `lift` for each genre pair that shares movies.

    Pairs are generated once per distinct genres string, not once per movie.
    """
    label_sets = checkpoint(_aggregate_by_label_set(movie_ratings(movies, ratings)))
    genre_counts = (
        label_sets.select(F.explode("labels").alias("genre"), "num_movies")
        .groupBy("genre")
        .agg(F.sum("num_movies").cast("double"))
    )
    total_movies = label_sets.agg(F.sum("num_movies").cast("double")).scalar()
    remaining_labels = F.slice("labels", F.col("position") + 2, F.size("labels"))
    return (
        label_sets.select("*", F.posexplode("labels").alias("position", "genre_a"))
        .withColumn("genre_b", F.explode(remaining_labels))
        .groupBy("genre_a", "genre_b")
        .agg(*_rollup_aggregates())
        .join(genre_counts.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "num_movies",
            "avg_rating",
            "num_ratings",
            (
                F.col("num_movies") * total_movies / F.col("size_a") / F.col("size_b")
            ).alias("lift"),
        )
    )


def restate_genre_ratings(
    old_movies: DataFrame, new_movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compare genre ratings under two catalogues. Movies missing from the new one keep old genres."""
    old_genres = max_per_key(old_movies, "movie_id", "genres").withColumnRenamed(
        "genres", "old"
    )
    new_genres = max_per_key(new_movies, "movie_id", "genres").select(
        "movie_id", genres_or_unknown(F.col("genres")).alias("new")
    )
    is_new = F.col("catalogue") == "new"
    return (
        compute_movie_avg_ratings(ratings)
        .join(old_genres, "movie_id", "left")
        .join(new_genres, "movie_id", "left")
        .withColumn("new", F.coalesce("new", "old"))
        .unpivot("avg_rating", ["old", "new"], "catalogue", "genres")
        .withColumn("genre", F.explode(genre_labels(F.col("genres"))))
        .groupBy("genre")
        .agg(
            F.avg(F.when(~is_new, F.col("avg_rating"))).alias("old_avg_rating"),
            F.avg(F.when(is_new, F.col("avg_rating"))).alias("new_avg_rating"),
            F.count_if(~is_new).alias("old_movies"),
            F.count_if(is_new).alias("new_movies"),
        )
    )


def _aggregate_by_label_set(rated_movies: DataFrame, *keys: str) -> DataFrame:
    """Aggregate movies by genres string and `keys`, and add the distinct genre `labels`."""
    return (
        rated_movies.groupBy("genres", *keys)
        .agg(
            F.sum("avg_rating").alias("sum_of_means"),
            F.count("*").alias("num_movies"),
            F.sum("num_ratings").alias("num_ratings"),
        )
        .withColumn("labels", distinct_genre_labels(F.col("genres")))
    )


def _rollup_aggregates() -> list[Column]:
    return [
        (F.sum("sum_of_means") / F.sum("num_movies")).alias("avg_rating"),
        F.sum("num_movies").alias("num_movies"),
        F.sum("num_ratings").alias("num_ratings"),
    ]
