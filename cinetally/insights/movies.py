"""Analyses of individual movies and their rating histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.catalogue import distinct_genre_labels, release_year_text
from cinetally.functions.times import DAY, epoch_day_to_date, period_number
from cinetally.operators.aggregates import max_per_key
from cinetally.operators.joins import lookup_join
from cinetally.operators.running import (
    cumulative_aggregate_by_time,
    cumulative_aggregate,
)
from cinetally.operators.skew import reduce_clustered
from cinetally.plans.ratings import (
    compute_movie_avg_ratings,
    filter_timestamped_ratings,
)
from cinetally.plans.tags import filter_complete_scores
from cinetally.workspace import checkpoint, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def movie_summary(
    movies: DataFrame, ratings: DataFrame, scores: DataFrame, user_tags: DataFrame
) -> DataFrame:
    """Build one wide row per catalogue movie, aggregating each table by movie before the join."""
    relevance_sort_key = F.struct(-F.col("relevance"), "tag_id")
    top_tags = (
        filter_complete_scores(scores)
        .groupBy("movie_id")
        .agg(F.min(relevance_sort_key)["tag_id"].alias("top_tag_id"))
    )
    free_tag_counts = user_tags.groupBy("movie_id").agg(
        F.count("*").alias("num_free_tags")
    )
    return (
        max_per_key(movies, "movie_id", "title", "genres")
        .join(compute_movie_avg_ratings(ratings), "movie_id", "left")
        .join(top_tags, "movie_id", "left")
        .join(free_tag_counts, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            release_year_text(F.col("title")).cast("int").alias("release_year"),
            distinct_genre_labels(F.col("genres")).alias("genres"),
            "num_ratings",
            "avg_rating",
            "top_tag_id",
            "num_free_tags",
        )
        .fillna(0, ["num_ratings", "num_free_tags"])
    )


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Compute the exact quartiles, mode and sample standard deviation of each movie's ratings.

    All statistics come from a histogram of the movie's distinct rating values, so the raw ratings
    are never sorted or collected, even if they do not conform to the star scale.
    """
    histogram = checkpoint(
        ratings.filter(F.isnotnull("rating"))
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("votes"))
    )
    rating = F.col("rating")
    votes = F.col("votes")
    count = F.col("num_ratings")
    totals = histogram.groupBy("movie_id").agg(
        F.sum(votes).alias("num_ratings"),
        (F.sum(rating * votes) / F.sum(votes)).alias("mean"),
    )
    cumulative_counts = cumulative_aggregate(
        histogram.withColumn("votes_so_far", votes),
        ["movie_id"],
        "rating",
        stretch=F.rint(rating * 1024),
        folds={"votes_so_far": F.sum},
        inclusive=True,
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("votes_so_far") > position, rating))

    def quantile(q: float) -> Column:
        position = q * (count - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    variance = F.try_divide(F.sum(votes * (rating - F.col("mean")) ** 2), count - 1)
    return (
        lookup_join(cumulative_counts, totals, ["movie_id"], probe=histogram)
        .groupBy("movie_id", "num_ratings")
        .agg(
            *(quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.min(F.struct(-votes, rating))["rating"].alias("most_common"),
            F.when(F.count("*") > 1, F.sqrt(variance))
            .when(count > 1, 0.0)
            .alias("std_dev"),
        )
    )


def rating_vs_running_mean(ratings: DataFrame) -> DataFrame:
    """Add the count and mean of the movie's strictly earlier ratings to each timestamped rating."""
    agg_inputs = filter_timestamped_ratings(ratings).withColumns(
        {"prior_count": F.lit(1).cast("long"), "prior_total": F.col("rating")}
    )
    aggs = {"prior_count": F.sum, "prior_total": F.sum}
    return cumulative_aggregate_by_time(
        agg_inputs, ["movie_id"], "rated_at", aggs, inclusive=False
    ).select(
        *ratings.columns,
        F.coalesce("prior_count", F.lit(0)).alias("prior_count"),
        (F.col("prior_total") / F.col("prior_count")).alias("prior_mean"),
    )


def rating_bursts(ratings: DataFrame) -> DataFrame:
    """Return the days from `find_burst_days` with their dates and distinct user counts.

    Users are counted in a second scan, restricted to burst days. The join and the deduplication
    run in tasks of bounded size, regardless of the number of burst days and users.
    """
    bursts = materialize(find_burst_days(ratings))
    daily_users = with_epoch_day(ratings).select("movie_id", "day", "user_id")
    burst_users = materialize(
        lookup_join(daily_users, bursts, ["movie_id", "day"], sized=True)
    )
    return (
        reduce_clustered(burst_users, daily_users.columns, lambda df: df.distinct())
        .groupBy(*bursts.columns)
        .agg(F.count("user_id").alias("num_users"))
        .select(
            "movie_id",
            epoch_day_to_date(F.col("day")).alias("burst_day"),
            "num_ratings",
            "avg_rating",
            "num_users",
            "prior_ratings",
            "prior_avg",
        )
    )


def find_burst_days(
    ratings: DataFrame, min_ratings: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find UTC days on which a movie got more ratings than in the prior `lookback_days` combined.

    Days with fewer than `min_ratings` ratings are excluded. The window runs over daily totals, so
    even the most-rated movie has at most one row per day.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("num_ratings", "total"))
        return df.groupBy("movie_id", "day").agg(*sums)

    agg_inputs = with_epoch_day(ratings).select(
        "movie_id", "day", F.lit(1).alias("num_ratings"), F.col("rating").alias("total")
    )
    daily_totals = reduce_clustered(agg_inputs, "movie_id", aggregate_by_day)
    lookback_window = (
        Window.partitionBy("movie_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    count = F.col("num_ratings")
    prior_count = F.sum("num_ratings").over(lookback_window)
    return daily_totals.select(
        "movie_id",
        "day",
        "num_ratings",
        (F.col("total") / count).alias("avg_rating"),
        F.coalesce(prior_count, F.lit(0)).alias("prior_ratings"),
        (F.sum("total").over(lookback_window) / prior_count).alias("prior_avg"),
    ).filter((count >= min_ratings) & (count > F.col("prior_ratings")))


def with_epoch_day(ratings: DataFrame) -> DataFrame:
    """Filter to timestamped ratings and add `day`, the number of UTC days since 1970-01-01."""
    return filter_timestamped_ratings(ratings).withColumn(
        "day", period_number(F.col("rated_at"), DAY)
    )
