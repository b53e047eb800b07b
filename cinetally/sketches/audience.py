"""Approximate distinct user counts and audience overlap by genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.times import utc_date
from cinetally.operators.ranking import with_row_number
from cinetally.operators.summaries import SKETCH_AGGREGATION_CONF, aggregate_sketches
from cinetally.plans.ratings import (
    MIN_LIKED_RATING,
    explode_events_by_genre,
    filter_timestamped_ratings,
    filter_user_ratings,
)
from cinetally.session import scoped_settings
from cinetally.sinks.tables import write_table

# Sketches with 2**14 buckets estimate a distinct count with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

ALL_YEARS = "all"


def save_audience_sketches(
    movies: DataFrame, ratings: DataFrame, path: str
) -> DataFrame:
    """Write and return HyperLogLog sketches of user ids as (genre, year, sketch, num_rows)."""
    year = F.year(utc_date(F.col("rated_at"))).alias("year")
    events_df = filter_timestamped_ratings(filter_user_ratings(ratings)).select(
        "user_id", "movie_id", year
    )
    sketches_df = aggregate_sketches(
        explode_events_by_genre(events_df, movies),
        ["genre", "year"],
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K),
        F.hll_union_agg,
    )
    with scoped_settings(ratings.sparkSession, SKETCH_AGGREGATION_CONF):
        return write_table(sketches_df, path)


def estimate_audience_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate each genre's distinct users, per year and overall, using only saved sketches."""
    periods = F.array(F.col("year").cast("string"), F.lit(ALL_YEARS))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.sum("num_rows").alias("num_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
        )
    )


def estimate_audience_overlap(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate, for each genre pair, how many users liked a movie in either genre and in both.

    Ratings are scanned once to build a theta sketch per genre. Only the sketches are self-joined.
    """
    liked_df = (
        filter_user_ratings(ratings)
        .filter(F.col("rating") >= MIN_LIKED_RATING)
        .select("user_id", "movie_id")
    )
    sketches_df = aggregate_sketches(
        explode_events_by_genre(liked_df, movies),
        ["genre"],
        F.theta_sketch_agg("user_id", HLL_LG_CONFIG_K),
        lambda sketch: F.theta_union_agg(sketch, HLL_LG_CONFIG_K),
    )
    indexed_df = with_row_number(
        sketches_df.select("genre", "sketch"), ["genre"], "position"
    )
    earlier_positions = F.explode(F.sequence(F.lit(0), F.col("position") - 1))
    exploded_df = indexed_df.filter(F.col("position") > 0).select(
        "genre", "sketch", earlier_positions
    )

    def estimate_count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    union_count = estimate_count(F.theta_union("fans_a", "fans_b", HLL_LG_CONFIG_K))
    intersection_count = estimate_count(F.theta_intersection("fans_a", "fans_b"))
    return (
        indexed_df.toDF("genre_a", "fans_a", "position")
        .join(exploded_df.toDF("genre_b", "fans_b", "position"), "position")
        .select(
            "genre_a",
            "genre_b",
            union_count.alias("approx_either"),
            F.least(intersection_count, union_count).alias("approx_both"),
        )
    )
