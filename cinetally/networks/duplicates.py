"""Entity resolution for movies that appear under multiple ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.components import connected_components
from cinetally.operators.joins import lookup_join
from cinetally.operators.unions import union_with_source
from cinetally.plans.ratings import compute_movie_avg_ratings
from cinetally.workspace import materialize


def duplicate_movie_groups(
    movies: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Group movie ids transitively linked by title or external id, and aggregate their ratings."""
    members = connected_components(_build_duplicate_edges(movies, links)).toDF(
        "movie_id", "component"
    )
    num_ratings = F.sum("num_ratings")
    groups = (
        members.join(compute_movie_avg_ratings(ratings), "movie_id", "left")
        .groupBy("component")
        .agg(
            F.min("movie_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.coalesce(num_ratings, F.lit(0)).alias("num_ratings"),
            (F.sum(F.col("avg_rating") * F.col("num_ratings")) / num_ratings).alias(
                "avg_rating"
            ),
        )
    )
    return lookup_join(members, materialize(groups), ["component"]).drop("component")


def _build_duplicate_edges(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same match key: a star per key, not all pairs."""

    def select_match_key(df: DataFrame, key_expr: Column) -> DataFrame:
        return df.select("movie_id", key_expr.alias("clue")).filter(F.col("clue") != "")

    match_keys = union_with_source(
        {
            "title": select_match_key(movies, F.lower(F.trim("title"))),
            "registry": select_match_key(links, F.col("registry_code")),
            "archive": select_match_key(links, F.col("archive_id").cast("string")),
        },
        "kind",
    )
    duplicate_keys = (
        match_keys.groupBy("kind", "clue")
        .agg(F.min("movie_id").alias("first"), F.max("movie_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    return (
        lookup_join(match_keys, duplicate_keys, ["kind", "clue"])
        .filter(F.col("movie_id") != F.col("first"))
        .select(F.col("first").alias("a"), F.col("movie_id").alias("b"))
    )
