"""Analyses of the free-text tags that users apply to movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.terms import term
from cinetally.operators.running import as_of_join


def with_terms(tags: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the normalised `tag` as `term`, dropping rows with a null term."""
    return tags.select(*columns, term("tag").alias("term")).filter(F.isnotnull("term"))


def free_tag_vocabulary(user_tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Count uses, distinct users and movies per term, and add the matching genome tag id, if any."""
    usage = (
        with_terms(user_tags, "user_id", "movie_id")
        .groupBy("term")
        .agg(
            F.count("*").alias("num_uses"),
            F.count_distinct("user_id").alias("num_users"),
            F.count_distinct("movie_id").alias("num_movies"),
        )
    )
    genome_terms = (
        with_terms(genome_tags, "tag_id")
        .groupBy("term")
        .agg(F.min("tag_id").alias("tag_id"))
    )
    return usage.join(genome_terms, "term", "left")


def rating_at_tag_time(user_tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each tag to the user's rating of the movie as of the tag's timestamp, if any."""
    valid_ratings = ratings.filter(F.isnotnull("rating"))
    joined = as_of_join(
        user_tags, valid_ratings, ["user_id", "movie_id"], "tagged_at", "rated_at"
    )
    return joined.select(*user_tags.columns, "rating", "rated_at")
