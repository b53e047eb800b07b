"""Entry points that run the graph jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.networks import communities, consensus, duplicates, structure
from cinetally.sinks.tables import write_tables
from cinetally.sources.tables import read_table, read_tables
from cinetally.workspace import resolve_output_folder


def debiased_movie_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return movie ratings corrected for user bias; also write user effects and a fit report."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    fit = consensus.fit_effects(read_table(spark, data_dir, "ratings"))
    return write_tables(fit._asdict(), out_dir)["movie_ratings"]


def trust_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean movie ratings, downweighting users who consistently deviate from the consensus."""
    return consensus.trust_weighted_ratings(read_table(spark, data_dir, "ratings"))


def movie_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's PageRank in the graph of users and the movies they like."""
    return structure.movie_influence_rank(read_table(spark, data_dir, "ratings"))


def dense_rating_core(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the users and movies in the rating graph's k-core (k=20); also write its ratings."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    core = structure.dense_rating_core(read_table(spark, data_dir, "ratings"))
    return write_tables(core._asdict(), out_dir)["members"]


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that appear under multiple ids, with their combined ratings."""
    tables = read_tables(spark, data_dir, "movies", "movie_links", "ratings")
    return duplicates.duplicate_movie_groups(*tables)


def taste_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the community of each user and movie with a like; also write community statistics."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    result = communities.taste_communities(read_table(spark, data_dir, "ratings"))
    return write_tables(result._asdict(), out_dir)["members"]
