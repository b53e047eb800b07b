"""Entry points that run the approximate queries on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.sketches import audience, distributions
from cinetally.sources.tables import read_table, read_tables, table_path
from cinetally.workspace import resolve_output_folder


def approx_genre_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save yearly sketches and estimate how many users rated each genre, per year and overall."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    path = table_path(out_dir, "audience_sketches")
    tables = read_tables(spark, data_dir, "movies", "ratings")
    return audience.estimate_audience_from_sketches(
        audience.save_audience_sketches(*tables, path)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each genre pair, how many users liked a movie in both genres."""
    return audience.estimate_audience_overlap(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def approx_relevance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's median and upper quantiles, for choosing its relevance threshold."""
    return distributions.estimate_relevance_quantiles(
        read_table(spark, data_dir, "genome_scores")
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies with a large share of all ratings, using bounded memory."""
    return distributions.find_most_rated_movies(read_table(spark, data_dir, "ratings"))
