"""Entry points that run the similarity searches on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.insights.genome import genome_vectors
from cinetally.similarity import bundles
from cinetally.similarity.nearest_vectors import CosineSearch
from cinetally.similarity.twins import DuplicateAccountSearch
from cinetally.sources.tables import read_table


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate ten nearest neighbours of each genome movie by tag vector."""
    vectors, _ = genome_vectors(read_table(spark, data_dir, "genome_scores"))
    points = vectors.select("movie_id", "vector").withColumnRenamed("movie_id", "id")
    return CosineSearch().search(points).withColumnRenamed("id", "movie_id")


def approx_twin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that rated nearly the same movies, a sign of duplicates or bots."""
    return DuplicateAccountSearch().search(read_table(spark, data_dir, "ratings"))


def frequent_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of liked movies, as candidates for bundle offers."""
    return bundles.frequent_liked_sets(read_table(spark, data_dir, "ratings"))
