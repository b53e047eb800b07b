"""Entry points that run the analytics queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.insights import free_tags, genome, genres, movies
from cinetally.sinks.tables import write_table, write_tables
from cinetally.sources.export import MOVIES
from cinetally.sources.literals import create_local_df
from cinetally.sources.tables import read_table, read_tables, table_path
from cinetally.workspace import resolve_output_folder


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by Bayesian average, which discounts small samples."""
    return genres.top_movies_per_genre(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's distinct rater count and its weighted and unweighted mean rating."""
    return genres.genre_audience(*read_tables(spark, data_dir, "movies", "ratings"))


def genre_ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's monthly average rating and its cumulative average at month end."""
    return genres.genre_ratings_by_month(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals that count each movie once."""
    return genres.genre_decade_totals(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and average rating of each genre pair."""
    return genres.genre_pair_ratings(*read_tables(spark, data_dir, "movies", "ratings"))


def restate_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genre averages under the stored and newly exported catalogues on the same ratings."""
    stored_movies, lines, ratings = read_tables(
        spark, data_dir, "movies", "movie_lines", "ratings"
    )
    return genres.restate_genre_ratings(stored_movies, MOVIES.rows(lines), ratings)


def movie_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per catalogue movie with its rating, genome and free-tag data."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = read_tables(
        spark, data_dir, "movies", "ratings", "genome_scores", "user_tags"
    )
    path = table_path(out_dir, "movie_summary")
    return write_table(movies.movie_summary(*tables), path)


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, mode and standard deviation of each movie's ratings."""
    return movies.movie_rating_spread(read_table(spark, data_dir, "ratings"))


def rating_vs_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the running mean of the movie's earlier ratings."""
    return movies.rating_vs_running_mean(read_table(spark, data_dir, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in a movie's rating volume, which may indicate vote manipulation."""
    return movies.rating_bursts(read_table(spark, data_dir, "ratings"))


def genome_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one relevance vector per movie and a table mapping vector positions to tag IDs."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    vectors, tag_ids = genome.genome_vectors(
        read_table(spark, data_dir, "genome_scores")
    )
    tag_order = create_local_df(
        spark, "position int, tag_id long", position=range(len(tag_ids)), tag_id=tag_ids
    )
    tables = {"genome_vectors": genome.with_norms(vectors), "tag_order": tag_order}
    return write_tables(tables, out_dir)["genome_vectors"]


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty tags with the highest total relevance."""
    return genome.top_tags(
        *read_tables(spark, data_dir, "genome_tags", "genome_scores")
    )


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most relevant tags for each movie."""
    return genome.movie_top_tags(
        *read_tables(spark, data_dir, "genome_tags", "genome_scores")
    )


def tag_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the highest relevance for each tag."""
    tables = read_tables(spark, data_dir, "genome_scores", "movies", "ratings")
    return genome.tag_top_movies(*tables)


def genre_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's mean relevance per genre and its lift over the mean across all movies."""
    tables = read_tables(spark, data_dir, "movies", "genome_tags", "genome_scores")
    return genome.genre_tag_profile(*tables)


def tag_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each tag's relevance correlates with average movie rating."""
    tables = read_tables(spark, data_dir, "genome_tags", "genome_scores", "ratings")
    return genome.tag_rating_effect(*tables)


def tag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise tag correlations to identify redundant or opposing tags."""
    return genome.tag_correlations(read_table(spark, data_dir, "genome_scores"))


def free_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize users' free-text tags into a vocabulary and match its terms to genome tags."""
    return free_tags.free_tag_vocabulary(
        *read_tables(spark, data_dir, "user_tags", "genome_tags")
    )


def rating_at_tag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each free-text tag to its author's rating as of the tag time, to indicate sentiment."""
    return free_tags.rating_at_tag_time(
        *read_tables(spark, data_dir, "user_tags", "ratings")
    )
