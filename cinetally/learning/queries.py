"""Entry points for ML jobs on the tables in a data directory. Models are saved under `out_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.learning import (
    from_genome,
    genome_extension,
    genome_structure,
    suspicion,
    topics,
)
from cinetally.learning.rating_model import RatingModel, evaluate_rmse
from cinetally.sinks.tables import write_table, write_tables
from cinetally.sources.tables import read_table, read_tables, table_path
from cinetally.workspace import resolve_output_folder

MODEL_FOLDER = "model"


def predict_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a genre classifier on genome vectors and score held-out and unlabelled movies."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = read_tables(spark, data_dir, "genome_scores", "movies")
    model, predictions = from_genome.predict_genres(*tables)
    model.save(spark, files.join(out_dir, MODEL_FOLDER))
    return predictions


def predict_movie_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict mean ratings from genome vectors for held-out movies and those with few ratings."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = read_tables(spark, data_dir, "genome_scores", "ratings")
    model, predictions = from_genome.predict_movie_mean(*tables)
    model.save(spark, files.join(out_dir, MODEL_FOLDER))
    return predictions


def extend_genome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict relevance for movies outside the genome, stored separately from observed scores."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    tables = read_tables(
        spark, data_dir, "genome_scores", "movies", "ratings", "user_tags"
    )
    model, predictions = genome_extension.extend_genome(*tables)
    model.save(spark, files.join(out_dir, MODEL_FOLDER))
    predictions = write_table(predictions, table_path(out_dir, "predicted_scores"))
    return genome_extension.with_actual_relevance(predictions, tables[0])


def cluster_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group movies into twelve k-means clusters and write each cluster's size and centroid."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    result = genome_structure.cluster_movies(
        read_table(spark, data_dir, "genome_scores")
    )
    return write_tables(result._asdict(), out_dir)["movie_clusters"]


def genome_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project movies onto the top five principal components and write tag means and loadings."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    result = genome_structure.genome_components(
        read_table(spark, data_dir, "genome_scores")
    )
    return write_tables(result._asdict(), out_dir)["coordinates"]


def free_tag_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each tagged movie's distribution over ten topics and write each topic's terms."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    result = topics.free_tag_topics(read_table(spark, data_dir, "user_tags"))
    return write_tables(result._asdict(), out_dir)["movie_topics"]


def suspicious_rater_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's likelihood of rating manipulation and report the reason."""
    return suspicion.suspicious_rater_scores(read_table(spark, data_dir, "ratings"))
