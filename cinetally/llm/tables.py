"""Readers for the corpus tables: documents, labels, benchmark, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.llm.training import is_held_out
from cinetally.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out evaluation set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
