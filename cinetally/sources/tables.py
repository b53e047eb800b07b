"""Readers for the named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cinetally import files, schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return files.join(data_dir, f"{name}.parquet")
