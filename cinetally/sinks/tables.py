"""Parquet table writers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cinetally.files import SUCCESS_MARKER_CONF
from cinetally.session import run_concurrently
from cinetally.sources.tables import table_path


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame that reads it."""
    # Static overwrite mode also deletes partitions that are absent from the new data.
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_CONF
    )
    writer.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(
    tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Overwrite tables in `data_dir` concurrently and return DataFrames that read them."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, table_path(data_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
