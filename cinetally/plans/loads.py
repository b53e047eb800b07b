"""Loading export files into typed tables, and exporting tables back to files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.times import month_label
from cinetally.operators.aggregates import max_per_key
from cinetally.session import run_concurrently
from cinetally.sinks.quarantine import cache_parsed_lines, with_quarantine
from cinetally.sinks.tables import write_table, write_tables
from cinetally.sinks.text import write_csv
from cinetally.sources import export
from cinetally.sources.csv import read_csv
from cinetally.sources.lines import read_lines, route_by_field_count
from cinetally.sources.tables import table_path

# In mixed input, lines with two fields are tag records and lines with three are score records.
GENOME_FIELD_COUNTS = {"tag": 2, "score": 3}


def load_export(
    spark: SparkSession, in_dir: str, out_dir: str, strict: bool = False
) -> None:
    """Load an export into `out_dir` for use as a data directory. Tags and links are optional."""
    files.require_paths_exist(spark, *(file.path(in_dir) for file in export.CORE_FILES))
    load_movies(spark, in_dir, out_dir, strict)
    load_ratings(spark, in_dir, out_dir, strict)
    load_genome(spark, in_dir, out_dir)
    for file in (export.USER_TAGS, export.MOVIE_LINKS):
        if files.exists(spark, file.path(in_dir)):
            load_file(spark, file, in_dir, out_dir, strict)


def load_file(
    spark: SparkSession,
    file: export.ExportFile,
    in_dir: str,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the file's table in `out_dir` with its valid rows and quarantine the rest."""
    with cache_parsed_lines(file, file.read_lines(spark, in_dir)) as parsed:
        valid_df = export.filter_valid_lines(parsed).select(*file.schema.names)
        publish = partial(write_table, valid_df, table_path(out_dir, file.table))
        return with_quarantine(publish, {file: parsed}, out_dir, strict)


def load_movies(
    spark: SparkSession, in_dir: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite the `movies` table in `out_dir` with the valid rows and quarantine the rest."""
    return load_file(spark, export.MOVIES, in_dir, out_dir, strict)


def load_ratings(
    spark: SparkSession, in_dir: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite `ratings` in `out_dir`, partitioned by `rated_month`, and quarantine invalid rows.

    Only an invalid movie id fails a `strict` load. Rebalancing produces a few well-sized files per
    month and splits skewed months across tasks.
    """
    file = export.RATINGS
    month = month_label(F.col("rated_at")).alias("rated_month")
    with cache_parsed_lines(file, file.read_lines(spark, in_dir)) as parsed:
        ratings = export.filter_valid_lines(parsed).select(*file.schema.names, month)
        rebalanced = ratings.hint("rebalance", "rated_month")
        publish = partial(
            write_table, rebalanced, table_path(out_dir, "ratings"), "rated_month"
        )
        return with_quarantine(
            publish, {file: parsed}, out_dir, strict, fatal=[export.BAD_ID]
        )


def load_genome(spark: SparkSession, in_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Overwrite `genome_tags` (deduplicated by id) and `genome_scores` in `out_dir`."""
    tags = max_per_key(export.GENOME_TAGS.read(spark, in_dir), "tag_id", "tag")
    scores = export.GENOME_SCORES.read(spark, in_dir)
    return write_tables({"genome_tags": tags, "genome_scores": scores}, out_dir)


def route_files(
    spark: SparkSession,
    paths: list[str],
    out_dir: str,
    routes: Mapping[str, int] = GENOME_FIELD_COUNTS,
) -> dict[str, DataFrame]:
    """Route lines by field count in a single scan, then write and return one table per route.

    This separates tag and score records that were mixed in one file or delivered in the wrong one.
    """
    routed = route_by_field_count(read_lines(spark, *paths), routes)
    written = write_table(
        routed, files.join(out_dir, "routed_lines"), partition_by="route"
    )
    return {
        name: written.filter(F.col("route") == name).select(
            *written.columns[1 : num_fields + 1]
        )
        for name, num_fields in routes.items()
    }


def export_tables(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write typed tables, keyed by table name, as headerless CSV files in an export directory."""
    file_by_table = {file.table: file for file in export.CORE_FILES}
    writes = [
        partial(
            write_csv,
            df.select(*file_by_table[name].schema.names),
            file_by_table[name].path(out_dir),
        )
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, writes)


def read_exported_tables(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the four files written by `export_tables`, keyed by file name, without dropping rows."""
    return {
        f.name: read_csv(spark, f.path(export_dir), f.schema) for f in export.CORE_FILES
    }
