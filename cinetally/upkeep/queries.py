"""Jobs that merge a data folder's archived export into copies of its stored tables.

When rerun with the same `out_dir`, each job resumes from the state already in that folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.sinks.tables import write_tables
from cinetally.sources.archive import restored_export
from cinetally.sources.export import EXPORT_FILES, GENOME_SCORES, GENOME_TAGS
from cinetally.sources.tables import read_table, read_tables
from cinetally.upkeep import genome
from cinetally.upkeep.catalogue import Catalogue
from cinetally.upkeep.intake import TableVersions, build_movie_overview
from cinetally.upkeep.ratings import CurrentRatings, MovieRatingStats
from cinetally.workspace import resolve_output_folder


def upsert_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exported movie file into the catalogue, leaving one row per movie."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    catalogue = Catalogue(spark, out_dir)
    catalogue.create(read_table(spark, data_dir, "movies"))
    catalogue.merge(read_table(spark, data_dir, "movie_lines"))
    return catalogue.read()


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered ratings, keeping the latest rating per user and movie."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    current_ratings = CurrentRatings(spark, out_dir)
    current_ratings.create(read_table(spark, data_dir, "ratings"))
    current_ratings.merge(read_table(spark, data_dir, "rating_lines"))
    return current_ratings.read()


def refresh_movie_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-movie rating statistics from deliveries not yet applied."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    rating_stats = MovieRatingStats(spark, out_dir)
    rating_stats.create(read_table(spark, data_dir, "ratings"))
    rating_stats.add_deliveries(read_table(spark, data_dir, "rating_lines"))
    return rating_stats.read()


def merge_genome_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the export's scores into the stored genome, matching tags by name."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    stored = genome.Genome(
        *read_tables(spark, data_dir, "genome_tags", "genome_scores")
    )
    exported = genome.Genome(
        GENOME_TAGS.rows(read_table(spark, data_dir, "genome_tag_lines")),
        GENOME_SCORES.rows(read_table(spark, data_dir, "genome_score_lines")),
    )
    result = genome.merge_genome_versions(stored, exported)
    return write_tables(result._asdict(), out_dir)["merged_genome"]


def apply_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all six export files into the stored tables and publish them as one new version."""
    versions = TableVersions(
        spark, resolve_output_folder(spark, data_dir, out_dir), data_dir
    )
    with restored_export(spark, data_dir, *EXPORT_FILES) as in_dir:
        versions.apply_export(in_dir)
    return build_movie_overview(versions.read())
