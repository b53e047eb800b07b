"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans.ratings import movie_ratings
from cinetally.quality import audits, validation
from cinetally.sources.export import CORE_FILES, MOVIES, RATINGS
from cinetally.sources.tables import read_table, read_tables
from cinetally.workspace import resolve_output_folder


def validate_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every export line that the reports cannot use, with its error reason."""
    return _validate(spark, data_dir, out_dir).quarantine


def export_line_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the valid, ignored and invalid lines in each export file, as a pre-run check."""
    return _validate(spark, data_dir, out_dir).line_counts


def genre_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the export's genre ratings differ significantly from the stored ones."""
    movie_lines, rating_lines = read_tables(
        spark, data_dir, "movie_lines", "rating_lines"
    )
    return audits.genre_rating_drift(
        movie_ratings(*read_tables(spark, data_dir, "movies", "ratings")),
        movie_ratings(MOVIES.rows(movie_lines), RATINGS.rows(rating_lines)),
    )


def audit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each documented rule."""
    tables = read_tables(
        spark, data_dir, "ratings", "genome_scores", "movies", "genome_tags"
    )
    return audits.audit_values(*tables)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: find orphan movie and tag ids, unrated movies and unscored tags."""
    names = (
        "movies",
        "ratings",
        "genome_tags",
        "genome_scores",
        "user_tags",
        "movie_links",
    )
    return audits.audit_references(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def audit_genome_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, duplicate and conflicting cells of the genome matrix."""
    return audits.audit_genome_density(read_table(spark, data_dir, "genome_scores"))


def _validate(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> validation.ValidationResult:
    lines_by_file = {
        file: read_table(spark, data_dir, file.line_table) for file in CORE_FILES
    }
    return validation.validate_export(
        lines_by_file, resolve_output_folder(spark, data_dir, out_dir)
    )
