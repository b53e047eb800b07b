"""Report tasks that read an export directory and write sorted text reports.

The genre task writes `genre_join_rating/`, then reads it back to build `genre_rating/`. The tag
task writes `tags_genome/`. Each task overwrites only its own directories.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import files
from cinetally.plans.ratings import genre_ratings, with_genres
from cinetally.plans.tags import tag_relevance
from cinetally.session import run_concurrently
from cinetally.sinks.quarantine import with_quarantine
from cinetally.sinks.text import (
    write_genre_report,
    write_movie_report,
    write_tag_report,
)
from cinetally.sources import export
from cinetally.sources.lines import read_lines, read_numbered_lines
from cinetally.sources.reports import (
    parse_genre_report,
    parse_movie_report,
    parse_tag_report,
)
from cinetally.workspace import checkpoint

# Directory names that downstream consumers of the reports depend on.
MOVIE_REPORT = "genre_join_rating"
GENRE_REPORT = "genre_rating"
TAG_REPORT = "tags_genome"

# Task names accepted on the command line.
GENRE_TASK = "gr"
TAG_TASK = "gt"
ALL_TASKS = "all"
TASK_INPUTS = {
    GENRE_TASK: (export.MOVIES, export.RATINGS),
    TAG_TASK: (export.GENOME_TAGS, export.GENOME_SCORES),
    ALL_TASKS: export.CORE_FILES,
}

# Marker file holding a run id. In the output directory it identifies the latest genre task run;
# in a report directory, the run that completed that report.
_RUN_ID_FILE = "_GENRE_RUN"


def write_reports(
    spark: SparkSession, task: str, in_dir: str, out_dir: str, strict: bool = False
) -> None:
    """Run task 'gr' (genre ratings), 'gt' (genome tags) or 'all', which runs them in that order.

    An unknown task or a missing input raises before anything is written, and a failed stage
    raises before the next one starts.
    """
    if task not in TASK_INPUTS:
        raise ValueError(f"unknown task {task!r}; choose from {', '.join(TASK_INPUTS)}")
    files.require_paths_exist(spark, *(file.path(in_dir) for file in TASK_INPUTS[task]))
    if task != TAG_TASK:
        run_genre_task(spark, in_dir, out_dir, strict)
    if task != GENRE_TASK:
        run_tag_task(spark, in_dir, out_dir)


def run_genre_task(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    strict: bool = False,
    movie_file: export.ExportFile = export.MOVIES,
) -> None:
    """Write the per-movie report and then the genre report."""
    run_movie_stage(spark, in_dir, out_dir, strict, movie_file)
    run_genre_stage(spark, out_dir)


def run_movie_stage(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    strict: bool = False,
    movie_file: export.ExportFile = export.MOVIES,
) -> None:
    """Quarantine invalid movie and rating lines, and write the per-movie report from the rest.

    This starts a new run, so `resume_genre_task` treats earlier reports as stale. The rating file
    is scanned once. With `strict`, a malformed line raises before the existing report is
    overwritten.
    """
    run_id = uuid.uuid4().hex
    _write_run_id(spark, out_dir, run_id)
    movie_lines = movie_file.parse(movie_file.read_lines(spark, in_dir))
    rating_totals = checkpoint(
        aggregate_rating_lines(export.RATINGS.read_lines(spark, in_dir))
    )
    avg_ratings = export.filter_valid_lines(rating_totals).select(
        "movie_id",
        (F.col("total") / F.col("copies")).alias("avg_rating"),
        F.col("copies").alias("num_ratings"),
    )
    path = files.join(out_dir, MOVIE_REPORT)
    publish = partial(
        write_movie_report,
        with_genres(avg_ratings, export.filter_valid_lines(movie_lines)),
        path,
    )
    with_quarantine(
        publish,
        {movie_file: movie_lines, export.RATINGS: rating_totals},
        out_dir,
        strict,
    )
    _write_run_id(spark, path, run_id)


def aggregate_rating_lines(lines: DataFrame) -> DataFrame:
    """Return (verdict, movie_id, line, total, copies) per movie and per distinct invalid line.

    Lines are parsed and partially aggregated map-side, regardless of number formatting.
    """
    parsed = export.RATINGS.parse(lines, "movie_id", "rating")
    grouped = parsed.groupBy("verdict", "movie_id", export.if_faulty("line"))
    return grouped.agg(F.sum("rating").alias("total"), F.count("*").alias("copies"))


def run_genre_stage(spark: SparkSession, out_dir: str) -> None:
    """Write the genre report using only the saved per-movie report, and propagate its run id."""
    movie_path = _require_completed_report(spark, out_dir, MOVIE_REPORT)
    genre_path = files.join(out_dir, GENRE_REPORT)
    write_genre_report(
        genre_ratings(parse_movie_report(read_lines(spark, movie_path))), genre_path
    )
    if run_id := _read_run_id(spark, movie_path):
        _write_run_id(spark, genre_path, run_id)


def resume_genre_task(
    spark: SparkSession, out_dir: str, in_dir: str | None = None, strict: bool = False
) -> list[str]:
    """Rerun the incomplete stages of the latest genre task, and return the report names written.

    `in_dir` is needed only for the first stage. If no run has started in `out_dir`, an existing
    committed per-movie report (e.g. one written from typed tables) counts as that stage's output.
    """
    movie_path = files.join(out_dir, MOVIE_REPORT)
    genre_path = files.join(out_dir, GENRE_REPORT)
    run_id = _read_run_id(spark, out_dir)
    if run_id is None and files.is_committed(spark, movie_path):
        run_id = uuid.uuid4().hex
        _write_run_id(spark, movie_path, run_id)
        _write_run_id(spark, out_dir, run_id)

    def is_done(path: str) -> bool:
        return files.is_committed(spark, path) and _read_run_id(spark, path) == run_id

    if not is_done(movie_path):
        if in_dir is None:
            raise FileNotFoundError(
                f"{out_dir} has no finished {MOVIE_REPORT}; give an input"
            )
        run_genre_task(spark, in_dir, out_dir, strict)
        return [MOVIE_REPORT, GENRE_REPORT]
    if not is_done(genre_path):
        run_genre_stage(spark, out_dir)
        return [GENRE_REPORT]
    return []


def run_tag_task(spark: SparkSession, in_dir: str, out_dir: str) -> None:
    """Write each tag's total relevance, skipping invalid input lines."""
    tags = export.GENOME_TAGS.read(spark, in_dir)
    scores = export.GENOME_SCORES.read(spark, in_dir)
    write_tag_report(tag_relevance(tags, scores), files.join(out_dir, TAG_REPORT))


def read_movie_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved per-movie report as typed rows with a `line_no` column."""
    return parse_movie_report(_read_report_lines(spark, out_dir, MOVIE_REPORT))


def read_genre_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved genre report as typed rows with a `line_no` column."""
    return parse_genre_report(_read_report_lines(spark, out_dir, GENRE_REPORT))


def read_tag_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved tag report as typed rows with a `line_no` column."""
    return parse_tag_report(_read_report_lines(spark, out_dir, TAG_REPORT))


def read_all_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union the three reports into a common schema, one row per line; unused columns are null."""

    def normalize(
        report: DataFrame, folder: str, key_col: str, **renames: str
    ) -> DataFrame:
        key_exprs = {
            "folder": F.lit(folder),
            "report_key": F.col(key_col).cast("string"),
        }
        return report.withColumns(key_exprs).withColumnsRenamed(renames)

    readers = (read_movie_report, read_genre_report, read_tag_report)
    movies, genres, tags = run_concurrently(
        spark, [partial(reader, spark, out_dir) for reader in readers]
    )
    return (
        normalize(movies, MOVIE_REPORT, "movie_id", genres="label", avg_rating="value")
        .unionByName(
            normalize(genres, GENRE_REPORT, "genre", avg_rating="value"),
            allowMissingColumns=True,
        )
        .unionByName(
            normalize(tags, TAG_REPORT, "tag_id", tag="label", total_relevance="value"),
            allowMissingColumns=True,
        )
        .select(
            "folder",
            "report_key",
            "line_no",
            "label",
            "value",
            "num_movies",
            "num_ratings",
        )
    )


def _write_run_id(spark: SparkSession, folder: str, run_id: str) -> None:
    files.write_note(spark, files.join(folder, _RUN_ID_FILE), run_id)


def _read_run_id(spark: SparkSession, folder: str) -> str | None:
    return files.read_text_file(spark, files.join(folder, _RUN_ID_FILE))


def _read_report_lines(
    spark: SparkSession, out_dir: str, report_name: str
) -> DataFrame:
    return read_numbered_lines(
        spark, _require_completed_report(spark, out_dir, report_name)
    )


def _require_completed_report(
    spark: SparkSession, out_dir: str, report_name: str
) -> str:
    path = files.join(out_dir, report_name)
    if not files.is_committed(spark, path):
        raise FileNotFoundError(f"{path} is missing or unfinished")
    return path
