"""Definitions of the six CSV export files, with their parsing and validation rules.

Headers are detected by content, because a file may lack its header or repeat it anywhere.
Parsing drops no lines: each gets a validation status in the `verdict` column, so that jobs can
account for all input.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally import files, schemas
from cinetally.functions.evaluation import pushdown_barrier
from cinetally.functions.fields import (
    empty_to_null,
    finite_number,
    integer,
    split_fields,
    unquote,
    strip_carriage_return,
)
from cinetally.sources.lines import read_lines

# Validation statuses. Headers and empty lines are ignored; the last three are errors, checked in
# this order.
VALID = "good"
IGNORED = "ignored"
BAD_FIELDS = "fields"
BAD_ID = "id"
BAD_VALUE = "value"
ERROR_REASONS = (BAD_FIELDS, BAD_ID, BAD_VALUE)


@dataclass(frozen=True)
class ExportFile:
    """The format and parsing rules of one export file.

    `table` names the typed table and `line_table` the archive of raw lines. `split` splits a line
    into fields, `convert` maps the fields to the table's columns, and `check` derives the
    validation status from `line`, `fields` and those columns.
    """

    name: str
    header: str
    table: str
    line_table: str
    is_header: Callable[[Column], Column]
    split: Callable[[Column], Column]
    convert: Callable[[Column], dict[str, Column]]
    check: Callable[[Column], Column]

    @property
    def schema(self) -> StructType:
        """The schema of a valid parsed row."""
        return schemas.TABLE_SCHEMAS[self.table]

    def path(self, folder: str) -> str:
        """Return the path of this file in an export folder."""
        return files.join(folder, self.name)

    def read_lines(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this file's raw lines from an export folder."""
        return read_lines(spark, self.path(folder))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this file from an export folder and return its valid lines as typed rows."""
        return self.rows(self.read_lines(spark, folder))

    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Parse `lines_df` and return the valid lines as typed rows."""
        return filter_valid_lines(self.parse(lines_df)).select(*self.schema.names)

    def data_lines(self, lines_df: DataFrame) -> DataFrame:
        """Strip line endings and drop headers and empty lines, leaving the rest unparsed."""
        lines_df = lines_df.withColumn("line", strip_carriage_return(F.col("line")))
        return lines_df.filter(~self._is_ignored())

    def parse(self, lines_df: DataFrame, *columns: str) -> DataFrame:
        """Add the typed `columns` (all by default) and `verdict` to a batch or stream of lines."""
        converted_df = (
            lines_df.withColumn("line", strip_carriage_return(F.col("line")))
            .withColumn("fields", self.split(F.col("line")))
            .withColumns(self.convert(F.col("fields")))
        )
        typed_cols = {name: F.col(name) for name in columns or self.schema.names}
        status = self.check(self._is_ignored())
        return converted_df.select(
            *lines_df.columns, pushdown_barrier(**typed_cols, verdict=status)
        )

    def _is_ignored(self) -> Column:
        return (F.col("line") == "") | self.is_header(F.col("line"))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(F.col("verdict") == VALID)


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with `verdict` renamed to `reason`."""
    return parsed_df.filter(F.col("verdict").isin(*ERROR_REASONS)).withColumnRenamed(
        "verdict", "reason"
    )


def if_faulty(name: str) -> Column:
    """Return the column for invalid lines, which the quarantine needs, and null otherwise."""
    return F.when(F.col("verdict").isin(*ERROR_REASONS), F.col(name)).alias(name)


def _split_at_outer_commas(line: Column) -> Column:
    """Split on the first and last commas, so that a title may contain unquoted commas."""
    first_field = F.substring_index(line, ",", 1)
    last_field = F.substring_index(line, ",", -1)
    return _build_movie_fields(line, first_field, last_field)


def _split_before_quoted_genres(line: Column) -> Column:
    """Split a movie line in which any text field containing a comma is quoted."""
    genres = F.regexp_extract(line, r'(?s)\A[^,]*+,(?:(?:"[^"]*+")++|[^,]*+),(.*)', 1)
    return _build_movie_fields(line, F.substring_index(line, ",", 1), genres)


def _build_movie_fields(
    line: Column, first_field: Column, last_field: Column
) -> Column:
    title_length = F.length(line) - F.length(first_field) - F.length(last_field) - 2
    title = line.substr(F.length(first_field) + 2, title_length)
    return F.when(title_length >= 0, F.array(first_field, title, last_field)).otherwise(
        F.array(line)
    )


def _convert_movie(fields: Column) -> dict[str, Column]:
    return {
        "movie_id": integer(F.get(fields, 0)),
        "title": empty_to_null(unquote(F.get(fields, 1))),
        "genres": empty_to_null(F.get(fields, 2)),
    }


def _convert_quoted_movie(fields: Column) -> dict[str, Column]:
    return {
        **_convert_movie(fields),
        "genres": empty_to_null(unquote(F.get(fields, 2))),
    }


def _check_movie_id(ignored: Column) -> Column:
    return (
        F.when(ignored, IGNORED)
        .when(F.size("fields") < 3, BAD_FIELDS)
        .when(F.isnull("movie_id"), BAD_ID)
        .otherwise(VALID)
    )


def _convert_rating(fields: Column) -> dict[str, Column]:
    return {
        "user_id": integer(F.get(fields, 0)),
        "movie_id": integer(F.get(fields, 1)),
        "rating": finite_number(F.get(fields, 2)),
        "rated_at": integer(F.get(fields, 3)),
    }


def _check_rating(ignored: Column) -> Column:
    return (
        F.when(ignored, IGNORED)
        .when(F.size("fields") < 3, BAD_FIELDS)
        .when(F.isnull("movie_id"), BAD_ID)
        .when(F.isnull("rating"), BAD_VALUE)
        .otherwise(VALID)
    )


def _convert_tag(fields: Column) -> dict[str, Column]:
    return {
        "tag_id": integer(F.get(fields, 0)),
        "tag": empty_to_null(unquote(F.get(fields, 1))),
    }


def _check_tag(ignored: Column) -> Column:
    return (
        F.when(ignored, IGNORED)
        .when(F.size("fields") < 2, BAD_FIELDS)
        .when(F.isnull("tag_id"), BAD_ID)
        .otherwise(VALID)
    )


def _convert_score(fields: Column) -> dict[str, Column]:
    relevance = F.get(fields, 2)
    starts_with_digit = F.ascii(relevance).between(ord("0"), ord("9"))
    return {
        "movie_id": integer(F.get(fields, 0)),
        "tag_id": integer(F.get(fields, 1)),
        "relevance": finite_number(F.when(starts_with_digit, relevance)),
    }


def _check_score(ignored: Column) -> Column:
    """Validate a score line. Any first field is accepted, so the header check comes second."""
    return (
        F.when(
            (F.size("fields") == 3) & F.isnotnull("tag_id") & F.isnotnull("relevance"),
            VALID,
        )
        .when(ignored, IGNORED)
        .when(F.size("fields") != 3, BAD_FIELDS)
        .when(F.isnull("tag_id"), BAD_ID)
        .otherwise(BAD_VALUE)
    )


def _split_around_tag(line: Column) -> Column:
    """Split on the first two commas and the last, so that a tag may contain unquoted commas."""
    ids = F.substring_index(line, ",", 2)
    timestamp = F.substring_index(line, ",", -1)
    tag_length = F.length(line) - F.length(ids) - F.length(timestamp) - 2
    tag = line.substr(F.length(ids) + 2, tag_length)
    fields = F.concat(split_fields(ids), F.array(tag, timestamp))
    return F.when(tag_length >= 0, fields).otherwise(F.array(line))


def _convert_user_tag(fields: Column) -> dict[str, Column]:
    return {
        "user_id": integer(F.get(fields, 0)),
        "movie_id": integer(F.get(fields, 1)),
        "tag": empty_to_null(unquote(F.get(fields, 2))),
        "tagged_at": integer(F.get(fields, 3)),
    }


def _convert_link(fields: Column) -> dict[str, Column]:
    return {
        "movie_id": integer(F.get(fields, 0)),
        "registry_code": empty_to_null(unquote(F.get(fields, 1))),
        "archive_id": integer(F.get(fields, 2)),
    }


MOVIES = ExportFile(
    name="movies.csv",
    header="movieId,title,genres",
    table="movies",
    line_table="movie_lines",
    is_header=lambda line: line.startswith("movieId"),
    split=_split_at_outer_commas,
    convert=_convert_movie,
    check=_check_movie_id,
)
RATINGS = ExportFile(
    name="ratings.csv",
    header="userId,movieId,rating,timestamp",
    table="ratings",
    line_table="rating_lines",
    is_header=lambda line: line.startswith("userId"),
    split=split_fields,
    convert=_convert_rating,
    check=_check_rating,
)
GENOME_TAGS = ExportFile(
    name="genome-tags.csv",
    header="tagId,tag",
    table="genome_tags",
    line_table="genome_tag_lines",
    is_header=lambda line: line.rlike(r"(?i)\AtagId(?:,|\z)"),
    split=lambda line: F.split(line, ",", 2),
    convert=_convert_tag,
    check=_check_tag,
)
GENOME_SCORES = ExportFile(
    name="genome-scores.csv",
    header="movieId,tagId,relevance",
    table="genome_scores",
    line_table="genome_score_lines",
    is_header=lambda line: line.startswith("movieId"),
    split=lambda line: split_fields(line, keep_trailing=False),
    convert=_convert_score,
    check=_check_score,
)
USER_TAGS = ExportFile(
    name="tags.csv",
    header="userId,movieId,tag,timestamp",
    table="user_tags",
    line_table="user_tag_lines",
    is_header=lambda line: line.startswith("userId"),
    split=_split_around_tag,
    convert=_convert_user_tag,
    check=_check_movie_id,
)
MOVIE_LINKS = ExportFile(
    name="links.csv",
    header="movieId,registryCode,archiveId",
    table="movie_links",
    line_table="movie_link_lines",
    is_header=lambda line: line.startswith("movieId"),
    split=split_fields,
    convert=_convert_link,
    check=_check_movie_id,
)

# The reports read CORE_FILES; a complete export contains EXPORT_FILES.
CORE_FILES = (MOVIES, RATINGS, GENOME_TAGS, GENOME_SCORES)
EXPORT_FILES = (*CORE_FILES, USER_TAGS, MOVIE_LINKS)

# The movie file as written by this library. Its quoting is reliable, so genres may contain commas.
QUOTED_MOVIES = replace(
    MOVIES, split=_split_before_quoted_genres, convert=_convert_quoted_movie
)
