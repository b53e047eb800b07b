"""Text writers for plain lines, CSV and sorted reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.files import SUCCESS_MARKER_CONF
from cinetally.functions.fields import join_fields, quote
from cinetally.sources.literals import create_local_df


def write_lines(df: DataFrame, path: str, line_col: Column | str = "line") -> None:
    """Write one line per row into a folder of part files, without header or quoting."""
    df.select(line_col).write.mode("overwrite").options(**SUCCESS_MARKER_CONF).text(
        path
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV, preserving whitespace and precision. Nulls become empty fields."""
    write_lines(rows, path, _format_csv_line(rows))


def write_csv_with_header(rows: DataFrame, header: str, path: str) -> None:
    """Write CSV sorted by all columns. Concatenated in name order, the part files form one CSV."""
    header_df = create_local_df(rows.sparkSession, "header string", header=[header])
    combined_df = rows.unionByName(header_df, allowMissingColumns=True)
    sorted_df = combined_df.orderBy(F.asc_nulls_last("header"), *rows.columns)
    write_lines(sorted_df, path, F.coalesce("header", _format_csv_line(rows)))


def write_keyed_text(
    rows: DataFrame, key_col: str, value_cols: Sequence[str], path: str
) -> None:
    """Write 'key:value,value,...' lines sorted by key: numerically, or bytewise for strings.

    Rows are range-partitioned, so the part files are written in parallel and are globally sorted
    when read in name order.
    """
    line = join_fields(":", F.col(key_col), join_fields(",", *map(F.col, value_cols)))
    write_lines(rows.orderBy(key_col), path, line)


def write_movie_report(movie_ratings: DataFrame, path: str) -> None:
    """Write 'id:mean,count,genres' lines sorted numerically by id."""
    write_keyed_text(
        movie_ratings, "movie_id", ["avg_rating", "num_ratings", "genres"], path
    )


def write_genre_report(genre_ratings: DataFrame, path: str) -> None:
    """Write 'genre:mean,movies,ratings' lines sorted bytewise by genre."""
    write_keyed_text(
        genre_ratings, "genre", ["avg_rating", "num_movies", "num_ratings"], path
    )


def write_tag_report(tag_relevance: DataFrame, path: str) -> None:
    """Write tab-separated id, name and total, sorted lexicographically by id (1, 10, 2).

    A null name is omitted along with its delimiter, and a tag with no scores has an empty total.
    """
    tag_id_str = F.col("tag_id").cast("string")
    line = join_fields(
        "\t", F.concat_ws("\t", tag_id_str, "tag"), F.col("total_relevance")
    )
    write_lines(tag_relevance.orderBy(tag_id_str), path, line)


def _format_csv_line(rows: DataFrame) -> Column:
    values = [
        quote(F.col(name)) if dtype == "string" else F.col(name)
        for name, dtype in rows.dtypes
    ]
    return join_fields(",", *values)
