"""Parse saved report lines back into typed rows.

Each parser skips empty lines and passes through any columns other than `line`, such as `line_no`.
A malformed line raises an error, because a report is only useful when complete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import empty_to_null


def parse_movie_report(lines_df: DataFrame) -> DataFrame:
    """Parse 'id:mean,count,genres' lines, preserving colons and commas in the genres."""
    return _parse_with_regex(
        lines_df,
        r"([^:]+):([^,]+),([^,]+),(.*)",
        {
            "movie_id": "long",
            "avg_rating": "double",
            "num_ratings": "long",
            "genres": "string",
        },
    )


def parse_genre_report(lines_df: DataFrame) -> DataFrame:
    """Parse 'genre:mean,movies,ratings' lines. The genre is everything before the last colon."""
    return _parse_with_regex(
        lines_df,
        r"(.*):([^,:]+),([^,:]+),([^,:]+)",
        {
            "genre": "string",
            "avg_rating": "double",
            "num_movies": "long",
            "num_ratings": "long",
        },
    )


def parse_tag_report(lines_df: DataFrame) -> DataFrame:
    """Parse tab-separated lines with an id, an optional name and a possibly empty total."""
    parsed_df = _parse_with_regex(
        lines_df,
        r"([^\t]+)\t(?:(.*)\t)?([^\t]*)",
        {"tag_id": "long", "tag": "string", "total_relevance": "double"},
    )
    return parsed_df.withColumn("tag", empty_to_null(F.col("tag")))


def _parse_with_regex(
    lines_df: DataFrame, line_regex: str, column_types: dict[str, str]
) -> DataFrame:
    """Extract one typed column per capture group of `line_regex`."""
    pattern = rf"(?s)\A{line_regex}\z"
    line = F.col("line")
    parse_error = F.raise_error(F.concat(F.lit("damaged report line: "), line))
    validated_line = F.when(line.rlike(pattern), line).when(line != "", parse_error)

    def extract_group(group: int, dtype: str) -> Column:
        text = F.regexp_extract(validated_line, pattern, group)
        return text if dtype == "string" else empty_to_null(text).cast(dtype)

    return lines_df.filter(line != "").select(
        *(
            extract_group(group, dtype).alias(name)
            for group, (name, dtype) in enumerate(column_types.items(), 1)
        ),
        *(name for name in lines_df.columns if name != "line"),
    )
