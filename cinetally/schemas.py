"""Explicit schemas for the stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MOVIES = _build_schema(movie_id=LongType(), title=StringType(), genres=StringType())
RATINGS = _build_schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), rated_at=LongType()
)
GENOME_TAGS = _build_schema(tag_id=LongType(), tag=StringType())
GENOME_SCORES = _build_schema(
    movie_id=LongType(), tag_id=LongType(), relevance=DoubleType()
)
USER_TAGS = _build_schema(
    user_id=LongType(), movie_id=LongType(), tag=StringType(), tagged_at=LongType()
)
MOVIE_LINKS = _build_schema(
    movie_id=LongType(), registry_code=StringType(), archive_id=LongType()
)

# An export's raw files are archived as tables with one text line per row.
LINES = _build_schema(line_id=LongType(), line=StringType())
DELIVERED_LINES = _build_schema(
    line_id=LongType(), delivery=IntegerType(), line=StringType()
)

TABLE_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "genome_tags": GENOME_TAGS,
    "genome_scores": GENOME_SCORES,
    "user_tags": USER_TAGS,
    "movie_links": MOVIE_LINKS,
    "movie_lines": LINES,
    "rating_lines": DELIVERED_LINES,
    "genome_tag_lines": LINES,
    "genome_score_lines": LINES,
    "user_tag_lines": LINES,
    "movie_link_lines": LINES,
}
