"""Column expressions for parsing the catalogue's pipe-delimited genres and movie titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinetally.functions.fields import empty_to_null

# Placeholder genre used in reports for movies that are not in the catalogue or have no genres.
UNKNOWN_GENRE = "null"


def genres_or_unknown(genres: Column) -> Column:
    """Return the genres string, or `UNKNOWN_GENRE` if it is null or empty."""
    return F.coalesce(empty_to_null(genres), F.lit(UNKNOWN_GENRE))


def genre_labels(genres: Column) -> Column:
    """Split a genres string into labels, preserving duplicates, case and whitespace.

    Only trailing empty labels are dropped, so a string of only pipes yields an empty array.
    """
    trimmed = F.rtrim(genres_or_unknown(genres), F.lit("|"))
    return F.coalesce(
        F.split(empty_to_null(trimmed), r"\|"), F.array().cast("array<string>")
    )


def distinct_genre_labels(genres: Column) -> Column:
    """Return the distinct labels of a genres string, sorted bytewise."""
    return F.sort_array(F.array_distinct(genre_labels(genres)))


def release_year_text(title: Column) -> Column:
    """Extract the year from a title's '(yyyy)' suffix, ignoring trailing spaces; null if absent."""
    return empty_to_null(F.regexp_extract(title, r"\(([0-9]{4})\) *+\z", 1))
