"""Aggregations over the tag genome, the matrix of relevance scores per movie and tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.aggregates import total_by_key
from cinetally.operators.joins import attach_names
from cinetally.operators.skew import reduce_clustered


def compute_tag_totals(scores: DataFrame) -> DataFrame:
    """Return (tag_id, total_relevance, num_scores) over all score rows, including duplicates."""
    return total_by_key(scores, "tag_id", "relevance", "total_relevance", "num_scores")


def tag_relevance(tags: DataFrame, scores: DataFrame) -> DataFrame:
    """Return (tag_id, tag, total_relevance) for every tag id in either table.

    A tag missing from `tags` has a null name. A tag without scores has a null total, not 0.
    """
    return attach_names(
        compute_tag_totals(scores).drop("num_scores"), tags, "tag_id", "tag"
    )


def filter_complete_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null `movie_id`, `tag_id` and `relevance`."""
    return scores.filter(
        F.isnotnull("movie_id") & F.isnotnull("tag_id") & F.isnotnull("relevance")
    )


def genome_cells(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by (movie_id, tag_id), keeping the maximum relevance.

    This bounds the rows per movie by the number of tags, regardless of duplicates in the input.
    """
    grouped = filter_complete_scores(scores).groupBy("movie_id", "tag_id")
    return grouped.agg(F.max("relevance").alias("relevance"))


def partition_cells_by_movie(scores: DataFrame) -> DataFrame:
    """Return `genome_cells` partitioned by movie, so per-movie work needs no further shuffle."""
    return reduce_clustered(filter_complete_scores(scores), "movie_id", genome_cells)
