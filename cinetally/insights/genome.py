"""Analyses of the tag genome."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.statistics import pearson_from_sums
from cinetally.operators.aggregates import max_per_key
from cinetally.operators.joins import attach_labels, lookup_join
from cinetally.operators.ranking import top_n, top_n_per_group
from cinetally.operators.vectors import (
    MAX_SQUARE_MATRIX_DIM,
    MAX_VECTOR_LENGTH,
    collect_axis_values,
    densify,
    build_sparse_vectors,
    to_matrix,
)
from cinetally.plans.ratings import compute_movie_avg_ratings, with_genre_labels
from cinetally.plans.tags import (
    partition_cells_by_movie,
    filter_complete_scores,
    genome_cells,
    compute_tag_totals,
)

_PAIR_SUMS = ("n", "x", "y", "xx", "yy", "xy")


class GenomeVectors(NamedTuple):
    """A (movie_id, num_cells, vector) DataFrame and the tag id for each vector index."""

    vectors: DataFrame
    tag_ids: list[int]


def genome_vectors(
    scores: DataFrame, missing: float = 0.0, max_tags: int = MAX_VECTOR_LENGTH
) -> GenomeVectors:
    """Build a dense vector per scored movie, with one element per scored tag in tag id order."""
    tag_ids = collect_axis_values(filter_complete_scores(scores), "tag_id", max_tags)
    return GenomeVectors(build_vectors(scores, tag_ids, missing), tag_ids)


def build_vectors(
    scores: DataFrame, tag_ids: list[int], missing: float = 0.0
) -> DataFrame:
    """Build (movie_id, num_cells, vector) rows. `tag_ids` must be sorted and cover all scores."""
    sparse = build_sparse_vectors(
        partition_cells_by_movie(scores), "movie_id", "tag_id", "relevance"
    )
    return densify(
        sparse.withColumn("num_cells", F.size("ids").cast("long")), tag_ids, missing
    )


def tag_means(scores: DataFrame, tag_ids: list[int]) -> np.ndarray:
    """Return the mean relevance of each tag in the `tag_ids` from `genome_vectors(scores)`."""
    means = dict(
        filter_complete_scores(scores).groupBy("tag_id").avg("relevance").collect()
    )
    return np.array([means[tag_id] for tag_id in tag_ids])


def with_norms(vectors: DataFrame) -> DataFrame:
    """Add the L2 norm and select the output schema: (movie_id, relevances, num_cells, norm)."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    relevances = F.col("vector").alias("relevances")
    return vectors.select("movie_id", relevances, "num_cells", norm.alias("norm"))


def top_tags(tags: DataFrame, scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the tags with the highest total relevance across all movies."""
    tag_totals = compute_tag_totals(scores).filter(F.col("num_scores") > 0)
    order_by = [F.round("total_relevance", 4).desc(), "tag_id"]
    ranked = top_n(attach_labels(tag_totals, tags, "tag_id", "tag"), order_by, limit)
    return ranked.select("rank", "tag_id", "tag", "total_relevance", "num_scores")


def movie_top_tags(tags: DataFrame, scores: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most relevant tags for each movie."""
    order_by = [F.desc("relevance"), "tag_id"]
    ranked = top_n_per_group(
        partition_cells_by_movie(scores), ["movie_id"], order_by, limit
    )
    labelled = lookup_join(
        ranked, max_per_key(tags, "tag_id", "tag"), ["tag_id"], "left"
    )
    return labelled.select("movie_id", "rank", "tag_id", "tag", "relevance")


def tag_top_movies(
    scores: DataFrame, movies: DataFrame, ratings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most relevant movies for each tag, with their titles and ratings."""
    ranked = top_n_per_group(
        genome_cells(scores), ["tag_id"], [F.desc("relevance"), "movie_id"], limit
    )
    return (
        attach_labels(ranked, movies, "movie_id", "title")
        .join(compute_movie_avg_ratings(ratings), "movie_id", "left")
        .select(
            "tag_id",
            "rank",
            "movie_id",
            "relevance",
            "title",
            "num_ratings",
            "avg_rating",
        )
        .fillna(0, ["num_ratings"])
    )


def genre_tag_profile(
    movies: DataFrame, tags: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute each tag's mean relevance per genre and its `lift` over the tag's overall mean.

    Each score is also counted under a null genre, which yields the overall means in the same pass.
    """
    genres_with_null = F.array_append("labels", F.lit(None).cast("string"))
    means = (
        with_genre_labels(partition_cells_by_movie(scores), movies, probe=scores)
        .withColumn("genre", F.explode(genres_with_null))
        .groupBy("genre", "tag_id")
        .agg(
            F.count("*").alias("num_movies"), F.avg("relevance").alias("avg_relevance")
        )
    )
    mean = F.col("avg_relevance")
    overall_mean = F.max(F.when(F.isnull("genre"), mean)).over(
        Window.partitionBy("tag_id")
    )
    with_lift = means.withColumn("lift", F.try_divide(mean, overall_mean)).filter(
        F.isnotnull("genre")
    )
    labelled = attach_labels(with_lift, tags, "tag_id", "tag")
    return labelled.select(
        "genre", "tag_id", "tag", "num_movies", "avg_relevance", "lift"
    )


def tag_rating_effect(
    tags: DataFrame, scores: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each tag's relevance-weighted rating and its correlation with mean movie ratings."""
    relevance = F.col("relevance")
    mean = F.col("avg_rating")

    def stddev_or_null(values: Column) -> Column:
        return F.when(F.min(values) < F.max(values), F.stddev_pop(values))

    correlation = F.try_divide(
        F.covar_pop(relevance, mean), stddev_or_null(relevance) * stddev_or_null(mean)
    )
    effects = (
        partition_cells_by_movie(scores)
        .join(compute_movie_avg_ratings(ratings), "movie_id")
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("num_movies"),
            F.try_divide(F.sum(relevance * mean), F.sum(relevance)).alias(
                "weighted_rating"
            ),
            correlation.alias("correlation"),
        )
    )
    labelled = attach_labels(effects, tags, "tag_id", "tag")
    return labelled.select(
        "tag_id", "tag", "num_movies", "weighted_rating", "correlation"
    )


def tag_correlations(scores: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each tag pair over the movies scored for both tags.

    Each task accumulates a few tag-by-tag matrix products and emits one row of partial sums per
    tag pair, regardless of how many movies its partition contains.
    """
    vectors, tag_ids = genome_vectors(
        scores, missing=math.nan, max_tags=MAX_SQUARE_MATRIX_DIM
    )
    # Centre on each tag's mean to avoid catastrophic cancellation in the sums of squares.
    means = tag_means(scores, tag_ids)
    ids = np.array(tag_ids, dtype=np.int64)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, len(ids), len(ids)))
        for batch in batches:
            values = to_matrix(batch["vector"]) - means
            present = (~np.isnan(values)).astype(np.float64)
            values = np.nan_to_num(values)
            n += present.T @ present
            x += values.T @ present
            xx += (values * values).T @ present
            xy += values.T @ values
        a, b = np.nonzero(np.triu(n, 1))
        columns = [
            ids[a],
            ids[b],
            n[a, b],
            x[a, b],
            x[b, a],
            xx[a, b],
            xx[b, a],
            xy[a, b],
        ]
        yield pa.record_batch(columns, names=["tag_a", "tag_b", *_PAIR_SUMS])

    schema = "tag_a long, tag_b long, " + ", ".join(
        f"{name} double" for name in _PAIR_SUMS
    )
    return (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("n").cast("long").alias("num_movies"),
            pearson_from_sums(*map(F.sum, _PAIR_SUMS)).alias("correlation"),
        )
        .filter(F.col("num_movies") >= 2)
    )
