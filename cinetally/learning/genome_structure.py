"""Unsupervised learning on genome vectors: k-means clustering and PCA."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.draws import DEFAULT_SEED
from cinetally.insights.genome import genome_vectors
from cinetally.operators.vectors import (
    MAX_SQUARE_MATRIX_DIM,
    constant_array,
    map_vectors,
    sum_matrices,
    to_matrix,
)
from cinetally.sources.literals import create_local_df
from cinetally.workspace import checkpoint

# Components below this fraction of the largest variance are treated as numerical noise.
_NEGLIGIBLE_VARIANCE = 1e-12


class Clustering(NamedTuple):
    """K-means output: cluster and centroid distance per movie, size and centroid per cluster."""

    movie_clusters: DataFrame
    clusters: DataFrame


class Components(NamedTuple):
    """PCA output: coordinates per movie, mean and component loadings per tag."""

    coordinates: DataFrame
    tag_weights: DataFrame


def cluster_movies(
    scores: DataFrame, num_clusters: int = 12, seed: int = DEFAULT_SEED
) -> Clustering:
    """Group movies into `num_clusters` k-means clusters, or fewer if distinct vectors run out.

    Refits with a higher iteration limit until k-means converges or at least 95% of the movies
    are assigned to their nearest centroid.
    """
    spark = scores.sparkSession
    vectors, tag_ids = genome_vectors(scores)
    vectors = checkpoint(vectors.drop("num_cells"))
    max_iter = 25
    is_stable = False
    while not is_stable:
        assignments, converged = _assign_clusters(vectors, num_clusters, seed, max_iter)
        sizes, centroids = _cluster_sizes_and_means(
            assignments, num_clusters, len(tag_ids)
        )
        is_stable = (
            converged
            or _count_stable_assignments(assignments, centroids) >= 0.95 * sizes.sum()
        )
        max_iter *= 4
    clusters = create_local_df(
        spark,
        "cluster int, num_movies long, mean_vector array<double>, tag_ids array<bigint>",
        cluster=range(len(sizes)),
        num_movies=sizes,
        mean_vector=centroids,
        tag_ids=[tag_ids] * len(sizes),
    )
    squared_diffs = F.zip_with(
        "vector", "mean_vector", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(F.broadcast(clusters), "cluster")
    return Clustering(
        joined.select("movie_id", "cluster", distance.alias("distance")), clusters
    )


def genome_components(scores: DataFrame, num_components: int = 5) -> Components:
    """Project the centred movie vectors onto their top `num_components` principal components.

    The tag-by-tag scatter matrix is aggregated in parallel, then decomposed on the driver.
    """
    vectors, tag_ids = genome_vectors(scores, max_tags=MAX_SQUARE_MATRIX_DIM)
    vectors = checkpoint(vectors.drop("num_cells"))
    mean, scatter = _mean_and_scatter(vectors, len(tag_ids))
    variances, axes = np.linalg.eigh(scatter)
    top_indices = np.flatnonzero(
        variances > _NEGLIGIBLE_VARIANCE * variances.max(initial=0)
    )[::-1][:num_components]
    axes = axes[:, top_indices] * [
        _leading_sign(axis) for axis in axes[:, top_indices].T
    ]
    variance_ratios = constant_array(
        variances[top_indices] / np.trace(scatter), "double"
    )

    projection = map_vectors("vector", lambda batch: (batch - mean) @ axes)
    coordinates = vectors.select("movie_id", F.posexplode(projection)).select(
        "movie_id",
        (F.col("pos") + 1).alias("component"),
        F.col("col").alias("coordinate"),
        variance_ratios[F.col("pos")].alias("variance_share"),
    )
    schema = "tag_id long, mean double, weights array<double>"
    weights = create_local_df(
        scores.sparkSession, schema, tag_id=tag_ids, mean=mean, weights=axes
    )
    return Components(coordinates, weights)


def _assign_clusters(
    vectors: DataFrame, num_clusters: int, seed: int, max_iter: int
) -> tuple[DataFrame, bool]:
    """Add a zero-based `cluster` column, filling as many clusters as the distinct vectors allow.

    Returns the assignments and whether k-means converged.
    """
    if num_clusters == 1 or vectors.isEmpty():
        return vectors.withColumn("cluster", F.lit(0)), True
    points = vectors.withColumn("features", array_to_vector("vector"))
    model = KMeans(
        predictionCol="found", k=num_clusters, seed=seed, maxIter=max_iter
    ).fit(points)
    predictions = model.transform(points).withColumn("content", F.xxhash64("vector"))
    nonempty_ids = [
        cluster_id
        for cluster_id, size in enumerate(model.summary.clusterSizes)
        if size > 0
    ]
    cluster = F.array_position(F.lit(nonempty_ids), F.col("found")) - 1

    if len(nonempty_ids) < num_clusters:
        # k-means can leave clusters empty. Reassign vectors to fill them, retaining at least one
        # distinct vector in each existing cluster.
        retained_hashes = [
            row[1] for row in predictions.groupBy("found").min("content").collect()
        ]
        candidates = (
            predictions.filter(~F.col("content").isin(retained_hashes))
            .select("content")
            .distinct()
        )
        for cluster_id, row in enumerate(
            candidates.orderBy("content").take(num_clusters - len(nonempty_ids)),
            len(nonempty_ids),
        ):
            cluster = F.when(F.col("content") == row.content, cluster_id).otherwise(
                cluster
            )
    assignments = predictions.select(
        "movie_id", "vector", cluster.cast("int").alias("cluster")
    )
    return assignments, model.summary.numIter < max_iter


def _cluster_sizes_and_means(
    assignments: DataFrame, num_clusters: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    def compute_sizes_and_sums(batch: pa.RecordBatch) -> np.ndarray:
        membership = np.eye(num_clusters)[batch["cluster"].to_numpy()]
        return membership.T @ np.hstack(
            [np.ones((len(batch), 1)), to_matrix(batch["vector"])]
        )

    totals = sum_matrices(assignments, compute_sizes_and_sums, (num_clusters, 1 + dim))
    totals = totals[totals[:, 0] > 0]
    return totals[:, 0].astype(np.int64), totals[:, 1:] / totals[:, :1]


def _count_stable_assignments(assignments: DataFrame, centroids: np.ndarray) -> float:
    def count_stable(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        distances = np.array(
            [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
        )
        assigned_distances = distances[
            batch["cluster"].to_numpy(), np.arange(len(batch))
        ]
        return np.sum(assigned_distances <= distances.min(axis=0), keepdims=True)

    return sum_matrices(assignments, count_stable, (1,))[0]


def _mean_and_scatter(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the scatter matrix, the latter rescaled to avoid overflow."""
    max_abs_row = vectors.agg(
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    scale = math.ldexp(0.5, math.frexp(max_abs_row[0] or 1.0)[1])
    # Shifting the data by one of its vectors keeps a constant tag's variance at exactly zero.
    first_row = vectors.first()
    origin = np.array(first_row.vector) / scale if first_row else np.zeros(dim)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.hstack(
            [np.ones((len(batch), 1)), to_matrix(batch["vector"]) / scale - origin]
        )
        return augmented.T @ augmented

    gram = sum_matrices(
        vectors.select("vector"), compute_gram_matrix, (dim + 1, dim + 1)
    )
    offset = gram[0, 1:] / max(gram[0, 0], 1)
    return (origin + offset) * scale, gram[1:, 1:] - gram[0, 0] * np.outer(
        offset, offset
    )


def _leading_sign(axis: np.ndarray) -> float:
    """Return the sign of the entry with the largest magnitude, taking the first on ties."""
    return np.sign(axis[np.argmax(np.abs(axis) >= np.abs(axis).max() - 1e-12)])
