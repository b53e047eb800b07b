"""Approximate quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.summaries import (
    SKETCH_AGGREGATION_CONF,
    frequent_values,
    aggregate_sketches,
)
from cinetally.session import scoped_settings
from cinetally.workspace import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch with this k has a normalized rank error of at most about 0.1%.
KLL_K = 3_000


def estimate_relevance_quantiles(scores: DataFrame) -> DataFrame:
    """Return each tag's exact score count and approximate quantiles, without interpolation."""
    k = F.lit(KLL_K)
    sketches_df = aggregate_sketches(
        scores.select("tag_id", "relevance").filter(F.isnotnull("relevance")),
        ["tag_id"],
        F.kll_sketch_agg_double("relevance", k),
        lambda sketch: F.kll_merge_agg_double(sketch, k),
    )
    quantile_cols = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    quantiles_df = sketches_df.select(
        "tag_id", F.col("num_rows").alias("num_scores"), *quantile_cols
    )
    with scoped_settings(scores.sparkSession, SKETCH_AGGREGATION_CONF):
        return checkpoint(quantiles_df)


def find_most_rated_movies(
    ratings: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return (movie_id, approx_ratings) for every movie with more than `share` of all ratings.

    No movie below `share - error` is reported, and each count is accurate to within `error` times
    the total number of ratings. The sketch stays well within half that error, so the threshold is
    set at the midpoint, `share - error / 2`.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, not error={error} and share={share}"
        )
    candidates_df = frequent_values(
        ratings.filter(F.isnotnull("rating")),
        F.col("movie_id"),
        limit=math.ceil(1 / (share - error)),
        counters=math.ceil(max(10 / error, 1 / (share - error))),
    )
    heavy_hitters_df = candidates_df.filter(
        F.col("estimate") >= (share - error / 2) * F.col("num_rows")
    )
    return heavy_hitters_df.select(
        F.col("value").alias("movie_id"), F.col("estimate").alias("approx_ratings")
    )
