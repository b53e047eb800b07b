"""Matrix factorization model for predicting a user's rating of a movie."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.draws import DEFAULT_SEED, signed_noise
from cinetally.operators.bipartite import BLOCK, BipartiteGraph
from cinetally.operators.joins import lookup_join
from cinetally.plans.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_MIDPOINT,
    compute_user_movie_avg_ratings,
    compute_movie_avg_ratings,
)
from cinetally.sinks.tables import write_tables
from cinetally.sources.literals import create_local_df
from cinetally.sources.tables import table_path
from cinetally.workspace import checkpoint

# L2 regularization: a fixed penalty for biases, and a base plus per-rating one for latent factors.
_BIAS_PENALTY = 3.0
_TASTE_PENALTY = 2.0
_TASTE_PENALTY_PER_RATING = 0.06


@dataclass(frozen=True)
class RatingModel:
    """Predicts rating = global mean + user bias + movie bias + dot(user factors, movie factors).

    `users` and `movies` hold an ID, a `bias` and the latent factors `taste_0`, `taste_1`, ...
    """

    overall_mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        rank: int = 5,
        iterations: int = 4,
        max_abs_rating: float = 10.0,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit by alternating least squares (ALS) on the mean rating of each user-movie pair.

        Each node's normal equations are plain sums, so Spark pre-aggregates them before the
        shuffle. MLlib's ALS would hold all ratings of a hot movie in one task and requires 32-bit
        IDs. Ratings are clipped to +/- `max_abs_rating` so that a single outlier cannot distort
        all the latent factors; pass infinity to disable clipping.
        """
        clipped_vote = _clip(F.col("vote"), -max_abs_rating, max_abs_rating)
        votes = compute_user_movie_avg_ratings(train_df).withColumn(
            "vote", clipped_vote
        )
        factor_cols = [f"taste_{i}" for i in range(rank)]
        with BipartiteGraph(votes) as graph:
            overall = graph.edges.agg(
                F.coalesce(F.avg("vote"), F.lit(RATING_MIDPOINT))
            ).first()[0]
            bias = F.sum(F.col("vote") - overall) / (F.count("*") + _BIAS_PENALTY)
            movies = graph.per_node("movie_id", bias=bias).withColumns(
                {
                    name: signed_noise(seed, "movie_id", F.lit(name))
                    for name in factor_cols
                }
            )
            equations = _NormalEquations(factor_cols, overall)
            for _ in range(iterations):
                prev_movies, votes = movies, graph.answers(
                    movies, equations.sums, equations.solve
                )
                movies = checkpoint(
                    equations.solve(equations.per_movie(votes, graph.num_blocks))
                )
            users = checkpoint(
                equations.solve(graph.send(prev_movies, **equations.sums))
            )
        return cls(overall, users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to (user_id, movie_id) rows. Unknown IDs get zero bias and factors."""
        param_cols = [name for name in self.users.columns if name != "user_id"]
        joined = pairs
        for side, nodes in (("user", self.users), ("movie", self.movies)):
            params_df = nodes.select(f"{side}_id", F.struct(*param_cols).alias(side))
            joined = lookup_join(joined, params_df, [f"{side}_id"], "left", probe=pairs)
        user, movie = F.col("user"), F.col("movie")
        terms = [
            user["bias"],
            movie["bias"],
            *(user[c] * movie[c] for c in param_cols if c != "bias"),
        ]
        raw_prediction = self.overall_mean + sum(
            F.coalesce(term, F.lit(0.0)) for term in terms
        )
        clipped = _clip(raw_prediction, MIN_RATING, MAX_RATING)
        return joined.select(*pairs.columns, clipped.alias("predicted"))

    def save(self, folder: str) -> None:
        """Write the model as three tables."""
        overall = create_local_df(
            self.users.sparkSession, "mean double", mean=[self.overall_mean]
        )
        write_tables(
            {"overall": overall, "users": self.users, "movies": self.movies}, folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        names = ("overall", "users", "movies")
        overall, users, movies = (
            spark.read.parquet(table_path(folder, name)) for name in names
        )
        return cls(overall.first().mean, users, movies)


def evaluate_rmse(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of a per-movie training mean baseline."""

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("actual")) ** 2))

    baseline = F.coalesce("avg_rating", train_df.agg(F.avg("rating")).scalar())
    return (
        lookup_join(
            predictions, compute_movie_avg_ratings(train_df), ["movie_id"], "left"
        )
        .withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("num_pairs"),
            rmse(F.col("predicted")).alias("model_rmse"),
            rmse(F.col("baseline")).alias("baseline_rmse"),
        )
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


class _NormalEquations:
    """Ridge normal equations for a node's bias and latent factors, with the other side fixed.

    Column `sum_i_j` is the sum of the products of elements i and j of (1, *factors, residual).
    """

    def __init__(self, factor_cols: list[str], overall: float):
        terms = [
            F.lit(1.0),
            *map(F.col, factor_cols),
            F.col("vote") - overall - F.col("bias"),
        ]
        unknowns = ["bias", *factor_cols]
        size = len(factor_cols) + 1
        index_pairs = list(combinations_with_replacement(range(size + 1), 2))[:-1]
        self.sums = {f"sum_{i}_{j}": F.sum(terms[i] * terms[j]) for i, j in index_pairs}
        self._of_one = {
            f"sum_{i}_{j}": f"sum_0_{i} * sum_0_{j}" for i, j in index_pairs if i > 0
        }

        factor_penalty = f"({_TASTE_PENALTY}D + {_TASTE_PENALTY_PER_RATING}D * sum_0_0)"
        penalties = [f"{_BIAS_PENALTY}D", *[factor_penalty] * len(factor_cols)]
        steps = [
            {f"sum_{i}_{i}": f"sum_{i}_{i} + {p}" for i, p in enumerate(penalties)}
        ]
        for k in range(size - 1):
            steps.append(
                {
                    f"sum_{i}_{j}": f"sum_{i}_{j} - sum_{k}_{i} / sum_{k}_{k} * sum_{k}_{j}"
                    for i, j in index_pairs
                    if i > k
                }
            )
        for k in reversed(range(size)):
            solved_terms = "".join(
                f" - sum_{k}_{j} * {unknowns[j]}" for j in range(k + 1, size)
            )
            steps.append({unknowns[k]: f"(sum_{k}_{size}{solved_terms}) / sum_{k}_{k}"})
        self._steps = [
            {name: F.expr(value) for name, value in step.items()} for step in steps
        ]

    def solve(self, nodes: DataFrame) -> DataFrame:
        """Solve for the bias and latent factors by Gaussian elimination, then drop the sums.

        Uses native expressions because Spark would lose track of the block partitioning after a
        Python function.
        """
        for step in self._steps:
            nodes = nodes.withColumns(step)
        return nodes.drop(*self.sums)

    def per_movie(self, votes: DataFrame, num_partitions: int) -> DataFrame:
        """Aggregate the normal equation sums per movie.

        To reduce shuffle size, a block with a single rating for a movie sends only the linear
        terms; their products are recomputed after the shuffle.
        """
        pruned = {
            name: F.expr(f"IF(sum_0_0 > 1, {name}, NULL)") for name in self._of_one
        }
        restored = {
            name: F.expr(f"nvl({name}, {value})")
            for name, value in self._of_one.items()
        }
        return (
            votes.groupBy("movie_id", BLOCK)
            .agg(*(value.alias(name) for name, value in self.sums.items()))
            .withColumns(pruned)
            .repartition(num_partitions, "movie_id")
            .withColumns(restored)
            .groupBy("movie_id")
            .agg(*(F.sum(name).alias(name) for name in self.sums))
        )
