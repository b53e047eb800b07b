"""Movie ratings that account for who gave them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.bipartite import BipartiteGraph
from cinetally.plans.ratings import (
    compute_user_movie_avg_ratings,
    compute_user_movie_totals,
)
from cinetally.sources.literals import create_local_df
from cinetally.workspace import checkpoint


class EffectsFit(NamedTuple):
    """Adjusted movie ratings, each user's effect, and one row that says how the fit ended."""

    movie_ratings: DataFrame
    user_effects: DataFrame
    fit_report: DataFrame


def trust_weighted_ratings(
    ratings: DataFrame, iterations: int = 5, least_disagreement: float = 0.25
) -> DataFrame:
    """Movie means that give less weight to users who keep disagreeing with everyone else.

    Each iteration scores the movies by the weighted mean of their votes, then weights each user by
    1 / (least_disagreement + their mean squared distance from those scores).
    """
    disagreement = F.avg((F.col("vote") - F.col("trusted_rating")) ** 2)
    weighted_mean = F.sum(F.col("vote") * F.col("weight")) / F.sum("weight")
    plain = {"num_voters": F.count("*"), "plain_rating": F.avg("vote")}
    with BipartiteGraph(compute_user_movie_avg_ratings(ratings)) as graph:
        movies = checkpoint(
            graph.per_node("movie_id", **plain, trusted_rating=F.avg("vote"))
        )
        for _ in range(iterations - 1):
            scores = movies.select("movie_id", "trusted_rating")
            trust = {"weight": 1 / (least_disagreement + disagreement)}
            movies = graph.round_trip(
                scores, trust, **plain, trusted_rating=weighted_mean
            )
            movies = checkpoint(movies)
    return movies


def fit_effects(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-6,
    max_iterations: int = 200,
) -> EffectsFit:
    """Fit rating = overall mean + user effect + movie effect by ridge regression.

    The user effects follow directly from the movie effects, which leaves one linear system over
    the movies. That system is diagonally dominant, so no effect is further from the optimum than
    the largest ratio of a row's residual to its sum. The fit has converged when this bound is
    within `tolerance`.
    """
    votes = F.col("votes")
    with BipartiteGraph(compute_user_movie_totals(ratings)) as graph:
        overall = graph.edges.agg(F.sum("total") / F.sum(votes)).first()[0] or 0.0
        surplus = F.col("total") - votes * overall
        unexplained = F.sum(surplus - votes * F.col("effect"))
        shrinkage = 1 / (F.sum(votes) + penalty)
        system = graph.send(
            graph.per_node(
                "user_id", effect=F.sum(surplus) * shrinkage, shrinkage=shrinkage
            ),
            num_ratings=F.sum(votes),
            row_sum=penalty * (1 + F.sum(votes * F.col("shrinkage"))),
            residual=unexplained,
        )

        movies, iterations, error = _solve_conjugate_gradient(
            graph, system, penalty, tolerance, max_iterations
        )
        users = graph.send(
            movies.select("movie_id", "effect"),
            num_ratings=F.sum(votes),
            effect=unexplained * shrinkage,
        )
        users = checkpoint(users)

    report = create_local_df(
        ratings.sparkSession,
        "converged boolean, iterations int, error_bound double, overall_mean double",
        converged=[error <= tolerance],
        iterations=[iterations],
        error_bound=[error],
        overall_mean=[overall],
    )
    adjusted = (overall + F.col("effect")).alias("adjusted_rating")
    return EffectsFit(movies.select("movie_id", "num_ratings", adjusted), users, report)


def _solve_conjugate_gradient(
    graph: BipartiteGraph,
    system: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, int, float]:
    """Movie effects, iterations used and error bound, by preconditioned conjugate gradients.

    This is the variant of Chronopoulos and Gear (1989), which needs one pass over the edges and
    one reduction per iteration. The system's matrix is a diagonal minus the `echo` that a value
    leaves when it is sent to the users and back. `path` is the search direction, and `image` is
    the matrix times `path`.
    """
    votes = F.col("votes")
    residual = F.col("residual")
    scaled = residual / (F.col("num_ratings") + penalty)
    scaled_image = residual - F.col("echo")
    state = checkpoint(system).withColumns(
        dict.fromkeys(("effect", "path", "image"), F.lit(0.0))
    )
    carried = [name for name in state.columns if name != "movie_id"]
    last_size = step = float("inf")

    for iteration in range(max_iterations + 1):
        passed_on = F.sum(votes * F.col("value"))
        echoes = graph.round_trip(
            state.select("movie_id", scaled.alias("value")),
            {"value": passed_on / (F.sum(votes) + penalty)},
            echo=passed_on,
        )
        # A union, because joining a frame to its own offspring squares its size estimate.
        state = checkpoint(
            state.unionByName(echoes, allowMissingColumns=True)
            .groupBy("movie_id")
            .agg(*(F.sum(name).alias(name) for name in (*carried, "echo")))
        )
        size, curvature, error = state.agg(
            F.sum(residual * scaled),
            F.sum(scaled_image * scaled),
            F.coalesce(F.max(F.abs(residual) / F.col("row_sum")), F.lit(0.0)),
        ).first()
        if error <= tolerance or iteration == max_iterations:
            break
        momentum = size / last_size
        step = size / (curvature - momentum * size / step)
        last_size = size
        path = scaled + momentum * F.col("path")
        image = scaled_image + momentum * F.col("image")
        state = state.withColumns(
            {
                "path": path,
                "image": image,
                "effect": F.col("effect") + step * path,
                "residual": residual - step * image,
            }
        ).drop("echo")
    return state, iteration, error
