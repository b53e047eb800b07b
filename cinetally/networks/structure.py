"""Structural analysis of the user-movie graph: PageRank centrality and k-core extraction."""

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.bipartite import BipartiteGraph
from cinetally.operators.joins import lookup_join, semi_join_parents
from cinetally.operators.unions import union_with_source
from cinetally.plans.ratings import likes, filter_user_ratings
from cinetally.workspace import checkpoint, materialize

_SIDES = ("user_id", "movie_id")


class RatingCore(NamedTuple):
    """The k-core's members as (kind, id, degree) rows, and the ratings between them."""

    members: DataFrame
    ratings: DataFrame


def movie_influence_rank(
    ratings: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute movie PageRank using a movie -> user -> movie random walk over likes."""
    num_fans = F.count("*")
    with BipartiteGraph(likes(ratings)) as graph:
        movies = checkpoint(
            graph.per_node("movie_id", num_fans=num_fans, score=F.lit(1.0))
        )
        for _ in range(iterations):
            contributions = movies.select(
                "movie_id", (F.col("score") / F.col("num_fans")).alias("share")
            )
            user_aggs = {"share": F.avg("share")}
            score = 1 - damping + damping * F.sum("share")
            movies = checkpoint(
                graph.round_trip(
                    contributions, user_aggs, num_fans=num_fans, score=score
                )
            )
    return movies


def dense_rating_core(ratings: DataFrame, min_degree: int = 20) -> RatingCore:
    """Compute the k-core: the largest subgraph in which every node has degree >= `min_degree`.

    Users and movies are pruned alternately until convergence, with no iteration limit. Only pruned
    nodes send messages: a degree decrement to each neighbour. The edge list is compacted whenever a
    quarter of its edges have been removed.
    """
    user_ratings = filter_user_ratings(ratings)
    edges = materialize(user_ratings.select(*_SIDES).distinct())
    degrees = {
        s: materialize(edges.groupBy(s).agg(F.count("*").alias("degree")))
        for s in _SIDES
    }
    meets_min_degree = F.col("degree") >= min_degree
    num_stored_edges = edges.count()
    for iteration, (side, other_side) in enumerate(cycle([_SIDES, _SIDES[::-1]])):
        pruned_nodes = materialize(degrees[side].filter(~meets_min_degree).select(side))
        if iteration > 0 and pruned_nodes.isEmpty():
            break
        decrements = lookup_join(edges, pruned_nodes, [side], "left_semi").select(
            other_side, F.lit(-1)
        )
        new_degrees = (
            degrees[other_side]
            .union(decrements)
            .groupBy(other_side)
            .agg(F.sum("degree").alias("degree"))
        )
        degrees[side] = degrees[side].filter(meets_min_degree)
        degrees[other_side] = materialize(new_degrees.filter(F.col("degree") > 0))
        num_active_edges = degrees[other_side].agg(F.sum("degree")).first()[0] or 0
        if num_active_edges <= 0.75 * num_stored_edges:
            for key, nodes in degrees.items():
                edges = lookup_join(edges, nodes.select(key), [key], "left_semi")
            edges, num_stored_edges = materialize(edges), num_active_edges
    users, movies = (degrees[side] for side in _SIDES)
    members = {"user": users.toDF("id", "degree"), "movie": movies.toDF("id", "degree")}
    core_ratings = semi_join_parents(
        semi_join_parents(user_ratings, movies, "movie_id"), users, "user_id"
    )
    return RatingCore(union_with_source(members, "kind"), core_ratings)
