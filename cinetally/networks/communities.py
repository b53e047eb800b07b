"""Community detection on the bipartite graph of users and the movies they like."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.draws import DEFAULT_SEED, signed_noise
from cinetally.operators.bipartite import BipartiteGraph
from cinetally.operators.unions import union_with_source
from cinetally.operators.vectors import constant_array
from cinetally.plans.ratings import likes
from cinetally.workspace import checkpoint


class Communities(NamedTuple):
    """User and movie assignments, and each community's size and modularity contribution."""

    members: DataFrame
    communities: DataFrame


def taste_communities(
    ratings: DataFrame,
    max_communities: int = 12,
    diffusion_passes: int = 4,
    refinement_passes: int = 2,
    seed: int = DEFAULT_SEED,
) -> Communities:
    """Partition the graph of likes into communities with high modularity.

    Random signals, one per community, are first diffused over the graph; they converge faster
    within a community than across communities. Each movie is initialized from its strongest signal.
    Users and movies are then alternately assigned to the community where their like count most
    exceeds its expected value, which never lowers the bipartite modularity (Barber, 2007). Unlike
    plain label propagation, this keeps popular movies from collapsing the graph into one community.
    """
    signal_cols = [f"signal_{i}" for i in range(max_communities)]
    with BipartiteGraph(likes(ratings)) as graph:
        num_likes = graph.edges.count()
        initial_signals = {
            name: signed_noise(seed, "movie_id", F.lit(name)) for name in signal_cols
        }
        movies = graph.per_node("movie_id", num_likes=F.count("*")).withColumns(
            initial_signals
        )
        user_aggs = _damped_means(signal_cols, num_likes, graph.num_nodes("user_id"))
        movie_aggs = _damped_means(signal_cols, num_likes, graph.num_nodes("movie_id"))
        for _ in range(diffusion_passes):
            messages = _centre_signals(movies, signal_cols).drop("num_likes")
            movies = graph.round_trip(
                messages, user_aggs, num_likes=F.count("*"), **movie_aggs
            )
            movies = checkpoint(movies)
        initial_community = _argmax(F.array(*signal_cols))
        movies = _centre_signals(movies, signal_cols).withColumn(
            "community", initial_community
        )

        for _ in range(refinement_passes):
            users = _assign_best_community(graph, movies, "movie_id", max_communities)
            movies = _assign_best_community(graph, users, "user_id", max_communities)
        users = _assign_best_community(graph, movies, "movie_id", max_communities)
        movies = checkpoint(
            _count_likes_by_community(graph, users, "user_id", max_communities).join(
                movies.select("movie_id", "community"), "movie_id"
            )
        )

    def select_member_columns(nodes: DataFrame, key: str) -> DataFrame:
        likes_inside = F.col("likes")[F.col("community")].alias("likes_inside")
        return nodes.select(
            F.col(key).alias("id"), "community", "num_likes", likes_inside
        )

    members = union_with_source(
        {
            "user": select_member_columns(users, "user_id"),
            "movie": select_member_columns(movies, "movie_id"),
        },
        "kind",
    )
    return Communities(members, _summarize_communities(members, num_likes))


def _centre_signals(nodes: DataFrame, signal_cols: list[str]) -> DataFrame:
    """Subtract each signal's degree-weighted mean, which diffusion would otherwise preserve."""
    weight = F.col("num_likes")
    means = nodes.agg(
        *(F.sum(weight * F.col(name)) / F.sum(weight) for name in signal_cols)
    ).first()
    return nodes.withColumns(
        {name: F.col(name) - mean for name, mean in zip(signal_cols, means)}
    )


def _damped_means(
    signal_cols: list[str], num_likes: int, num_nodes: int
) -> dict[str, Column]:
    """Build aggregates that average neighbour signals, damping noisy low-degree nodes."""
    damping = num_likes / max(num_nodes, 1)
    return {name: F.sum(name) / (F.count("*") + damping) for name in signal_cols}


def _count_likes_by_community(
    graph: BipartiteGraph, nodes: DataFrame, key: str, size: int
) -> DataFrame:
    counts = F.array(*(F.count_if(F.col("community") == i) for i in range(size)))
    return graph.send(
        nodes.select(key, "community"), num_likes=F.count("*"), likes=counts
    )


def _assign_best_community(
    graph: BipartiteGraph, nodes: DataFrame, key: str, size: int
) -> DataFrame:
    """Assign each node on the side opposite `nodes` to the community that maximizes modularity."""
    volumes = dict(nodes.groupBy("community").sum("num_likes").collect())
    total_volume = sum(volumes.values())
    # Empty communities get a null fraction so that no node can be assigned to them.
    volume_fractions = [
        volumes[i] / total_volume if i in volumes else None for i in range(size)
    ]
    modularity_gains = F.zip_with(
        "likes",
        constant_array(volume_fractions, "double"),
        lambda count, fraction: count - fraction * F.col("num_likes"),
    )
    neighbours = _count_likes_by_community(graph, nodes, key, size)
    return checkpoint(neighbours.withColumn("community", _argmax(modularity_gains)))


def _argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _summarize_communities(members: DataFrame, num_likes: int) -> DataFrame:
    is_user = F.col("kind") == "user"

    def edge_fraction(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)) / max(num_likes, 1)

    expected_fraction = edge_fraction(is_user, "num_likes") * edge_fraction(
        ~is_user, "num_likes"
    )
    return members.groupBy("community").agg(
        F.count_if(is_user).alias("num_users"),
        F.count_if(~is_user).alias("num_movies"),
        (edge_fraction(is_user, "likes_inside") - expected_fraction).alias(
            "modularity"
        ),
    )
