"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.workspace import materialize

# Most iterations have few edges left, so coalesce to avoid task overhead and small files.
_EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the edges (a, b).

    A component is identified by one of its nodes. Each iteration merges every node into the
    lowest-hashing node among itself and its neighbours. This removes a constant fraction of the
    nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    edges, mappings = materialize(edges), []
    while not mappings or not edges.isEmpty():
        num_tasks = 1 + edges.count() // _EDGES_PER_TASK
        mappings.append(
            materialize(
                _min_hash_neighbours(edges, seed=len(mappings)).coalesce(num_tasks)
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]).coalesce(num_tasks))

    # Compose the mappings in reverse order to resolve each node to its final component.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        final_component = F.coalesce("final", "component").alias("component")
        components = materialize(joined.select("node", final_component))
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    relabelled = edges
    for col in ("a", "b"):
        relabelled = lookup_join(
            relabelled, mapping.toDF(col, f"new_{col}"), [col], probe=edges
        )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("id"))
        for col in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )
