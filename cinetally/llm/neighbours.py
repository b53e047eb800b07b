"""Approximate maximum inner product search by stable projections (Sun et al., 2014).

Vectors are mapped onto a unit sphere, where the largest inner product is the smallest distance,
and projected onto a few random Gaussian axes. A projected squared distance equals the true one
times a chi-square variable. Candidates are read from a KD-tree in order of projected distance and
rescored on the original vectors. The search stops once any vector better than the current k-th
would have been found with high probability.

The top levels of the tree partition the index into cells across the cluster. Each query searches
its home cell first, then only the cells that the early-termination test cannot prune.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import expand_groups
from cinetally.llm.kd_tree import KdIndex, KdTree, snap_to_grid, squared_norms
from cinetally.llm.rows import checkpoint_and_clean_shuffles
from cinetally.operators.ranking import top_n_per_group
from cinetally.operators.vectors import constant_array
from cinetally.session import get_shuffle_partitions

_MATCH_SCHEMA = "id long, row long, vec_id long, score double"

_SAMPLE_ROWS_PER_CELL = 16
_VISIT_BATCH_SIZE = 20_000
_PAIR_BATCH_SIZE = 250

# Allows for the error in squared distances caused by rounding the projected points.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. `confidence` is the minimum probability of finding each true neighbour.

    Each task processes about `block_rows` vectors and `batch_queries` queries. The partition tree
    is fitted on at most `sample_rows` vectors, but every vector is indexed.
    """

    projections: int = 16
    confidence: float = 0.95
    block_rows: int = 16_384
    batch_queries: int = 2_048
    sample_rows: int = 100_000
    seed: int = 42


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` by inner product as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding; other columns are ignored. Scores are exact, in double
    precision, and ties are broken by the smaller vec_id. A query never matches its own id. Rows
    with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite
    value. Rows are deduplicated on id and vector, distinct queries sharing an id are ranked
    separately, and shorter vectors are zero-padded. An empty input returns no rows.
    """
    if k < 1 or not 0 < settings.confidence < 1:
        raise ValueError("k must be at least 1 and confidence between 0 and 1")
    index = _Index(checkpoint_and_clean_shuffles(_prepare_vectors(vectors)), settings)
    queries = checkpoint_and_clean_shuffles(_prepare_vectors(queries))
    home_matches = checkpoint_and_clean_shuffles(
        index.search(queries.withColumn("floor", F.lit(-math.inf)), k, home=True)
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    min_scores = home_matches.groupBy("id", "row").agg(kth_score)
    bounded_queries = queries.join(min_scores, ["id", "row"], "left").fillna(
        -math.inf, "floor"
    )
    matches = home_matches.unionByName(index.search(bounded_queries, k, home=False))
    ranked = top_n_per_group(matches, ["id", "row"], [F.desc("score"), "vec_id"], k)
    return ranked.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(x: float) -> float:
        shapes = (degrees_of_freedom / 2 + n for n in range(int(x) + 50))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Projection:
    """Gaussian random projection.

    Indexed vectors are divided by the maximum norm, `longest`, and given one extra coordinate that
    brings them to unit length.
    """

    axes: np.ndarray
    longest: float
    quantile: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the index dimension."""
        sizes = pc.list_value_length(vectors).to_numpy()
        dim = len(self.axes) - 1
        matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
        matrix[expand_groups(sizes)] = pc.list_flatten(vectors).to_numpy()
        return matrix[:, :dim]

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - squared_norms(scaled), 0))
        return snap_to_grid(np.column_stack([scaled, extra_coord]) @ self.axes)

    def of_queries(self, queries: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Normalize and project query vectors."""
        unit_vectors = (
            self.matrix(queries["vector"]) / queries["norm"].to_numpy()[:, None]
        )
        return snap_to_grid(unit_vectors @ self.axes[:-1])

    def stop_at(self, score: float, query_norm: float) -> float:
        """Return the chi-square bound on the projected squared distance of a better score."""
        return (
            self.quantile * (2 - 2 * score / query_norm / self.longest)
            + _ROUNDING_TOLERANCE
        )


class _Index:
    """Vector index partitioned into cells.

    Oversized cells, such as those skewed by duplicate vectors, are split into blocks.
    """

    def __init__(self, vectors: DataFrame, settings: SearchSettings):
        stats = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max("norm"))
        count, dim, max_norm = stats.first()
        rng = np.random.default_rng(settings.seed)
        axes = rng.standard_normal(((dim or 1) + 1, settings.projections))
        quantile = chi_square_quantile(settings.confidence, settings.projections)
        projection = _Projection(axes, max_norm or 1.0, quantile)
        tree = _fit_partition_tree(vectors, count, projection, settings)

        @F.arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaf_of(projection.of_vectors(projection.matrix(batch)))
            )

        self._settings = settings
        self._space = projection
        self._top = tree
        self._vectors = checkpoint_and_clean_shuffles(
            vectors.withColumn("cell", assign_cell("vector"))
        )
        self._blocks = np.zeros(tree.leaves, np.int64)
        for cell, size in self._vectors.groupBy("cell").count().collect():
            self._blocks[cell] = math.ceil(size / settings.block_rows)

    def search(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Return up to `k` matches per query and block that score at least the query's `floor`.

        Searches each query's home block if `home` is true, and the other blocks otherwise.
        """
        routed = checkpoint_and_clean_shuffles(self._visits(queries, home))
        num_batches = F.ceil(F.count("*") / self._settings.batch_queries).alias(
            "batches"
        )
        batch_counts = checkpoint_and_clean_shuffles(
            routed.groupBy("cell", "block").agg(num_batches)
        )
        num_blocks = constant_array(self._blocks.tolist(), "bigint")[
            F.col("cell").cast("int")
        ]
        index_df = (
            self._vectors.withColumn("block", F.pmod("row", num_blocks))
            .join(batch_counts, ["cell", "block"])
            .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
        )
        query_df = routed.join(
            batch_counts.toDF("cell", "block", "choices"), ["cell", "block"]
        )
        query_df = query_df.withColumn("batch", F.pmod(F.xxhash64("row"), "choices"))
        keys = ["cell", "block", "batch"]
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        index_df, query_df = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (index_df, query_df)
        )
        projection = self._space

        def search_block(block: pa.Table, batch: pa.Table) -> pa.Table:
            return _search_block(block, batch, projection, k)

        return index_df.cogroup(query_df).applyInArrow(search_block, _MATCH_SCHEMA)

    def _visits(self, queries: DataFrame, home: bool) -> DataFrame:
        projection = self._space
        tree = self._top
        block_counts = self._blocks

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell, block = expand_groups(block_counts)
            chunk_size = max(_VISIT_BATCH_SIZE // max(len(cell), 1), 1)
            for chunk in (
                b[n : n + chunk_size]
                for b in batches
                for n in range(0, len(b), chunk_size)
            ):
                points = projection.of_queries(chunk)
                is_hashed_block = (
                    chunk["row"].to_numpy()[:, None] % block_counts[cell] == block
                )
                should_search = (
                    tree.leaf_of(points)[:, None] == cell
                ) & is_hashed_block
                if not home:
                    stop_radius = projection.stop_at(
                        chunk["floor"].to_numpy(), chunk["norm"].to_numpy()
                    )
                    distances = np.array(
                        [tree.distances_to_leaves(point) for point in points]
                    )
                    should_search = ~should_search & (
                        distances[:, cell] <= stop_radius[:, None]
                    )
                query_idx, block_idx = np.nonzero(should_search)
                routed = chunk.take(query_idx).append_column("cell", cell[block_idx])
                yield routed.append_column("block", block[block_idx])

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cell long, block long"
        )


class _TopKCandidates:
    """Track each query's top `k` candidates and the minimum score, `floor`, needed to qualify."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floor, self._k = min_scores.copy(), k
        self.query = np.empty(0, int)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self._last_id = np.full(len(min_scores), np.iinfo(np.int64).max)
        self._waiting: list[tuple[np.ndarray, ...]] = []

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer qualifying candidates. They enter the ranking at the next `update`."""
        min_scores = self.floor[query_idx]
        qualifies = (scores > min_scores) | (scores == min_scores) & (
            ids <= self._last_id[query_idx]
        )
        self._waiting.append((query_idx[qualifies], ids[qualifies], scores[qualifies]))
        if sum(len(part[0]) for part in self._waiting) > 2 * self._k * len(self.floor):
            self.update()

    def update(self) -> None:
        """Merge the buffered candidates into the top `k` and raise the minimum scores."""
        parts, self._waiting = [(self.query, self.ids, self.scores), *self._waiting], []
        query_idx, ids, scores = map(np.concatenate, zip(*parts))
        order = np.lexsort((ids, -scores, query_idx))
        rank = expand_groups(np.bincount(query_idx))[1]
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self.query, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]
        self.floor[query_idx[kth]], self._last_id[query_idx[kth]] = (
            scores[kth],
            ids[kth],
        )


def _search_block(
    block: pa.Table, queries: pa.Table, projection: _Projection, k: int
) -> pa.Table:
    """Score candidates in expanding projected shells until each query reaches its stop radius."""
    ids = block["id"].to_numpy()
    vectors = projection.matrix(block["vector"])
    query_ids, norms, min_scores = (
        queries[name].to_numpy() for name in ("id", "norm", "floor")
    )
    query_vectors = projection.matrix(queries["vector"])
    targets = projection.of_queries(queries)
    tree = KdIndex(projection.of_vectors(vectors))
    top_k = _TopKCandidates(min_scores, k)
    inner = np.full(len(queries), -np.inf)
    radius = tree.first_radius(targets, k + 1) + _ROUNDING_TOLERANCE
    while len(
        active := np.flatnonzero(
            inner < (stop_radius := projection.stop_at(top_k.floor, norms))
        )
    ):
        outer = np.minimum(radius, stop_radius)
        for query_idx, row_idx in tree.shell(targets, inner, outer, active):
            not_self = ids[row_idx] != query_ids[query_idx]
            query_idx = query_idx[not_self]
            row_idx = row_idx[not_self]
            top_k.offer(
                query_idx,
                ids[row_idx],
                _inner_products(query_vectors, query_idx, vectors, row_idx),
            )
        top_k.update()
        inner = outer
        radius = np.where(np.isfinite(top_k.floor), 2 * radius, np.inf)
    matches = queries.select(["id", "row"]).take(top_k.query)
    return matches.append_column("vec_id", [top_k.ids]).append_column(
        "score", [top_k.scores]
    )


def _inner_products(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(a_idx))
    for start in range(0, len(scores), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        np.einsum(
            "ij,ij->i",
            a.take(a_idx[batch], 0),
            b.take(b_idx[batch], 0),
            out=scores[batch],
        )
    return scores


def _fit_partition_tree(
    vectors: DataFrame, count: int, projection: _Projection, settings: SearchSettings
) -> KdTree:
    """Fit a KD-tree with about one leaf per block, with the leaf count capped by sample size."""

    @F.arrow_udf("binary")
    def project(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, projection.of_vectors(projection.matrix(batch))), pa.binary()
        )

    downsampled = vectors.filter(
        F.pmod("row", F.lit(max(count // settings.sample_rows, 1))) == 0
    )
    sample = (
        downsampled.select("row", project("vector"))
        .orderBy("row")
        .take(settings.sample_rows)
    )
    points = np.frombuffer(b"".join(point for _, point in sample))
    num_cells = min(count // settings.block_rows, len(sample) // _SAMPLE_ROWS_PER_CELL)
    return KdTree(
        points.reshape(-1, settings.projections), depth=num_cells.bit_length()
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid and duplicate vectors and return (id, vector, norm, row).

    `row` is a hash that distinguishes vectors sharing an id.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return (
        df.select(F.col("vec_id").cast("long").alias("id"), vector)
        .dropna()
        .distinct()
        .withColumns({"norm": F.sqrt(squared_norm), "row": F.xxhash64("id", "vector")})
        .filter(F.col("norm").between(math.ulp(0), sys.float_info.max))
    )
