"""Approximate nearest neighbours by cosine similarity, in one pass over an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest centroid and compared with all vectors in nearby
cells. The number of cells to probe is calibrated by running an exact search on a sample of queries
and probing enough cells to reach the target recall on that sample. Nearby cells share a partition,
and a query is shuffled to each partition at most once, however many of its cells it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import top_n_per_group
from cinetally.operators.vectors import map_vectors, to_matrix
from cinetally.sources.literals import create_local_df
from cinetally.workspace import materialize

_MATCH_SCHEMA = "id long, other_id long, similarity double"

# Each row is either a vector indexed in `cell` or a query that probes the cells in `visits`.
_ROUTED_SCHEMA = "task int, id long, vector array<double>, cell int, visits array<int>"

# Limits on the number of vectors and total elements in the sample used to fit the centroids.
_MAX_SAMPLE_ROWS = 32_768
_MAX_SAMPLE_ELEMENTS = 1 << 22
_MAX_CELLS = 2_048
_KMEANS_ITERATIONS = 8

_TILES_PER_TASK = 16

# Number of vectors compared at a time with a query batch or with all centroids.
_BLOCK_SIZE = 512


@dataclass(frozen=True)
class CosineSearch:
    """Finds the approximate `count` nearest neighbours of every (id, vector) row, excluding itself.

    The search is exact for up to `tile_rows` vectors. A task holds a fixed multiple of that many.
    """

    count: int = 10
    recall: float = 0.93
    trial_size: int = 256
    tile_rows: int = 10_000

    def search(self, vectors: DataFrame) -> DataFrame:
        """Return (id, other_id, similarity, rank) with exact similarities, ignoring zero vectors."""
        points = materialize(vectors).filter(
            F.exists("vector", lambda value: value != 0)
        )
        points = points.withColumn("content", F.xxhash64("vector"))
        # Index at most `count` + 1 copies of a vector; further duplicates would only add ties.
        indexed = materialize(
            top_n_per_group(points, ["content"], ["id"], self.count + 1).drop("rank")
        )
        num_points = indexed.count()
        graph = create_local_df(vectors.sparkSession, _MATCH_SCHEMA)
        if num_points > 1:
            graph = self._neighbour_graph(indexed.drop("content"), num_points)
        duplicates = points.join(indexed, "id", "left_anti").select("id", "content")
        representatives = indexed.select(
            "content", F.col("id").alias("other_id"), F.lit(1.0)
        )
        duplicate_matches = lookup_join(
            duplicates, representatives, ["content"], probe=points
        ).drop("content")
        return _select_top_matches(graph.union(duplicate_matches), self.count)

    def _neighbour_graph(self, points: DataFrame, num_points: int) -> DataFrame:
        num_cells = (
            1
            if num_points <= self.tile_rows
            else min(2 * math.isqrt(num_points), _MAX_CELLS)
        )
        centroids = _fit_centroids(points, num_points, num_cells)
        nearest = map_vectors(
            "vector",
            lambda batch: _find_nearest_centroids(_l2_normalize(batch), centroids, 1),
            "int",
        )
        points = materialize(points.withColumn("cell", nearest[0]))
        counts = dict(points.groupBy("cell").count().collect())
        cell_sizes = np.array([counts.get(cell, 0) for cell in range(len(centroids))])

        num_cores = points.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            num_points / (num_cores * _TILES_PER_TASK * self.tile_rows)
        )
        index = _Index(
            centroids, cell_sizes, 1 if num_cells == 1 else num_cores * tasks_per_core
        )
        num_probes = self._visits_needed(points, index)
        k = self.count
        return (
            points.withColumn("lot", F.xxhash64("id"))
            .mapInArrow(
                lambda batches: index.route(batches, num_probes), _ROUTED_SCHEMA
            )
            .repartitionById(index.tasks, "task")
            .sortWithinPartitions(F.asc_nulls_last("cell"))
            .mapInArrow(lambda batches: _search_cells(batches, k), _MATCH_SCHEMA)
        )

    def _visits_needed(self, points: DataFrame, index: "_Index") -> int:
        """Return the number of cells to probe to reach the target recall.

        The result is large enough to find `count` neighbours even if each cell holds one vector.
        """
        k = self.count
        num_cells = np.count_nonzero(index.sizes)
        if num_cells <= k + 1:
            return num_cells
        sample = points.orderBy(F.xxhash64("id")).limit(self.trial_size).toArrow()
        ids = sample["id"].to_numpy()
        queries = _extract_unit_vectors(sample)

        def find_exact_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = _build_match_batch(
                    ids,
                    batch["id"].to_numpy(),
                    queries @ _extract_unit_vectors(batch).T,
                    k,
                )
                cell = batch["cell"].take(pc.index_in(matches["other_id"], batch["id"]))
                yield matches.append_column("cell", cell)

        ground_truth = _select_top_matches(
            points.mapInArrow(find_exact_matches, f"{_MATCH_SCHEMA}, cell int"), k
        )
        cell_scores = dict(
            zip(ids, np.where(index.sizes > 0, queries @ index.centres.T, -np.inf))
        )
        cell_ranks = [
            np.sum(cell_scores[row.id] >= cell_scores[row.id][row.cell])
            for row in ground_truth.collect()
        ]
        return max(int(np.quantile(cell_ranks, self.recall, method="higher")), k + 1)


@dataclass(frozen=True)
class _Index:
    """IVF cells, range-partitioned into equal-sized tasks. A cell may span any number of tasks."""

    centres: np.ndarray
    sizes: np.ndarray
    tasks: int

    def route(
        self, batches: Iterator[pa.RecordBatch], num_probes: int
    ) -> Iterator[pa.RecordBatch]:
        """Index each vector in one task, and send it as a query to all that hold its probed cells."""
        offsets = np.cumsum(self.sizes) - self.sizes
        nonempty_cells = np.flatnonzero(self.sizes)
        first_task = self._task_at(offsets)
        last_task = self._task_at(offsets + self.sizes - 1)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            vectors = batch.select(["id", "vector"])
            assigned_tasks = self._task_at(
                offsets[cells] + batch["lot"].to_numpy() % self.sizes[cells]
            )
            yield _build_routed_batch(
                assigned_tasks,
                vectors,
                batch["cell"],
                np.zeros(len(cells), int),
                cells[:0],
            )
            probes = nonempty_cells[
                _find_nearest_centroids(
                    _extract_unit_vectors(batch),
                    self.centres[nonempty_cells],
                    num_probes,
                )
            ]
            min_task = first_task[probes]
            max_task = last_task[probes]
            for task in range(self.tasks):
                in_task = (min_task <= task) & (task <= max_task)
                rows = np.flatnonzero(in_task.any(axis=1))
                task_ids = np.full(len(rows), task)
                null_cells = pa.nulls(len(rows), pa.int32())
                yield _build_routed_batch(
                    task_ids,
                    vectors.take(rows),
                    null_cells,
                    in_task[rows].sum(1),
                    probes[in_task],
                )

    def _task_at(self, positions: np.ndarray) -> np.ndarray:
        return positions * self.tasks // self.sizes.sum()


def _build_routed_batch(
    task_ids: np.ndarray,
    rows: pa.RecordBatch,
    cell: pa.Array,
    probe_counts: np.ndarray,
    probes: np.ndarray,
) -> pa.RecordBatch:
    offsets = np.append(0, np.cumsum(probe_counts)).astype(np.int32)
    probe_lists = pa.ListArray.from_arrays(offsets, probes.astype(np.int32))
    columns = [task_ids.astype(np.int32), *rows.columns, cell, probe_lists]
    return pa.record_batch(columns, names=["task", "id", "vector", "cell", "visits"])


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's indexed vectors, then stream its queries against them.

    Indexed vectors must come first, sorted by cell.
    """
    buffered, local_index = [], None
    for batch in batches:
        if local_index is None:
            buffered.append(batch.filter(pc.is_valid(batch["cell"])))
        if len(queries := batch.filter(pc.is_null(batch["cell"]))) == 0:
            continue
        if local_index is None:
            if len(indexed := pa.Table.from_batches(buffered)) == 0:
                continue
            local_index = (
                indexed["id"].to_numpy(),
                indexed["cell"].to_numpy(),
                _extract_unit_vectors(indexed),
            )
            buffered = indexed = None
        yield _probe_cells(queries, *local_index, k)


def _probe_cells(
    queries: pa.RecordBatch,
    index_ids: np.ndarray,
    cells: np.ndarray,
    index_vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` matches among the unit `index_vectors` in the cells it probes."""
    query_ids = queries["id"].to_numpy()
    query_vectors = _extract_unit_vectors(queries)
    probes = queries["visits"].flatten().to_numpy()
    query_rows = np.repeat(
        np.arange(len(query_ids)), pc.list_value_length(queries["visits"]).to_numpy()
    )
    order = np.argsort(probes, kind="stable")
    probed_cells, offsets = np.unique(probes[order], return_index=True)
    top_scores = np.full((len(query_ids), k), -np.inf)
    top_ids = np.zeros((len(query_ids), k), np.int64)
    for cell, rows in zip(probed_cells, np.split(query_rows[order], offsets[1:])):
        members = np.arange(
            *cells.searchsorted(np.array([cell, cell + 1], cells.dtype))
        )
        members = members[np.argsort(index_ids[members])]
        cell_queries = query_vectors[rows]
        for start in range(0, len(members), _BLOCK_SIZE):
            block = members[start : start + _BLOCK_SIZE]
            cosines = cell_queries @ index_vectors[block].T
            cosines[query_ids[rows, np.newaxis] == index_ids[block]] = -np.inf
            is_improved = cosines.max(axis=1) > top_scores[rows].min(axis=1)
            update_rows = rows[is_improved]
            scores = np.hstack([top_scores[update_rows], cosines[is_improved]])
            ids = np.hstack(
                [top_ids[update_rows], np.tile(index_ids[block], (len(update_rows), 1))]
            )
            top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
            top_scores[update_rows], top_ids[update_rows] = (
                np.take_along_axis(m, top_k, 1) for m in (scores, ids)
            )
    row, position = np.nonzero(top_scores > -np.inf)
    other_id = top_ids[row, position]
    similarity = np.clip(top_scores[row, position], -1, 1)
    return pa.record_batch(
        {"id": query_ids[row], "other_id": other_id, "similarity": similarity}
    )


def _fit_centroids(points: DataFrame, num_points: int, num_cells: int) -> np.ndarray:
    """Fit spherical k-means on a bounded sample. Nearby centroids get nearby indices."""
    dim = len(points.first().vector)
    sample_key = F.pmod(F.xxhash64("id", F.lit("centres")), num_points)
    sample_size = min(
        64 * num_cells, _MAX_SAMPLE_ROWS, max(_MAX_SAMPLE_ELEMENTS // dim, 32)
    )
    sample_table = (
        points.withColumn("lot", sample_key)
        .filter(F.col("lot") < sample_size)
        .toArrow()
    )
    sample = _extract_unit_vectors(
        sample_table.sort_by([("lot", "ascending"), ("id", "ascending")])[:sample_size]
    )
    centroids = sample[:num_cells].astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return centroids[_order_by_locality(centroids, np.arange(len(centroids)))]


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, in no particular order."""
    nearest = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), _BLOCK_SIZE):
        rows = slice(start, start + _BLOCK_SIZE)
        cosines = unit_vectors[rows].astype(np.float32) @ centroids.T
        if k == 1:
            nearest[rows, 0] = cosines.argmax(axis=1)
        else:
            nearest[rows] = np.argpartition(cosines, -k, axis=1)[:, -k:]
    return nearest


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["id"], [F.desc("similarity"), "other_id"], k)


def _order_by_locality(unit_vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order `rows` by recursively bisecting them along their direction of greatest spread."""
    if len(rows) <= 2:
        return rows
    centred = unit_vectors[rows] - unit_vectors[rows].mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(_KMEANS_ITERATIONS):
        projection = centred @ (np.sign(projection) @ centred)
    halves = np.array_split(rows[np.argsort(projection, kind="stable")], 2)
    return np.concatenate([_order_by_locality(unit_vectors, half) for half in halves])


def _build_match_batch(
    query_ids: np.ndarray, candidate_ids: np.ndarray, cosines: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the most similar candidates for each query, excluding self-matches."""
    k = min(k + 1, len(candidate_ids))
    top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
    row, position = np.nonzero(candidate_ids[top_k] != query_ids[:, np.newaxis])
    column = top_k[row, position]
    similarity = np.clip(cosines[row, column], -1, 1)
    return pa.record_batch(
        {
            "id": query_ids[row],
            "other_id": candidate_ids[column],
            "similarity": similarity,
        }
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _l2_normalize(to_matrix(rows["vector"]))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
