"""Dense vectors built from coordinate-format (COO) matrices, and distributed matrix sums.

The number of vectors is unbounded. Their length is limited, and `collect_axis_values` validates it.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum vector length for linear-cost operations, and for operations on square matrices.
MAX_VECTOR_LENGTH = 100_000
MAX_SQUARE_MATRIX_DIM = 4_000

# Elements per shuffled row when summing partial matrices.
_CHUNK_SIZE = 32_768


def collect_axis_values(
    df: DataFrame, column: str, limit: int = MAX_VECTOR_LENGTH
) -> list:
    """Collect the sorted distinct values that index a vector; raise ValueError above `limit`."""
    rows = df.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values, too many for dense vectors"
        )
    return [row[0] for row in rows]


def constant_array(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal of SQL type `element_type` in one call, regardless of its length."""
    value_list = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(F.lit(json.dumps(value_list)), f"array<{element_type}>")


def build_sparse_vectors(
    entries: DataFrame, key: str, index_col: str, value_col: str
) -> DataFrame:
    """Group matrix entries into sparse vectors (key, ids, values).

    Entries must be non-null and unique per key and index, with indices on a validated axis.
    """
    arrays = [
        F.collect_list(index_col).alias("ids"),
        F.collect_list(value_col).alias("values"),
    ]
    return entries.groupBy(key).agg(*arrays)


def densify(
    sparse_df: DataFrame, axis: Sequence[int], fill_value: float = 0.0
) -> DataFrame:
    """Replace the nullable `ids` and `values` with a dense `vector` along the sorted `axis`."""
    axis_ids = np.array(axis, dtype=np.int64)

    @F.arrow_udf("array<double>")
    def to_dense(ids: pa.Array, values: pa.Array) -> pa.Array:
        matrix = np.full((len(ids), len(axis_ids)), fill_value)
        rows = pc.list_parent_indices(ids).to_numpy()
        matrix[rows, axis_ids.searchsorted(ids.flatten().to_numpy())] = (
            values.flatten().to_numpy()
        )
        return from_matrix(matrix)

    return sparse_df.withColumn("vector", to_dense("ids", "values")).drop(
        "ids", "values"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_vectors(
    vectors: Column | str,
    fn: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Apply a matrix-to-matrix function to a vector column, one batch of rows at a time."""

    @F.arrow_udf(f"array<{element_type}>")
    def map_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(fn(to_matrix(batch)))

    return map_batch(vectors)


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed `shape` that `batch_fn` returns for each record batch.

    Each task sums its own batches. The partial sums are then split into chunks that are summed
    in parallel, so only the final array is collected to the driver.
    """
    schema = "stripe int, values array<double>"

    def build_chunk_batch(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([chunk_id], pa.int32()), from_matrix(values[np.newaxis])]
        return pa.record_batch(columns, names=["stripe", "values"])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_fn(batch) for batch in batches), np.zeros(shape)
        ).ravel()
        for chunk_id, start in enumerate(range(0, partial_sum.size, _CHUNK_SIZE)):
            yield build_chunk_batch(chunk_id, partial_sum[start : start + _CHUNK_SIZE])

    def sum_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_id, total = 0, 0.0
        for batch in batches:
            chunk_id = batch["stripe"][0].as_py()
            total = total + to_matrix(batch["values"]).sum(axis=0)
        yield build_chunk_batch(chunk_id, total)

    chunks = df.mapInArrow(sum_partition, schema).groupBy("stripe")
    summed = chunks.applyInArrow(sum_chunk, schema).toArrow().sort_by("stripe")
    if len(summed) == 0:
        return np.zeros(shape)
    return summed["values"].combine_chunks().flatten().to_numpy().reshape(shape)
