"""Ranking operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.vectors import constant_array
from cinetally.workspace import checkpoint

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1.

    Spark applies the limit in every map task before the shuffle, so each task shuffles at most
    `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank`. Only these move to a single partition."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number over a total order, using a range-partitioned sort."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=0
    )
    return sorted_df.withColumn(
        output_col, constant_array(list(offsets), "bigint")[partition_id] + position
    )
