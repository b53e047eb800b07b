"""Aggregation of mergeable sketches over any number of input splits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of sketches that each task merges in the first stage.
_FAN_IN = 512

# By default a task falls back to sort-based aggregation once it holds 128 sketches. Jobs with
# small sketches raise that threshold while they run.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    build_expr: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return (*keys, sketch, num_rows), building with `build_expr` and merging with `merge_fn`.

    In a plain aggregation, a single task per key would merge one sketch from every input split.
    A two-stage merge distributes that work. Empty input returns no rows, even without keys.
    """
    task_group = F.floor(F.spark_partition_id() / _FAN_IN)
    return (
        df.withColumn("_task_group", task_group)
        .groupBy(*keys, "_task_group")
        .agg(build_expr.alias("sketch"), F.count("*").alias("num_rows"))
        .groupBy(*keys, F.lit(True).alias("_any"))
        .agg(
            merge_fn(F.col("sketch")).alias("sketch"),
            F.sum("num_rows").alias("num_rows"),
        )
        .drop("_any")
    )


def frequent_values(
    df: DataFrame, value: Column, limit: int, counters: int
) -> DataFrame:
    """Return up to `limit` frequent values as (value, estimate, num_rows).

    Uses a Misra-Gries sketch with fixed memory per task. `num_rows` is the exact input row count.
    The estimation error is at most 3.5 * num_rows / counters, for any row order or partitioning.
    """
    sketch_size = F.lit(counters)
    sketch_df = aggregate_sketches(
        df.select(value.alias("value")),
        [],
        F.call_function("approx_top_k_accumulate", F.col("value"), sketch_size),
        lambda sketch: F.call_function("approx_top_k_combine", sketch, sketch_size),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(limit))
    return sketch_df.select(F.inline(top_k).alias("value", "estimate"), "num_rows")
