"""Size estimates for choosing between broadcast and shuffle joins and for setting task counts."""

import math

from pyspark.sql import DataFrame, SparkSession

# Target rows per task for sorts and for aggregations where nearly every key is unique.
TASK_ROWS_SETTING = "spark.cinetally.taskRows"
_DEFAULT_TASK_ROWS = "1000000"


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame`, which is based on its input file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether Spark will broadcast `frame` in a join."""
    return estimate_size_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))


def estimate_num_tasks(df: DataFrame, fan_out: float = 1) -> int:
    """Estimate the tasks needed to stay within `get_rows_per_task` at `fan_out` rows per input row.

    Spark sizes tasks by compressed bytes, a poor predictor of hash table size, and never exceeds
    the configured number of shuffle partitions. Triggers a count unless the table is tiny.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_rows = get_rows_per_task(spark) / fan_out
    return (
        cores
        if estimate_size_bytes(df) < max_rows
        else max(cores, math.ceil(df.count() / max_rows))
    )
