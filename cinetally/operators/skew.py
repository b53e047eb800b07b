"""Hot key detection and salting for skewed joins and aggregations."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.sizes import estimate_size_bytes, estimate_num_tasks
from cinetally.operators.summaries import frequent_values
from cinetally.session import get_shuffle_partitions

SALT_COLUMN = "_shard"

# Minimum rows for a hot key. Smaller keys are not worth salting even if they dominate the table.
HOT_KEY_ROWS_SETTING = "spark.cinetally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "100000"

# Skip hot key detection for tables smaller than this many bytes times the minimum row count.
_MIN_BYTES_PER_ROW = 4

# Hot keys are detected in a sample sized so that the smallest one has about this many rows. The
# sample only affects partitioning, never the results.
_SAMPLE_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """Hashes and shard counts of the keys that would fill more than half a shuffle partition.

    By definition, there are at most twice as many hot keys as shuffle partitions.
    """

    keys: Sequence[str]
    shards_by_hash: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan of `keys`. Pass a table scan or a materialized DataFrame."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS))
        if estimate_size_bytes(df) < _MIN_BYTES_PER_ROW * min_rows:
            return cls(keys, {})
        max_keys = min(2 * get_shuffle_partitions(spark), 50_000)
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / max(min_rows, 1))
        sample = df.select(*keys).sample(fraction=fraction, seed=0)
        candidates = frequent_values(
            sample, F.xxhash64(*keys), max_keys, counters=16 * max_keys
        )
        shards_by_hash = {}
        for key_hash, estimate, total in candidates.collect():
            half_partitions = max_keys * estimate / total
            if half_partitions > 1 and estimate >= min_rows * fraction:
                shards_by_hash[key_hash] = 2 ** math.ceil(
                    math.log2(4 * half_partitions)
                )
        return cls(keys, shards_by_hash)

    def __bool__(self) -> bool:
        return bool(self.shards_by_hash)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.shards_by_hash))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column assigning each row to a shard of its key. Regular keys use shard 0.

        The salt depends on the row's content and input partition rather than its position, so it
        is stable across task retries and still distributes identical rows from different tasks.
        """
        salt = F.pmod(
            F.xxhash64(*df.columns, F.spark_partition_id()), self._shard_count()
        )
        return df.withColumn(
            SALT_COLUMN, F.when(self.is_hot(), salt.cast("int")).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
        )

    def _shard_count(self) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.shards_by_hash.items():
            hashes_by_count[count].append(key_hash)
        row_hash = F.xxhash64(*self.keys)
        cases = [
            F.when(row_hash.isin(hashes), n) for n, hashes in hashes_by_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def reduce_clustered(
    df: DataFrame,
    key: str | Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply `reduce_fn` with a single shuffle, leaving the result partitioned by `key` only.

    `reduce_fn` groups by `key` and additional columns, and must accept its own output. Applied
    directly, it would need a second shuffle before any per-key work. Here only hot keys take the
    extra shuffle, to pre-aggregate their rows. The task count scales with the row count, so memory
    per task stays bounded. See `lookup_join` for `probe`.
    """
    keys = [key] if isinstance(key, str) else key
    probe = df if probe is None else probe
    hot_keys = HotKeys.find(probe, keys)
    if hot_keys:
        df = df.filter(~hot_keys.is_hot()).unionByName(
            reduce_fn(df.filter(hot_keys.is_hot()))
        )
    return reduce_fn(df.repartition(estimate_num_tasks(probe), *keys))


def sum_clustered(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Sum each of `measures` per (*keys, *within), using `reduce_clustered` on `keys`."""

    def sum_measures(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys, *within).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    projected = df.select(
        *keys, *within, *(expr.alias(name) for name, expr in measures.items())
    )
    return reduce_clustered(projected, keys, sum_measures, probe)
