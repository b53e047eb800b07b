"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only column expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.rows import with_results
from cinetally.session import get_shuffle_partitions

# The multiplier of the published algorithm's 64-bit linear congruential generator (LCG).
_MULTIPLIER = 2862933555777941757

_MAX_SHARDS = 2**31 - 1

# A key jumps about ln(shards) times. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Adding a shard only moves keys to that shard."""
    if not 1 <= shards <= _MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {_MAX_SHARDS}, not {shards}")

    def next_state(seed: Column, shard: Column) -> Column:
        return F.struct(
            _next_random(seed).alias("random"), shard.cast("long").alias("shard")
        )

    def jump(state: Column, _: Column) -> Column:
        stride = float(2**31) / (F.shiftrightunsigned(state["random"], 33) + 1)
        next_shard = (state["shard"] + 1) * stride
        return F.when(
            next_shard < shards, next_state(state["random"], next_shard)
        ).otherwise(state)

    iterations = F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS)))
    return F.aggregate(
        iterations,
        next_state(key, F.lit(0)),
        jump,
        lambda state: state["shard"].cast("int"),
    )


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", added_shards: int = 1
) -> DataFrame:
    """Add `shard`, `slot` and `grown_shard` to every row.

    `shard` depends only on the value of `key` and the shard count, so rows with equal keys are
    co-located; null is treated like any other key. `grown_shard` is the row's shard after scaling
    out by `added_shards`. `slot` is a contiguous, zero-based index within the shard, in a
    pseudorandom order determined only by row values; duplicate rows get adjacent slots. Other
    columns pass through unless an output column has the same name. Empty input yields no rows.

    Slots are computed in parallel over hash ranges within each shard, so even a heavily skewed key
    is spread across tasks. `df` is scanned twice.
    """
    # Hash the key as a string so that widening the column type does not change its shard.
    key_hash = F.xxhash64(F.col(key).cast("string"))
    keyed = df.select(F.struct("*").alias("row"), key_hash.alias("key"))
    range_bits = (16 * get_shuffle_partitions(df.sparkSession)).bit_length()
    sharded = keyed.select(
        "*",
        jump_hash(F.col("key"), shards).alias("shard"),
        F.xxhash64(F.col("row").cast("string")).alias("order"),
    ).withColumn("range", F.shiftright("order", 64 - range_bits))

    cumulative_window = Window.partitionBy("shard").orderBy("range")
    range_offsets = (
        sharded.groupBy("shard", "range")
        .count()
        .withColumn(
            "first_slot", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "key")
    )
    return with_results(
        sharded.withColumn("number", row_number).join(
            range_offsets, ["shard", "range"]
        ),
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.col("number") - 1,
        grown_shard=jump_hash(F.col("key"), shards + added_shards),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _next_random(seed: Column) -> Column:
    """Compute `seed * multiplier + 1` modulo 2^64, using 32-bit halves to avoid overflow."""
    factor_high = (_MULTIPLIER >> 32) + 1
    factor_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    high = F.shiftright(seed, 32)
    low = seed.bitwiseAND(_LOW_32_MASK)
    result_low = low * factor_low + 1
    result_high = high * factor_low + low * factor_high + F.shiftright(result_low, 32)
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))
