"""Streaming file sources, and helpers that replay stored tables through them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Target number of micro-batches per replay. More are used if a batch would exceed the row limit.
REPLAY_BATCHES = 3
MAX_BATCH_ROWS = 2_000_000_000

# Each row group is read by one task, so small ones let a batch with few files use all cores.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from `input_dir` and its subdirectories as a single `line` column."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(input_dir, recursiveFileLookup=True)
        .toDF("line")
    )


def read_delivery_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (line, delivery) rows from text files in `delivery=<number>` partition directories."""
    lines = _create_stream_reader(spark, files_per_batch).text(
        input_dir, recursiveFileLookup=True
    )
    delivery_id = F.regexp_extract(
        "_metadata.file_path", r"/delivery=(-?[0-9]+)/[^/]*$", 1
    )
    return lines.select(
        F.col("value").alias("line"), delivery_id.cast("int").alias("delivery")
    )


def replay_table(df: DataFrame, staging_dir: str) -> DataFrame:
    """Copy a stored table to `staging_dir` unchanged and stream it in several micro-batches.

    Used to backfill a new streaming job from historical data.
    """
    row_count = df.count()
    num_batches = max(REPLAY_BATCHES, math.ceil(row_count / MAX_BATCH_ROWS))
    writer = df.write.options(
        maxRecordsPerFile=math.ceil(row_count / num_batches), **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.parquet(staging_dir, mode="append")
    staged_files = (
        df.sparkSession.read.schema(df.schema).parquet(staging_dir).inputFiles()
    )
    return read_table_stream(
        df.sparkSession,
        staging_dir,
        df.schema,
        math.ceil(len(staged_files) / num_batches),
    )


def write_deliveries(lines: DataFrame, staging_dir: str) -> None:
    """Write archived (delivery, line) rows to `staging_dir` as text, partitioned by delivery."""
    lines.select("line", "delivery").write.partitionBy("delivery").mode("append").text(
        staging_dir
    )


def replay_deliveries(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Stage all archived lines and stream them in several micro-batches, in no particular order."""
    write_deliveries(lines, staging_dir)
    staged_files = lines.sparkSession.read.text(staging_dir).inputFiles()
    return read_line_stream(
        lines.sparkSession, staging_dir, math.ceil(len(staged_files) / REPLAY_BATCHES)
    )


def split_deliveries_into_batches(lines: DataFrame) -> list[DataFrame]:
    """Split archived lines into ascending ranges of whole deliveries for an ordered replay."""
    probabilities = [(i + 1) / REPLAY_BATCHES for i in range(REPLAY_BATCHES - 1)]
    batches, remaining = [], lines
    for upper_bound in sorted(
        set(lines.approxQuantile("delivery", probabilities, 0.01))
    ):
        batches.append(remaining.filter(F.col("delivery") <= int(upper_bound)))
        remaining = lines.filter(F.col("delivery") > int(upper_bound))
    return [*batches, remaining]


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
