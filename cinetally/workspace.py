"""Shared scratch storage that survives executor loss.

Everything is stored under `spark.checkpoint.dir`, which must be accessible from every node.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinetally import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="cinetally-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared folder and truncate its lineage, with low fixed overhead."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write a Parquet table that is deleted when the application exits.

    Setup is slower, but the table is smaller, faster to scan, and has accurate size statistics.
    A checkpoint inherits the optimizer's size estimate, which every join multiplies.
    """
    path = new_folder_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    file_system, hadoop_path = files.resolve_path(frame.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is not cleaned up automatically."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Return `out_dir`, which must differ from `data_dir`, or a new unique path if it is None."""
    if out_dir is None:
        return new_folder_path(spark, "output")
    if files.is_same_path(spark, data_dir, out_dir):
        raise ValueError(
            f"output {out_dir} would overwrite the tables that the job reads"
        )
    return out_dir


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a staging folder in the shared folder and delete it when the `with` block exits."""
    folder = new_folder_path(spark, "staging")
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but scoped to a `with` block so long-running jobs don't leak files."""
    with temporary_folder(frame.sparkSession) as folder:
        frame.write.parquet(folder, mode="append")
        yield frame.sparkSession.read.schema(frame.schema).parquet(folder)
