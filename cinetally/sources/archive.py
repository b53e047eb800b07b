"""Restore exports archived as raw line tables to text files for the file-based jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from cinetally.session import run_concurrently
from cinetally.sources.export import ExportFile
from cinetally.sources.tables import read_table
from cinetally.workspace import temporary_folder


@contextmanager
def restored_export(
    spark: SparkSession, data_dir: str, *wanted: ExportFile
) -> Iterator[str]:
    """Yield a temporary export folder containing all archived lines of the requested files.

    Each file is restored as a folder of part files. Lines are unchanged, but their order is not
    guaranteed; no job depends on it.
    """

    def restore_file(file: ExportFile, folder: str) -> None:
        read_table(spark, data_dir, file.line_table).select("line").write.text(
            file.path(folder)
        )

    with temporary_folder(spark) as folder:
        run_concurrently(
            spark, [partial(restore_file, file, folder) for file in wanted]
        )
        yield folder
