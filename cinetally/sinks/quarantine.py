"""Quarantine output for invalid input lines."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally import files
from cinetally.session import run_concurrently
from cinetally.sinks.tables import write_table
from cinetally.sources.export import (
    BAD_FIELDS,
    BAD_ID,
    ExportFile,
    filter_invalid_lines,
    if_faulty,
)
from cinetally.workspace import temporary_table

T = TypeVar("T")


class MalformedInputError(ValueError):
    """Raised in strict mode when a line has a fatal error, such as a bad id or missing fields."""


def quarantine_path(out_dir: str, file: ExportFile) -> str:
    """Return the path under `out_dir` for the invalid lines of an input file."""
    return files.join(out_dir, "quarantine", file.table)


def cache_parsed_lines(
    file: ExportFile, lines_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Parse and cache lines for a `with` block that reads both the valid and the invalid ones."""
    parsed = file.parse(lines_df).select(
        *file.schema.names, "verdict", if_faulty("line")
    )
    return temporary_table(parsed)


def with_quarantine(
    publish: Callable[[], T],
    parsed: Mapping[ExportFile, DataFrame],
    out_dir: str,
    strict: bool,
    fatal: Sequence[str] = (BAD_FIELDS, BAD_ID),
) -> T:
    """Run `publish` and quarantine each parsed file's invalid lines as (reason, line, copies).

    In strict mode the quarantine is written first, and any line with a `fatal` reason raises
    MalformedInputError before anything is published.
    """
    spark = next(iter(parsed.values())).sparkSession
    quarantine_tasks = [
        partial(_write_quarantine, df, file, out_dir, fatal if strict else ())
        for file, df in parsed.items()
    ]
    if strict:
        run_concurrently(spark, quarantine_tasks)
        return publish()
    return run_concurrently(spark, [publish, *quarantine_tasks])[0]


def _write_quarantine(
    parsed: DataFrame, file: ExportFile, out_dir: str, fatal: Sequence[str]
) -> None:
    """Write the invalid lines. Each row counts as one line unless it has a `copies` column."""
    copies = F.col("copies") if "copies" in parsed.columns else F.lit(1).cast("long")
    invalid_df = filter_invalid_lines(parsed).select(
        "reason", "line", copies.alias("copies")
    )
    path = quarantine_path(out_dir, file)
    quarantined_df = write_table(invalid_df, path)
    if fatal and (
        example := quarantined_df.filter(F.col("reason").isin(*fatal)).first()
    ):
        raise MalformedInputError(
            f"{file.name} has malformed lines, such as {example.line!r} "
            f"(bad {example.reason}); all of them are in {path}"
        )
