"""Validation of an export's raw lines before any report reads them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.unions import union_with_source
from cinetally.sinks.tables import write_tables
from cinetally.sources.export import (
    ERROR_REASONS,
    VALID,
    IGNORED,
    ExportFile,
    filter_invalid_lines,
    if_faulty,
)
from cinetally.sources.literals import create_local_df
from cinetally.workspace import checkpoint


class ValidationResult(NamedTuple):
    """Quarantined lines with their error reasons, and valid, ignored and invalid counts per file."""

    quarantine: DataFrame
    line_counts: DataFrame


def validate_export(
    lines_by_file: Mapping[ExportFile, DataFrame], out_dir: str
) -> ValidationResult:
    """Validate every (line_id, line) of each file in one scan, and write both result tables."""
    classified_lines = union_with_source(
        {
            file.line_table: file.parse(df).select("line_id", "line", "verdict")
            for file, df in lines_by_file.items()
        },
        "table_name",
    )
    # Only invalid lines keep their id and text, so the rest aggregate map-side to per-file counts.
    error_cols = map(if_faulty, ("line_id", "line"))
    status_counts = checkpoint(
        classified_lines.groupBy("table_name", "verdict", *error_cols).count()
    )

    table_names = [file.line_table for file in lines_by_file]
    all_files = create_local_df(
        status_counts.sparkSession, "table_name string", table_name=table_names
    )
    statuses_by_metric = {
        "num_good": [VALID],
        "num_ignored": [IGNORED],
        "num_faulty": ERROR_REASONS,
    }
    count_exprs = [
        F.sum(
            F.when(F.col("verdict").isin(*statuses), F.col("count")).otherwise(0)
        ).alias(name)
        for name, statuses in statuses_by_metric.items()
    ]
    per_file = status_counts.unionByName(all_files, allowMissingColumns=True).groupBy(
        "table_name"
    )
    results = {
        "quarantine": filter_invalid_lines(status_counts).select(
            "table_name", "line_id", "reason", "line"
        ),
        "line_counts": per_file.agg(*count_exprs),
    }
    return ValidationResult(**write_tables(results, out_dir))
