"""Helpers for building small test inputs and for reading job output without Spark."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally import schemas


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows, using the types of a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a table name in `TABLE_SCHEMAS` or a DDL string."""
    resolved_schema = schemas.TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(resolved_schema, rows), resolved_schema
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_export(
    folder: Path, files: dict[str, Sequence[str]], line_ending: str = "\n"
) -> str:
    """Write an export folder from a mapping of file names to lines, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in `folder`, in file name order."""
    text = "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
    return text.split("\n")[:-1]
