"""Read text files into DataFrames with one `line` per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally import files
from cinetally.functions.fields import split_fields, strip_carriage_return
from cinetally.workspace import checkpoint


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, or folders of part files, into one DataFrame. Accepts LF and CRLF endings."""
    files.require_paths_exist(spark, *paths)
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's part files and add a 1-based `line_no` in file order.

    Lines are numbered within their file split, then offset by the line count of all earlier splits.
    The offset table has one row per split, so it scales like the file listing. Lines and offsets
    must come from the same scan, because split boundaries change with the number of executors.
    """
    split_keys = ["file_name", "split_start"]
    indexed_df = spark.read.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    )
    lines_df = checkpoint(indexed_df)
    part_number = F.regexp_extract("file_name", r"^part-([0-9]+)", 1).try_cast("long")
    file_order_window = Window.orderBy(part_number, *split_keys)
    lines_before = F.sum("size").over(file_order_window) - F.col("size")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(*split_keys, (lines_before + 1 - F.col("first")).alias("shift"))
    )
    return lines_df.join(offsets_df, split_keys).select(
        "line", (F.col("position") + F.col("shift")).alias("line_no")
    )


def route_by_field_count(lines_df: DataFrame, routes: Mapping[str, int]) -> DataFrame:
    """Label each line with the `route` that matches its field count, dropping unmatched lines.

    Trailing empty fields are not counted. Fields are returned unchanged as `field_1`, `field_2`,
    ... up to the largest field count in `routes`, and shorter lines are padded with nulls.
    """
    if len(set(routes.values())) != len(routes):
        raise ValueError(f"two routes expect the same number of fields: {dict(routes)}")
    fields = split_fields(strip_carriage_return(F.col("line")), keep_trailing=False)
    route = F.coalesce(
        *(F.when(F.size("fields") == n, name) for name, n in routes.items())
    )
    return (
        lines_df.select(fields.alias("fields"))
        .filter(F.size("fields").isin(*routes.values()))
        .select(
            route.alias("route"),
            *(
                F.get("fields", i).alias(f"field_{i + 1}")
                for i in range(max(routes.values()))
            ),
        )
    )
