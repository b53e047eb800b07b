"""Helpers for keying documents and passing unused columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.session import scoped_settings
from cinetally.workspace import materialize

# Identifies a document and defines corpus order, even when ids are null or duplicated.
DOCUMENT_KEY = ["doc", "version"]

_MAX_DOC_ID = 2**63 - 1

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return (doc, version, text, row): the key, UTF-8 bytes and a struct of all input columns.

    Requires doc_id and text columns. Null ids sort last. Different texts with the same id are
    separate documents, ordered by text hash. Rows with the same id and text are one document.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(F.isnull("doc_id"), utf8_bytes("text")).alias("version"),
        utf8_bytes("text").alias("text"),
        F.struct("*").alias("row"),
    )


def nest_columns(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, others), nesting other columns so operators cannot overwrite them."""
    others = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", others.alias("others"))


def unnest_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns passed to `nest_columns`, applying any `overrides`."""
    row = F.col("others")
    for name, value in {"text": F.col("text"), **overrides}.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and append `results`, replacing input columns of the same name."""
    temp_col = "_" + "_" * max(map(len, [*df.schema["row"].dataType.names, *results]))
    results_struct = F.struct(*(value.alias(name) for name, value in results.items()))
    return (
        df.select("row.*", results_struct.alias(temp_col))
        .drop(*results)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its shuffle files to free disk space."""
    with scoped_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)
