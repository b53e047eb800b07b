"""Reader for well-formed CSV, such as this library's output, with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless CSV with doubled quotes. Empty fields are null; a malformed line raises."""
    # The parser strips charToEscapeQuoteEscaping, so use a character that cannot occur in a line.
    return spark.read.csv(
        path, schema=schema, escape='"', charToEscapeQuoteEscaping="\r", mode="FAILFAST"
    )
