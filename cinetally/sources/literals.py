"""Small DataFrames built from driver-side values, such as model weights or run metrics."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, schema: StructType | str, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame from equal-length columns, or an empty one if none are given.

    Using Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    data = {name: list(columns[name]) if columns else [] for name in spark_schema.names}
    arrow_table = pa.table(data, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
