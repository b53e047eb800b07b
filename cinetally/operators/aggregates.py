"""Single-key aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import integer


def mean_and_count(
    df: DataFrame, key_col: str, value_col: str, mean_col: str, count_col: str
) -> DataFrame:
    """Return the mean and count of non-null values per key, omitting keys with only nulls."""
    non_null_df = df.filter(F.isnotnull(value_col))
    return non_null_df.groupBy(key_col).agg(
        F.avg(value_col).alias(mean_col), F.count("*").alias(count_col)
    )


def mean_of_means(
    df: DataFrame,
    group_cols: Sequence[str],
    mean_col: str,
    count_col: str,
    size_col: str,
) -> DataFrame:
    """Return each group's unweighted mean of `mean_col`, row count and sum of `count_col`."""
    return df.groupBy(*group_cols).agg(
        F.avg(mean_col).alias(mean_col),
        F.count("*").alias(size_col),
        F.sum(count_col).alias(count_col),
    )


def total_by_key(
    df: DataFrame, key_col: str, value_col: str, total_col: str, count_col: str
) -> DataFrame:
    """Return the sum and count of non-null values per key; the sum is null if there are none."""
    return df.groupBy(key_col).agg(
        F.sum(value_col).alias(total_col), F.count(value_col).alias(count_col)
    )


def max_per_key(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    """Return each column's non-null maximum per key, so duplicate keys cannot fan out a join."""
    return df.groupBy(key_col).agg(*(F.max(name).alias(name) for name in value_cols))


def distinct_keys(df: DataFrame, key_expr: Column, output_col: str = "id") -> DataFrame:
    """Return the distinct integers parsed from `key_expr`, dropping values that fail to parse."""
    return (
        df.select(integer(key_expr).alias(output_col))
        .distinct()
        .filter(F.isnotnull(output_col))
    )
