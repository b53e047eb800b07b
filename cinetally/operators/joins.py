"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cinetally.operators.aggregates import max_per_key
from cinetally.operators.sizes import fits_broadcast, estimate_num_tasks
from cinetally.operators.skew import SALT_COLUMN, HotKeys

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed `df` to a `lookup` table with few rows per key.

    Spark broadcasts a lookup within the broadcast threshold. Otherwise both sides are shuffled,
    with hot keys salted and only their lookup rows replicated. Adaptive query execution does not
    cover this case: it does not split a skewed join when one side comes from an aggregation.
    Detecting hot keys costs an extra scan of the key columns. If `df` is expensive to compute,
    pass its source table as `probe` to scan that instead. With `sized`, that table is also
    counted, and the partition count of a shuffle join scales with its row count.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    probe = df if probe is None else probe
    hot_keys = HotKeys.find(probe, keys)
    if hot_keys:
        df = hot_keys.scatter(df)
        lookup = hot_keys.replicate(lookup)
        keys = [*keys, SALT_COLUMN]
    if sized:
        num_tasks = estimate_num_tasks(probe)
        df = df.repartition(num_tasks, *keys)
        lookup = lookup.repartition(num_tasks, *keys)
    joined = df.join(lookup, list(keys), how)
    return joined.drop(SALT_COLUMN) if hot_keys else joined


def sized_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two stored tables, scaling the partition count with the row count.

    If either side is within the broadcast threshold, Spark broadcasts it and nothing is shuffled.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    num_tasks = max(estimate_num_tasks(left), estimate_num_tasks(right))
    return left.repartition(num_tasks, *keys).join(
        right.repartition(num_tasks, *keys), list(keys)
    )


def semi_join_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key exists in `parents`. Duplicate parents cause no fan-out."""
    parent_keys = parents.select(key).distinct()
    return lookup_join(children, parent_keys, [key], "left_semi").select(
        *children.columns
    )


def attach_labels(
    metrics: DataFrame, lookup: DataFrame, key: str, *label_cols: str
) -> DataFrame:
    """Left join each key's maximum labels to `metrics`, which has few rows per key.

    Keys missing from `lookup` get null labels.
    """
    return metrics.join(max_per_key(lookup, key, *label_cols), key, "left")


def attach_names(
    metrics: DataFrame, lookup: DataFrame, key: str, name_col: str
) -> DataFrame:
    """Full outer join per-key `metrics` with each key's maximum name in `lookup`."""
    return max_per_key(lookup, key, name_col).join(metrics, key, "full_outer")
