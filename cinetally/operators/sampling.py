"""Reproducible row filtering and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cinetally.functions.draws import DEFAULT_SEED, is_sampled, require_fraction
from cinetally.functions.evaluation import pushdown_barrier
from cinetally.operators.joins import semi_join_parents


def filter_rows(df: DataFrame, condition: Column | str | None = None) -> DataFrame:
    """Filter by a boolean column, pandas UDF or SQL expression; keep all rows if none is given."""
    return df if condition is None else df.where(condition)


def sample_rows(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample each row, including duplicates, independently with probability `fraction`.

    The sample is reproducible for the same seed, input files and split size. Use `sample_by_key`
    when it must not depend on partitioning.
    """
    require_fraction(fraction)
    return df.sample(fraction=float(fraction), seed=seed)


def sample_by_key(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all rows for about `fraction` of the keys. Different salts give independent samples."""
    return df.where(is_sampled(fraction, seed, salt, *keys))


def sample_children(
    children: DataFrame,
    parents: DataFrame,
    parent_key: str,
    keys: Sequence[str],
    fraction: float,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep the child rows that match `parents`, then sample `fraction` of them by `keys`."""
    matched = semi_join_parents(children, parents, parent_key)
    flagged = matched.select(
        "*", pushdown_barrier(_drawn=is_sampled(fraction, seed, salt, *keys))
    )
    return flagged.where("_drawn").drop("_drawn")
