"""Deterministic hash-based sampling and noise that depend only on a seed and a row's key.

Results are unaffected by partitioning, row order and task retries, so a parent table and its
child tables can be sampled in separate jobs without losing referential integrity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def require_fraction(fraction: float) -> None:
    """Raise ValueError unless 0 < fraction <= 1."""
    if not 0 < fraction <= 1:
        raise ValueError(f"a sampling fraction must lie in (0, 1], not {fraction}")


def sampling_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return the MD5 hex digest of 'seed:salt:key[:key...]', or null if any key is null."""
    parts = [F.lit(f"{seed}:{salt}")]
    for key in keys:
        parts += [
            F.lit(":"),
            (F.col(key) if isinstance(key, str) else key).cast("string"),
        ]
    return F.md5(F.concat(*parts))


def is_sampled(fraction: float, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return whether the first 32 bits of the key's hash are in the lowest `fraction` of the range.

    Samples are nested: a larger fraction selects a superset of the rows that a smaller one does.
    """
    require_fraction(fraction)
    # Fixed-width hex strings sort in numeric order, and always before 'g'.
    threshold = "g" if fraction == 1 else f"{int(fraction * 2**32):08x}"
    return sampling_hash(seed, salt, *keys) < threshold


def signed_noise(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a value between -1 and 1, for deterministic model initialisation."""
    return F.xxhash64(F.lit(seed), *keys) / float(2**63)
