"""Deterministic pseudo-random values derived only from a seed and a row key.

``rand(seed)`` changes with the partitioning and with task retries. A hash of the key does not, so
splits, folds and synthetic rows are reproducible on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int64(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer; different salts give independent values.

    The hash is one-to-one on a single ``bigint``, so distinct row ids never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_int64(seed, salt, *key_cols), 11) / float(2**53)
