"""Deterministic, hash-based random values.

Each value is a hash of the row's key, so it is stable under reordering, repartitioning, task retries
and appends. Use different ``salt`` values to get independent draws for the same key and seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from shardfit.functions.scalar import ColumnOrName


def random_bits(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_bits(salt, seed, *key_cols), 11) / float(1 << 53)
