"""Deterministic hash-based sampling and ordering. Unlike ``rand``, it is stable across retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

SEED = 42


def seeded_digest(key: Column, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``seed:key``. Sorting by it puts the keys in pseudo-random order."""
    return md5(concat(lit(f"{seed}:"), key))


def seeded_fraction(key: Column, seed: int = SEED) -> Column:
    """Map a key to a number in [0, 1) using the first 32 bits of its digest."""
    return conv(substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("long") / 2**32


def is_in_sample(key: Column, fraction: float, seed: int = SEED) -> Column:
    """Check whether ``seeded_fraction`` is below ``fraction``. Hex digits sort numerically, so no conversion is needed."""
    threshold = math.ceil(fraction * 2**32)
    return (
        seeded_digest(key, seed) < f"{threshold:08x}"
        if threshold < 2**32
        else key.isNotNull()
    )
