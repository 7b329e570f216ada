"""Deterministic pseudorandom values generated by hashing a seed and a row key.

Unlike ``rand``, these do not depend on partitioning or row order, so task retries and job reruns
produce the same values. Values for different purposes or seeds are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION = 53


def random_long(purpose: str, seed: int, *keys: str) -> Column:
    """Return a uniformly distributed signed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def random_below(bound: int, purpose: str, seed: int, *keys: str) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return F.pmod(random_long(purpose, seed, *keys), F.lit(bound))


def random_fraction(purpose: str, seed: int, *keys: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(
        random_long(purpose, seed, *keys), 64 - _DOUBLE_PRECISION
    )
    return bits * 2.0**-_DOUBLE_PRECISION
