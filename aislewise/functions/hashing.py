"""Deterministic, hash-based pseudorandom values, so that a retried task produces the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_BUCKETS = 2**53


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket number in ``0..n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value uniformly distributed over ``[0, 1)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(_UNIFORM_BUCKETS)) / _UNIFORM_BUCKETS
