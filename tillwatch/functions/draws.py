"""Deterministic random number generation."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


class DeterministicRandom:
    """Generate random values by hashing a seed, a salt and the row key.

    Unlike ``rand()``, the values are stable across repartitioning and task retries.
    Different salts produce independent values.
    """

    def __init__(self, seed: int, *key: Column | str):
        self._seed = lit(seed).cast("bigint")
        self._key = key

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        hash_value = xxhash64(self._seed, lit(salt), *self._key)
        return shiftrightunsigned(hash_value, 11) / float(2**53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return floor(self.uniform(salt) * (high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        return self.uniform(salt) < probability
