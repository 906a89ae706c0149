"""Deterministic pseudo-random values derived from a seed and a row key.

``rand(seed)`` depends on the partitioning, so a retried task could sample different rows.
Hashing the row key avoids this.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, salt: str, row_key: str) -> Column:
    """Return 64 pseudo-random bits per row. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), row_key)


def random_index(seed: int, salt: str, row_key: str, size: int) -> Column:
    """Return a uniform random integer from 0 to ``size - 1``; null if ``size`` is 0."""
    return F.pmod(random_bits(seed, salt, row_key), F.lit(size or None).cast("bigint"))


def weighted_choice(
    seed: int, salt: str, row_key: str, weights: Mapping[str, int]
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    draw = random_index(seed, salt, row_key, sum(weights.values()))
    choices, cumulative_weight = [], 0
    for value, weight in weights.items():
        cumulative_weight += weight
        choices.append(F.when(draw < cumulative_weight, value))
    return F.coalesce(*choices)
