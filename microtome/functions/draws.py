"""Deterministic pseudo-random numbers derived from a hash of the row key.

Unlike ``rand``, the values do not depend on row order, file layout or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(
    seed: int, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform sample from [low, high), using the top 53 bits of the keys' hash."""
    unit_uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
        1 << 53
    )
    return low + (high - low) * unit_uniform
