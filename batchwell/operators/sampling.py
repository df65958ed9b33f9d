"""Exact-size random sampling."""

from __future__ import annotations

import math
import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_n(df: DataFrame, key: str, size: int, seed: int | None = None) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest hash of the seed and the unique ``key``, so a seed yields the same sample
    regardless of storage layout or partitioning. 0 is a valid seed; ``None`` uses a new random seed.
    """
    if size < 0:
        raise ValueError(f"size must not be negative, not {size}")
    row_hash = xxhash64(
        lit(secrets.randbits(63) if seed is None else seed).cast("long"), key
    )
    # A top-k merges the top rows of every partition in a single task, so pre-filter on a hash threshold. With
    # this margin, the probability that fewer than `size` rows remain is below e**-200.
    oversample_size = size + 20 * math.isqrt(size) + 420
    total_rows = df.count()
    if total_rows > oversample_size:
        df = df.filter(row_hash <= -(2**63) + 2**64 * oversample_size // total_rows)
    return df.orderBy(row_hash, key).limit(min(size, total_rows))
