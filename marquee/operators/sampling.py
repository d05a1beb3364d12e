"""Reproducible Bernoulli sampling keyed on row identity.

Each row is kept when a 64-bit hash of (seed, key columns) falls below the
fraction. The decision depends only on the row's key and the seed, so it is the
same however the data is partitioned or recomputed after a lost executor, and
every stratum is sampled independently at the same rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def keep_fraction(fraction: float, seed: int, *keys: str) -> Column:
    """Boolean column: true for roughly ``fraction`` of the distinct key values."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(_SCALE)) / F.lit(float(_SCALE))) < F.lit(fraction)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, *keys: str) -> DataFrame:
    return df.where(keep_fraction(fraction, seed, *keys))
