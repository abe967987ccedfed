"""Deterministic random sampling that depends only on a seed and a key.

``rand(seed)`` depends on partitioning and row order, so a retried task could move a visitor from
train to test. These samples are reproducible across runs, clusters and retries.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def bernoulli_by_key(
    key: Column, probability: float, label: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for each key with the given ``probability``, independently per label, or null for a null key.

    Uses MD5 so that any SQL engine can reproduce the sample.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie between 0 and 1, got {probability}")
    digest = F.md5(F.concat(F.lit(f"{seed}:{label}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") < math.floor(
        probability * 2**32
    )


def standard_normal(*keys: Column, seed: int = DEFAULT_SEED) -> Column:
    """Sample one standard normal value per combination of keys, using the Box-Muller transform."""

    def uniform(stream: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), *keys), 12)
        return (bits + 0.5) / 2.0**52

    return F.sqrt(-2 * F.log(uniform(0))) * F.cos(2 * math.pi * uniform(1))


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket index in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def random_uniform_rows(keys: np.ndarray, width: int, *seeds: int) -> np.ndarray:
    """Sample a row of uniform (0, 1) values per 64-bit key, independent of the other keys. For use inside tasks."""
    streams = np.random.default_rng(seeds).integers(
        1 << 64, size=width, dtype=np.uint64
    )
    return (
        (mix64(mix64(keys.view(np.uint64))[:, None] + streams) >> np.uint64(12)) + 0.5
    ) / 2.0**52


def random_normal_rows(keys: np.ndarray, width: int, *seeds: int) -> np.ndarray:
    """Like :func:`random_uniform_rows`, but sample from the standard normal distribution."""
    radial, angular = np.hsplit(random_uniform_rows(keys, 2 * width, *seeds), 2)
    return np.sqrt(-2 * np.log(radial)) * np.cos(2 * math.pi * angular)
