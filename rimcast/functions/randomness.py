"""Deterministic sampling by row key hash, independent of order, partitioning and task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A Poisson(1) count exceeds this with probability below 1e-15.
MAX_DRAWS = 17

_PROBABILITY_BITS = 12

# The increment, shifts and multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def poisson_cdf(mean: float, n_terms: int) -> list[float]:
    """Evaluate the Poisson CDF at 0, 1, ... ``n_terms - 1``."""
    return list(
        accumulate(
            math.exp(-mean) * mean**k / math.factorial(k) for k in range(n_terms)
        )
    )


def lot(seed: int, salt: str, key: str) -> Column:
    """Hash a key column to a pseudorandom 64-bit value, with no collisions for integer keys.

    Different salts give independent values for the same seed.
    """
    return F.xxhash64(F.xxhash64(F.lit(salt), F.lit(seed)), key)


def bootstrap_count(row_hash: Column, resample_id: Column) -> Column:
    """Return how many times the row with this hash appears in a bootstrap resample.

    Uses the Poisson bootstrap: Poisson(1) is the limit of sampling n of n rows with replacement,
    and can be computed independently for each row.
    """
    bits = F.xxhash64(row_hash, resample_id)
    thresholds = [int((prob - 0.5) * 2**64) for prob in poisson_cdf(1.0, MAX_DRAWS)]
    count = F.when(bits < thresholds[0], 0)
    for draws, threshold in enumerate(thresholds[1:], start=1):
        count = count.when(bits < threshold, draws)
    return count.otherwise(MAX_DRAWS)


def random_bits(
    seed: Sequence[int], n_samples: int, row_hashes: np.ndarray, n_bits: int
) -> np.ndarray:
    """Generate a random integer per sample and row by multiply-shift hashing (executor-side)."""
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=(n_samples, 1), dtype=np.uint64
    )
    return ((multipliers | 1) * row_hashes.view(np.uint64) >> (64 - n_bits)).view(
        np.int64
    )


def bootstrap_counts(
    seed: Sequence[int], n_samples: int, row_hashes: np.ndarray
) -> np.ndarray:
    """Return how many times each row appears in each bootstrap sample (executor-side)."""
    probs = (np.arange(2**_PROBABILITY_BITS) + 0.5) / 2**_PROBABILITY_BITS
    quantiles = np.searchsorted(poisson_cdf(1.0, MAX_DRAWS), probs).astype(np.uint8)
    return quantiles.take(random_bits(seed, n_samples, row_hashes, _PROBABILITY_BITS))


def hash_keys(first_key: np.ndarray | int, *other_keys: np.ndarray | int) -> np.ndarray:
    """Hash each combination of integer keys to 64 bits; key shapes must be broadcastable."""
    bits = np.zeros(1, np.uint64)
    for key in (first_key, *other_keys):
        bits = bits + (np.atleast_1d(key).astype(np.uint64) + 1) * _GOLDEN_GAMMA
        for shift, multiplier in _MIXING_STEPS:
            bits ^= bits >> shift
            bits *= multiplier
    return bits


def random_permutations(keys: np.ndarray, size: int) -> np.ndarray:
    """Generate a pseudorandom permutation of ``range(size)`` for each key."""
    positions = np.arange(size, dtype=np.uint64)
    mask = np.uint64(2 ** size.bit_length() - 1)
    sort_keys = keys[:, None] * (hash_keys(positions) | 1) & ~mask | positions
    return (np.sort(sort_keys, axis=1) & mask).view(np.int64)


def poisson_quantiles(max_mean: int) -> np.ndarray:
    """Build a table of equiprobable Poisson quantiles for integer means from 0 to ``max_mean``."""
    probs = (np.arange(2**_PROBABILITY_BITS) + 0.5) / 2**_PROBABILITY_BITS
    cdfs = (
        poisson_cdf(float(mean), MAX_DRAWS + 2 * mean) for mean in range(max_mean + 1)
    )
    return np.array([np.searchsorted(cdf, probs) for cdf in cdfs], np.uint8)


def resample_bootstrap(
    quantiles: np.ndarray, counts: np.ndarray, keys: np.ndarray, row_hashes: np.ndarray
):
    """Draw one bootstrap resample per key from a sample with row multiplicities ``counts``."""
    quantile_idx = (
        (keys[:, None] | 1) * row_hashes.view(np.uint64) >> (64 - _PROBABILITY_BITS)
    ).view(np.int64)
    return quantiles.take(quantile_idx + (counts << _PROBABILITY_BITS))
