"""Vectorized hash functions for integer arrays, using the SplitMix64 constants."""

import numpy as np

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a bijective 64-bit hash of each value."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in _MIX_CONSTANTS:
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of an unsigned integer matrix. The high bits are the best mixed."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= np.uint64(_GOLDEN_GAMMA)
    return hashes
