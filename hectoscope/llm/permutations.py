"""Seeded permutations that are reproducible across machines."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_FEISTEL_ROUNDS = 6


def fisher_yates(size: int, key: int) -> np.ndarray:
    """Return a uniform random permutation of ``range(size)``, seeded by a signed 64-bit ``key``."""
    indices = np.arange(size, dtype=np.uint64)
    swap_indices = (
        _mix_bits(_mix_bits(np.array([key], np.int64)) + indices) % (indices + 1)
    ).tolist()
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        j = swap_indices[i]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def permuted_index(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the pseudorandom permutation of ``range(size)`` seeded by ``key``.

    The permutation is never materialized. A Feistel network permutes integers just wide enough to
    cover the range, and is reapplied to any out-of-range result (cycle walking).
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    key = _mix_bits(key)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _mix_bits(key[pending] + (round_index << 32) + right) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    state = (values.astype(np.uint64) + 1) * _GAMMA
    state = (state ^ state >> 30) * _FIRST
    state = (state ^ state >> 27) * _SECOND
    return state ^ state >> 31
