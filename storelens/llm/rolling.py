"""Polynomial hashes of byte ranges, modulo 2**64, as array operations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# An odd random value for each byte.
VALUES = np.random.default_rng(17).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(step: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(step))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(step: int, size: int) -> np.ndarray:
    """step**0 up to step**(size - 1)."""
    return _powers(step, 1 << max(1, size - 1).bit_length())[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what low bits say over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of any ranges of ``data``: equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * powers(STEP, len(data)), out=self.sums[1:])
        self.back = powers(pow(STEP, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def grams(data: np.ndarray, doublings: int) -> np.ndarray:
    """Hash of the 2**doublings bytes from each position on."""
    out = VALUES[data]
    for k in range(doublings):
        size = 1 << k
        if len(out) <= size:
            return np.zeros(0, np.uint64)
        out = out[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + out[size:]
    return mixed(out)


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each run of ``size`` values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        if len(x) <= step:
            return x[:0]
        x = np.minimum(x[:-step], x[step:])
        reach += step
    return x
