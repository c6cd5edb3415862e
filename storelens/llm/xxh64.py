"""XXH64 of many short byte strings at once.

Strings of the same length take the same steps, so each length is hashed as one set of array operations.
"""

from __future__ import annotations

import numpy as np
import xxhash

# The five 64-bit primes of the XXH64 specification.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
LONG = 512


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _round(acc, lane):
    return _rotl(acc + lane * P2, 31) * P1


def _same_length(eight, four, data, at, length, seed):
    """Hashes of the strings of ``length`` bytes that start at ``at``."""
    lane = lambda offset: eight[at + offset]
    done = 0
    with np.errstate(over="ignore"):
        if length >= 32:
            acc = [np.full(len(at), s, np.uint64) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            while length - done >= 32:
                acc = [_round(a, lane(done + 8 * k)) for k, a in enumerate(acc)]
                done += 32
            h = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
            for a in acc:
                h = (h ^ _round(np.uint64(0), a)) * P1 + P4
        else:
            h = np.full(len(at), seed + P5, np.uint64)
        h = h + np.uint64(length)
        while length - done >= 8:
            h = _rotl(h ^ _round(np.uint64(0), lane(done)), 27) * P1 + P4
            done += 8
        if length - done >= 4:
            h = _rotl(h ^ (four[at + done].astype(np.uint64) * P1), 23) * P2 + P3
            done += 4
        while done < length:
            h = _rotl(h ^ (data[at + done].astype(np.uint64) * P5), 11) * P1
            done += 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """Unsigned XXH64 of each ``data[start:start + length]``."""
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    four = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    capped = np.minimum(lengths, LONG).astype(np.uint16)
    order = np.argsort(capped, kind="stable")
    found, first = np.unique(capped[order], return_index=True)
    for length, rows in zip(found.tolist(), np.split(order, first[1:])):
        if length < LONG:
            out[rows] = _same_length(eight, four, data, starts[rows], length, np.uint64(seed))
        else:
            out[rows] = [xxhash.xxh64_intdigest(data[starts[r]:starts[r] + lengths[r]].tobytes(), seed) for r in rows]
    return out
