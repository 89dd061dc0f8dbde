"""Vectorised polynomial hashes over arrays of bytes or of word hashes: any substring's 64-bit hash from one running sum."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


@lru_cache(maxsize=4)
def byte_table(seed: int) -> np.ndarray:
    """A random 64-bit value for each byte, the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    forward = np.full(size, BASE, np.uint64)
    back = np.full(size, inverse, np.uint64)
    forward[0] = back[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(back)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the largest size seen."""
    room = 1 << max(20, (size - 1).bit_length())
    forward, back = _powers(room)
    return forward[:size], back[:size]


def running_sums(data: np.ndarray, seed: int = 1) -> np.ndarray:
    """Sums s with hash(data[i:j]) = (s[j] - s[i]) * BASE**-i, see :func:`span_hash`."""
    forward, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = byte_table(seed)[data] if data.dtype == np.uint8 else mix(data + byte_table(seed)[0])
    np.cumsum(values * forward[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] for arrays of starts and ends."""
    _, back = powers(len(sums))
    return mix((sums[end] - sums[start]) * back[start])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every window of ``width`` items, by start."""
    n = len(sums) - width
    _, back = powers(len(sums))
    return mix((sums[width:] - sums[:n]) * back[:n])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of the low bits over the whole word (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by start, in two passes over blocks."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])
