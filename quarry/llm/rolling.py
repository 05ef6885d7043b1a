"""Digests of every stretch of a fixed length in a byte string."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def power(n: int) -> np.uint64:
    """What a digest is multiplied by when ``n`` bytes follow."""
    return np.uint64(pow(MULTIPLIER, n, 1 << 64))


def rolling_digests(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """For each power of two up to ``longest``, the digests of as many bytes from each position on."""
    digests, n = {1: BYTE_VALUES[data]}, 1
    while n < longest:
        h = digests[n]
        digests[2 * n] = h[:-n] * power(n) + h[n:]
        n *= 2
    return digests
