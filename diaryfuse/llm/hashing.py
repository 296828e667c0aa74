"""Hashes of words and of runs of consecutive words, for numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_BASE = 0x9E3779B97F4A7C15  # odd, so multiplying by it loses nothing modulo 2**64


def hash_each(parts: list[bytes]) -> np.ndarray:
    """XXH64 of each byte string."""
    return np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of 64-bit values over all bits; one-to-one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run ``values[i:i + width]``; doubling makes it cheap for wide windows."""
    count = values.size - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    block, size, covered = values, 1, 0
    result = np.zeros(count, np.uint64)
    while True:
        shift = np.uint64(pow(_BASE, size, 1 << 64))
        if width & size:
            result = result * shift + block[covered:covered + count]
            covered += size
        if covered == width:
            return mix(result)
        block = block[:-size] * shift + block[size:]
        size *= 2
