"""Hashes of all windows of a byte buffer, vectorised with numpy.

A buffer's prefix sums of ``table[byte] * BASE**position`` (modulo 2**64) give
the hash of any slice with one subtraction and one multiplication, so windows of
every length cost the same.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.RandomState(20011).randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """Prefix sums over one buffer; :meth:`slices` hashes ``data[start:end]`` for arrays of bounds."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_TABLE[data] * powers[:n], out=self._sums[1:])
        powers[1:] = _INVERSE
        self._shift = np.multiply.accumulate(powers, out=powers)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of ``data[i:i + width]`` for every i where the window fits."""
        count = max(0, len(self._sums) - width)
        return _mix((self._sums[width : width + count] - self._sums[:count]) * self._shift[:count])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._shift[start])


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the high bits, which depend on every byte, over the whole word."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h
