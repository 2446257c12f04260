"""Hashes of any stretch of a byte string, in numpy, after one pass over it."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * len(_powers[0])), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's information over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Stretches:
    """A polynomial rolling hash modulo 2**64: equal stretches have equal hashes wherever they start."""

    def __init__(self, raw: bytes) -> None:
        codes = np.frombuffer(raw, np.uint8)
        up, self.down = _power_tables(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTES[codes] * up[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` bytes."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n])
