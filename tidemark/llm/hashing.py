"""64-bit hashes of many substrings at once."""

from __future__ import annotations

import numpy as np


class SubstringHasher:
    """Hashes of any substring of a byte array, from sums over its beginnings."""

    _CODES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64) | np.uint64(1)
    _BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        up, self._down = self._grown(len(data) + 1, which)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._CODES[which][data] * up[:len(data)], out=self._sums[1:])

    @classmethod
    def _grown(cls, n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
        known = cls._powers.get(which)
        if known is None or len(known[0]) < n:
            base = cls._BASES[which]
            size = 1 << max(20, (n - 1).bit_length())
            powers = []
            for factor in (base, pow(base, -1, 1 << 64)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                powers.append(np.cumprod(steps))
            known = tuple(powers)
            if size <= 1 << 21:  # a very long text does not leave its tables behind
                cls._powers[which] = known
        return known

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end``."""
        h = (self._sums[end] - self._sums[start]) * self._down[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))
