"""Hashes of any span of a sequence, from one pass over it.

The hash of a span is a polynomial of its values modulo 2**64. Prefix sums
give it for every span at once; dividing by the power of the span's first
place makes it independent of where the span lies.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 23:  # tables for very long texts are not kept
            _powers[int(base)] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the hash over all its bits."""
    values = values ^ (values >> np.uint64(32))
    values *= _MIX
    values ^= values >> np.uint64(29)
    values *= _MIX
    values ^= values >> np.uint64(32)
    return values


#: A fixed random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class SpanHash:
    """Hashes of spans ``[start, stop)`` of ``values`` (unsigned 64-bit)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, n), out=self._sums[1:])
        self._inverse = _power_table(_INVERSE, n + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of every span of ``length``, by its start."""
        if len(self._sums) <= length:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:-length]) * self._inverse[:len(self._sums) - length])
