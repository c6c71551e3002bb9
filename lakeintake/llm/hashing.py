"""Hashes of many slices of one byte string, from running sums instead of one call per slice."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, modulo 2**64."""
    up, down = np.full(length, FACTOR, np.uint64), np.full(length, INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Slices:
    """Equal slices have equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.up, down = _powers(1 << len(data).bit_length())
        symbols = data.astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(symbols * down[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """64-bit hashes of the slices from ``starts`` to ``ends``."""
        mixed = (self.sums[ends] - self.sums[starts]) * self.up[: len(self.sums)][starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * FACTOR
        return mixed ^ (mixed >> np.uint64(29))
