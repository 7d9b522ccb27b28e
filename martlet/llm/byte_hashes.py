"""Hashes of many parts of one byte array at once, from running sums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0x5851F42D4C957F2D)
ODD_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * GOLDEN)


class PartHashes:
    """Hashes of any parts ``starts`` to ``ends`` of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * self._powers(ODD, len(data)))]
        self.back = self._powers(ODD_INVERSE, len(data) + 1)

    @staticmethod
    def _powers(base: np.uint64, n: int) -> np.ndarray:
        powers = np.full(n, base)
        powers[:1] = 1
        return np.cumprod(powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def slices(texts: Iterable[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in groups of about ``size`` bytes, which numpy handles at once; a longer text is a group of its own."""
    own, total = [], 0
    for text in texts:
        if own and total + len(text) > size:
            yield own
            own, total = [], 0
        own.append(text)
        total += len(text)
    if own:
        yield own
