"""Hashes of words and word sequences for slices of texts, in numpy."""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

# Odd multipliers of the two independent 64-bit hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = _powers.get(base)
    if out is None or len(out) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        out = _powers[base] = np.multiply.accumulate(out)
    return out[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The blank-separated words of several texts, as one sequence.

    ``text`` holds each word's text number and ``first`` each text's first word
    (with the total number of words at the end).
    """

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        blank = BLANK[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank))))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self, which: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        base = BASES[which]
        # A word's sum is shifted by its start, so it is weighted from the end of
        # the data: equal words then differ by a power that the last step removes.
        inverse = pow(base, -1, 1 << 64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(base, len(self.data)), out=sums[1:])
        own = (sums[self.ends] - sums[self.starts]) * powers(inverse, len(self.data) + 1)[self.starts]
        return mixed(own)


def sequences(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by its first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(BASES[which]) + words[j : j + n]
    return mixed(out)


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Position of the least of each ``width`` consecutive hashes, the first if equal."""
    n = max(0, len(grams) - width + 1)
    least, at = grams[:n].copy(), np.arange(n)
    for j in range(1, width):
        other = grams[j : j + n]
        less = other < least
        least[less] = other[less]
        at[less] = np.flatnonzero(less) + j
    return at
