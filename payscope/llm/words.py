"""Word positions and 64-bit word-run hashes of whole texts, vectorised over bytes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
The hash of a run of words covers the bytes of its words joined by one space,
so equal word runs have equal hashes wherever they stand and however they are
spaced. Hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for exponents below n, grown as needed."""
    global _powers, _inverses
    while len(_powers) < n:
        grown = np.uint64(pow(int(_MULTIPLIER), len(_powers), 1 << 64))
        back = np.uint64(pow(int(_INVERSE), len(_inverses), 1 << 64))
        _powers = np.concatenate([_powers, _powers * grown])
        _inverses = np.concatenate([_inverses, _inverses * back])
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, which depends on its bytes alone."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class WordRuns:
    """The words of one text, with the hash of any run of consecutive words."""

    def __init__(self, text: str | None):
        words = (text or "").encode("utf-8", "replace").lower().split()
        self.count = len(words)
        lengths = np.fromiter(map(len, words), np.int64, self.count) + 1
        self._ends = np.cumsum(lengths) - 1
        self._starts = self._ends - lengths + 1
        joined = np.frombuffer(b" ".join(words), np.uint8)
        powers, self._inverses = _power_tables(len(joined) + 1)
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[joined] * powers[: len(joined)], out=self._sums[1:])

    def hashes(self, size: int) -> np.ndarray:
        """Hash of every run of `size` words, by the position of its first word."""
        n = self.count - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        starts, ends = self._starts[:n], self._ends[size - 1 :]
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def shingles(self, size: int) -> np.ndarray:
        """Sorted distinct hashes of all runs of `size` words; a shorter text is one run, an empty one none."""
        if not self.count:
            return np.zeros(0, np.uint64)
        return np.unique(self.hashes(min(size, self.count)))


def word_spans(text: str) -> np.ndarray:
    """Start and end offset of every word, in UTF-8 bytes: an array of shape (words, 2)."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges.reshape(-1, 2)
