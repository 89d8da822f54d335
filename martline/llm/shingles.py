"""Word shingles of a text as sets of 64-bit numbers.

Words are what white space (space, tab, line breaks) separates, with A-Z
lower-cased. All words of a text are hashed together with numpy: a word's hash
is a polynomial in its bytes, taken from one running sum over the whole text.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(FACTOR, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers that spreads every bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Powers:
    """Powers of FACTOR and of its inverse, for positions up to the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * n, x, np.uint64)])
                                  for x in (FACTOR, INVERSE))
        return self.up[:n], self.down[:n]


powers = Powers()


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, in bytes."""
    edge = np.flatnonzero(np.diff(np.r_[True, SPACES[data], True]))
    return edge[::2], edge[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of `text`, in order."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    starts, ends = word_places(data)
    up, down = powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` words, in order, whatever the length at the same cost."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    up, down = powers.to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[: len(sums) - length])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of `words` words.

    A text of fewer words is one shingle; one without words, or NULL, has none.
    """
    hashes = word_hashes(text or "")
    runs = len(hashes) - words + 1
    if not len(hashes):
        return hashes
    if runs < 1:
        runs, words = 1, len(hashes)
    joined = np.full(runs, words, np.uint64)
    for k in range(words):
        joined = mixed(joined * np.uint64(FACTOR) + hashes[k : k + runs])
    return np.unique(joined)
