"""Hashes of byte ranges, words and word shingles, computed with numpy for a whole Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Polynomial hashes of any byte range of a buffer in constant time per range.

    Equal ranges have equal hashes wherever they stand.  It needs about 25
    bytes of memory for each byte of the longest buffer.
    """

    def __init__(self) -> None:
        self.letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(self.up) < n:
            self.up, self.down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.letters[data] * self.up[:n - 1], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text starts (and the last ends); NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data and starts[-1] > starts[0] else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def shingle_sets(texts: pa.Array, words: int, hasher: RangeHasher) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words, A-Z in lower case.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    raw, starts = text_bytes(texts)
    hasher.load(LOWER[raw])
    inside = np.concatenate([[False], ~SPACES[raw], [False]])
    cut = np.zeros(len(raw) + 1, bool)  # a text starts here, so a word may not go on
    cut[starts] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    word = hasher.ranges(begins, ends)
    first = np.searchsorted(begins, starts)  # each text's first word
    out = []
    length = max(len(word) - words + 1, 0)
    rolled = np.zeros(length, np.uint64)
    for i in range(words):
        rolled = mix(rolled + word[i:i + length] + np.uint64(i + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            ordered = np.sort(rolled[a:b - words + 1])  # np.unique would first hash the hashes again
            out.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for i in range(a, b):
                whole = mix(whole + word[i:i + 1] + np.uint64(i - a + 1))
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(rolled[:0])
    return out
