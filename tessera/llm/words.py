"""Words of whole texts as numpy arrays, for a batch of documents at a time.

A word is a run of bytes other than space and the ASCII controls 9 to 13, so
words are found in the UTF-8 bytes that Arrow already holds; no Python string is
made per word.  Words and runs of words get 64-bit polynomial hashes from
cumulative sums, which makes the hash of any window a subtraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True

# Odd multipliers and their inverses modulo 2**64: x * BASE**i can be shifted back.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser, so that every bit of a hash depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            with np.errstate(over="ignore"):
                for name, base in (("up", self.base), ("down", self.inverse)):
                    steps = np.full(size, base, dtype=np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``data``: the batch's bytes; ``start``/``end``: byte range of each word;
    ``first``: index of each document's first word, with the total at the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        """Row number of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; ``lower`` folds the letters A to Z first."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        out = np.empty(len(self.start), dtype=np.uint64)
        # Blocks of whole words keep the arrays small and in cache.
        at = 0
        while at < len(self.start):
            lo = int(self.start[at])
            to = max(at + 1, int(np.searchsorted(self.end, lo + (1 << 18), side="right")))
            hi = int(self.end[to - 1])
            data = self.data[lo:hi]
            up, down = _BYTES.get(hi - lo + 1)
            total = np.zeros(hi - lo + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[_LOWER[data] if lower else data] * up[:-1], out=total[1:])
            s, e = self.start[at:to] - lo, self.end[at:to] - lo
            out[at:to] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
            at = to
        return out


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    if len(offsets) == 0:
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    """The words of every text of a string column."""
    data, offsets = buffer_of(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    # A text may begin with a word right where the one before ended with one.
    cut = np.unique(offsets[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    at = np.flatnonzero(edge)
    start, end = at[0::2], at[1::2]
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on; the last ``size - 1`` words start none."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(n - size + 1, dtype=np.uint64)
    block = 1 << 16
    for at in range(0, len(out), block):
        part = hashes[at : at + block + size - 1]
        up, down = _WORDS.get(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[:-1], out=total[1:])
        m = len(part) - size + 1
        out[at : at + m] = mix((total[size:] - total[:m]) * down[:m])
    return out


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` words from each word on lies inside one document."""
    n = int(first[-1])
    if n < size:
        return np.zeros(0, dtype=bool)
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(n - size + 1) + size <= last[: n - size + 1]
