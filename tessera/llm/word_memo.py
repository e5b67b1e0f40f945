"""Per-word results of a tokenizer, worked out once for each distinct word.

Tokenizers that split at white space treat every word alone, and a corpus repeats
its words, so a task asks the tokenizer only about words it has not yet met and
gathers the rest from arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tessera.llm.words import Words


class WordMemo:
    """Values (some integers) for each word; ``encode`` makes those of new words.

    At most ``limit`` words are remembered between batches; then it starts anew,
    which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.offsets, self.values = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def slots_of(self, words: Words) -> np.ndarray:
        """The slot of each word; slot ``s`` holds ``values[offsets[s]:offsets[s + 1]]``."""
        keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            data = words.data
            found = self.encode([data[s:e].tobytes().decode() for s, e in zip(words.start[first[new]], words.end[first[new]], strict=True)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            slots = np.arange(len(self.offsets) - 1, len(self.offsets) - 1 + len(found))
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
            self.values = np.concatenate([self.values, np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum()))])
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.keys, keys)
        return self.slots[at][which]


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every range, one after another."""
    before = np.cumsum(size) - size
    return values[np.repeat(start - before, size) + np.arange(int(size.sum()))]
