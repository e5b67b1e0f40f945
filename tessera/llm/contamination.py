"""Search of benchmark items in documents.

A window of a document, as long as an item, gets a SimHash fingerprint of its word
shingles.  Fingerprints of similar windows differ in few of their 64 bits, and bits
that differ by at most a radius in all differ by at most a quarter of it in one of
four blocks.  A table for each block lists the items near every value of it, so
every item within the radius is found.  Candidates are then compared exactly, by
the shingles they share, each weighted by how often it occurs.

Windows are laid where the document has a shingle of an item, in the position that
the item has it; elsewhere no window can be similar.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import in_parts
from tessera.llm.words import window_hashes, window_starts, words_of

#: Bits in which fingerprints may differ.  At a similarity of 0.75 about 11 do, give or take 3.
RADIUS = 23
#: Items searched in one pass; more take more passes, so a task's tables stay below 70 MB.
ITEMS_AT_ONCE = 2048
LEAKS = "doc_id long, item_id long, start long, n_words long, similarity double"


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """SimHash: each bit is the majority of that bit over all shingles, repeats included."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits), bitorder="little").view(np.uint64)[0]


def weighted_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Shared weight over total weight of two lists of shingles, each weighted by its count."""
    a, b = Counter(one.tolist()), Counter(two.tolist())
    both = sum((a & b).values())
    return both / max(1, len(one) + len(two) - both)


class ItemIndex:
    """Items of one shingle size: where each shingle stands, and the items near every block value."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray], size: int):
        self.ids, self.shingles, self.size = ids, shingles, size
        keys, at, item = np.concatenate(shingles), np.concatenate([np.arange(len(s)) for s in shingles]), np.repeat(np.arange(len(ids)), [len(s) for s in shingles])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.length = keys[order], at[order], np.array([len(s) for s in shingles])[item[order]]
        prints = np.array([fingerprint(s) for s in shingles], dtype=np.uint64)
        values = np.arange(1 << 16, dtype=np.uint16)
        self.near = []
        for block in range(4):
            part = (prints >> np.uint64(16 * block)).astype(np.uint16)
            close = [np.packbits(np.bitwise_count(values ^ p) <= RADIUS // 4) for p in part]
            self.near.append(np.stack(close))
        self.prints = prints

    def items_near(self, print_: np.uint64) -> np.ndarray:
        """Positions of all items whose fingerprint is within the radius."""
        found = np.zeros(len(self.ids), dtype=bool)
        for block, table in enumerate(self.near):
            value = int(print_ >> np.uint64(16 * block)) & 0xFFFF
            found |= (table[:, value >> 3] >> (7 - (value & 7))) & 1 == 1
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.prints[near] ^ print_) <= RADIUS]


def _indexes(items: pa.Table, size: int) -> list[ItemIndex]:
    """Indexes by shingle size: items of fewer words than ``size`` are one shingle each."""
    words = words_of(items["text"])
    hashes, groups = words.hashes(lower=True), {}
    for item, lo, hi in zip(items["item_id"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
        if hi > lo:
            own = min(size, int(hi - lo))
            ids, shingles = groups.setdefault(own, ([], []))
            ids.append(item)
            shingles.append(window_hashes(hashes[lo:hi], own))
    return [ItemIndex(ids, shingles, own) for own, (ids, shingles) in groups.items()]


@functools.lru_cache(maxsize=2)
def _indexes_from(data: bytes, size: int) -> list[ItemIndex]:
    return _indexes(pa.ipc.open_stream(data).read_all(), size)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, n_words, similarity): the best place of each item in each document that holds it.

    ``benchmark`` has ``item_id`` and ``text``.  A place counts from the document's
    first word and is at least ``least`` similar.  Letters A to Z are compared in
    lower case.  Null and blank texts and items match nothing; repeated rows are
    reported each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        leaks = texts.mapInArrow(_search(sink.getvalue().to_pybytes(), size, least), LEAKS)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(data: bytes, size: int, least: float):
    def search(batches):
        for batch in in_parts(batches):
            words, ids, best = words_of(batch["text"]), batch["id"].to_pylist(), {}
            hashes, doc = words.hashes(lower=True), words.doc_of_word()
            for index in _indexes_from(data, size):
                shingles = window_hashes(hashes, index.size)
                fits = window_starts(words.first, index.size)
                lo = np.searchsorted(index.keys, shingles)
                hit = np.flatnonzero(fits & (index.keys[np.minimum(lo, len(index.keys) - 1)] == shingles))
                count = np.searchsorted(index.keys, shingles[hit], side="right") - lo[hit]
                entry = np.repeat(lo[hit] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
                where = np.repeat(hit, count)
                windows = np.unique(np.stack([doc[where], where - index.at[entry], index.length[entry]]), axis=1)
                for d, start, length in windows.T.tolist():
                    begin, end = max(start, int(words.first[d])), min(start + length, int(words.first[d + 1]) - index.size + 1)
                    window = shingles[begin:end]
                    for item in index.items_near(fingerprint(window)):
                        same = weighted_similarity(window, index.shingles[item])
                        key = (d, index.ids[item])
                        if same >= least and same > best.get(key, (0,))[0]:
                            best[key] = (same, begin - int(words.first[d]), end - begin + index.size - 1)
            rows = [(ids[d], item, start, n, same) for (d, item), (same, start, n) in sorted(best.items(), key=str)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "start", "n_words", "similarity"])

    return search
