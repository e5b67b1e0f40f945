"""Removal of passages that an earlier document already has.

A passage is a window of ``window`` consecutive words.  Hashing every window of a
corpus would shuffle several times its size, so short anchors are hashed first,
and only at the positions of a *difference cover*: a set of residues modulo a
period in which every residue is a difference of two members.  For any two
positions there is then a shift below the period that takes both to cover
positions, so two equal windows always share an anchor at the same place in the
window.  Only where an anchor occurs in several documents are whole windows
hashed (the match is extended to full length) and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as B
from tessera.llm.memory import releasing
from tessera.llm.words import Words, window_hashes, window_starts, words_of

#: Perfect difference sets: every residue of the period is a difference of two members.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}


def _period(window: int) -> int:
    """The longest period that leaves anchors of at least 20 words, or else of a third of the window."""
    return next((p for p in (31, 13, 7) if window - p + 1 >= min(20, window / 3)), 1)


class _Block:
    """Words, anchors and, where anchors are shared, whole windows of a block of documents."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.period = window, _period(window)
        self.words: Words = words_of(table["text"])
        self.hashes = self.words.hashes()
        self.ids = table["id"].to_numpy()
        doc = self.words.doc_of_word()
        first = self.words.first
        self.word_id = self.ids[doc]
        in_doc = np.arange(len(doc)) - first[:-1][doc]
        size = window - self.period + 1
        fits = window_starts(first, size)
        cover = np.zeros(self.period, dtype=bool)
        cover[list(COVERS.get(self.period, (0,)))] = True
        long_enough = self.words.counts >= window
        n = len(fits)
        self.at = np.flatnonzero(fits & cover[in_doc[:n] % self.period] & long_enough[doc[:n]])
        self.anchors = window_hashes(self.hashes, size)[self.at]

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and 1 or 2 for those in one or in several documents of the block."""
        order, starts, _ = B.grouped(self.anchors)
        ids = self.word_id[self.at][order]
        if not len(starts):
            return self.anchors, np.zeros(0, np.uint8)
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        return self.anchors[order][starts], several.astype(np.uint8) + np.uint8(1)

    def extend(self, shared: np.ndarray) -> None:
        """Hash the whole windows that hold an anchor of several documents."""
        order, starts, counts = B.grouped(self.anchors)
        at = self.at[order][np.repeat(shared.astype(bool), counts)]
        fits = window_starts(self.words.first, self.window)
        near = np.zeros(len(self.hashes) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(at - self.period + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        self.starts = np.flatnonzero((np.cumsum(near)[: len(fits)] > 0) & fits)
        self.windows = window_hashes(self.hashes, self.window)[self.starts]

    def window_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows and the smallest id in the block that has each."""
        order, starts, _ = B.grouped(self.windows)
        if not len(starts):
            return self.windows, np.zeros(0, np.int64)
        return self.windows[order][starts], np.minimum.reduceat(self.word_id[self.starts][order], starts)

    def removed(self, least: np.ndarray) -> np.ndarray:
        """Whether each word lies in a window that a document with a smaller id has."""
        order, starts, counts = B.grouped(self.windows)
        at = self.starts[order]
        at = at[np.repeat(least, counts) < self.word_id[at]]
        cover = np.zeros(len(self.hashes) + 1, dtype=np.int32)
        cover[at] += 1
        cover[at + self.window] -= 1
        return np.cumsum(cover)[:-1] > 0


def _one_or_several(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """1 or 2 for each key, for one or for several documents, from such values of several blocks."""
    return np.minimum(np.add.reduceat(values.astype(np.int64), starts), 2)


def _cut(table: pa.Table, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each of them."""
    offsets = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.binary_length(table["text"]), 0).to_numpy())])
    doc = words.doc_of_word()
    until = np.append(words.start[1:], offsets[-1])
    until = np.minimum(until, offsets[1:][doc])
    size = until - words.start
    gone = np.bincount(doc[removed], weights=size[removed], minlength=table.num_rows).astype(np.int64)
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(edge, words.start[removed], 1)
    np.add.at(edge, until[removed], -1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    return B.string_array(words.data[keep], np.diff(offsets) - gone, table["text"].is_null().combine_chunks())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, block_bytes: int = 8 << 20) -> DataFrame:
    """Documents without the passages that a document with a smaller id also has.

    A word goes when any window of ``window`` words around it also starts in a
    document with a smaller id; all windows are judged on the input.  Returns
    ``document`` (the input's columns, with the shortened text), ``n_words`` and
    ``n_removed``, a row for each input row.

    A null text stays null and has no words.  Repeats inside one document, and
    between rows of equal id, stay.  A null id counts as the largest.  Texts of
    fewer than ``window`` words are never changed.
    """
    blocks, n = B.in_blocks(docs, id_col, text_col, block_bytes)

    @releasing
    def ask_anchors(key, table):
        return B.request_rows(key[0].as_py(), *_Block(table, window).anchor_keys(), n)

    @releasing
    def ask_windows(key, table, shared):
        block = _Block(table, window)
        block.extend(B.answers(shared, np.uint8))
        return B.request_rows(key[0].as_py(), *block.window_keys(), n)

    @releasing
    def finish(key, table, told):
        block = _Block(table, window)
        told = told.sort_by("step")
        steps = told["step"].to_numpy()
        block.extend(B.answers(told.filter(pa.array(steps == 1)), np.uint8))
        removed = block.removed(B.answers(told.filter(pa.array(steps == 2)), np.int64))
        n_removed = np.bincount(block.words.doc_of_word()[removed], minlength=table.num_rows)
        text = _cut(table, block.words, removed)
        return pa.table([table["rest"], text, pa.array(block.words.counts, pa.int64()), pa.array(n_removed, pa.int64())], names=["rest", "text", "n_words", "n_removed"])

    by_block = blocks.groupBy("block")
    shared = B.combine(by_block.applyInArrow(ask_anchors, B.REQUEST), n, np.uint8, lambda v, at: _one_or_several(v, at) > 1, _one_or_several)
    least = B.combine(by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, B.REQUEST), n, np.int64, np.minimum.reduceat)
    told = shared.withColumn("step", F.lit(1)).unionByName(least.withColumn("step", F.lit(2)))
    rest = blocks.schema["rest"].dataType.simpleString()
    out = by_block.cogroup(told.groupBy("block")).applyInArrow(finish, f"rest {rest}, text string, n_words long, n_removed long")
    return out.select(B.with_text(docs, text_col).alias("document"), "n_words", "n_removed")
