"""Fluency of documents under an n-gram model of the corpus itself, by stupid backoff.

The score of a word is the share of its context's occurrences that it follows.
Where the n-gram was never seen, the next shorter context counts, times a fixed
factor.  A document is scored with the counts of all *other* documents, or else
each would vouch for itself.

Count tables are spread by the hash of the n-gram.  Documents are joined to them
in blocks, which ask for each of their distinct n-grams once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as B
from tessera.llm.memory import releasing
from tessera.llm.words import mix, window_hashes, window_starts, words_of


def _key_bits(blocks: int) -> int:
    """Bits kept of each hash: enough that about one n-gram in a million shares its key, however many there are."""
    return min(64, max(48, 40 + blocks.bit_length()))


class _Block:
    """N-grams of a block of documents by order, as keys and places."""

    def __init__(self, table: pa.Table, order: int, key_bits: int):
        self.words, self.order = words_of(table["text"]), order
        mask = np.uint64((1 << 64) - (1 << 64 - key_bits))
        hashes = self.words.hashes(lower=True)
        self.doc = self.words.doc_of_word()
        self.at, self.found = [], []
        for n in range(1, order + 1):
            fits = window_starts(self.words.first, n)
            self.at.append(np.flatnonzero(fits))
            self.found.append(np.maximum(mix(window_hashes(hashes, n)[fits] + np.uint64(n)) & mask, np.uint64(1 << 16)))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams and their counts; key 0 stands for all words."""
        order, starts, counts = B.grouped(every := np.concatenate(self.found))
        return np.append(np.uint64(0), every[order][starts]), np.append(len(self.doc), counts).astype(np.uint64)

    def scores(self, told: np.ndarray, factor: float) -> np.ndarray:
        """Sum of the log scores of each document's words."""
        every = np.concatenate(self.found)
        order, _, counts = B.grouped(every)
        seen = np.empty(len(every), dtype=np.int64)
        seen[order] = np.repeat(told[1:].astype(np.int64), counts)
        own_key = mix(every + np.concatenate([self.doc[at] for at in self.at]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order, _, counts = B.grouped(own_key)
        seen[order] -= np.repeat(counts, counts)
        size = self.words.counts
        others = np.maximum(int(told[0]) - size, 1)[self.doc] if len(told) else np.zeros(0)
        parts = np.split(seen, np.cumsum([len(a) for a in self.at])[:-1])
        by_word = np.zeros((self.order, len(self.doc)), dtype=np.int64)  # count of the n-gram that begins at each word
        for n, (at, count) in enumerate(zip(self.at, parts, strict=True)):
            by_word[n, at] = count
        in_doc = np.arange(len(self.doc)) - self.words.first[:-1][self.doc]
        # An unseen word scores as if seen half a time.
        score = np.log(np.maximum(by_word[0], 0.5) / others) + (self.order - 1) * np.log(factor)
        score -= np.maximum(self.order - 1 - in_doc, 0) * np.log(factor)  # contexts that do not exist are not backed off from
        for n in range(1, self.order):
            last = np.flatnonzero(in_doc >= n)
            whole, context = by_word[n, last - n], by_word[n - 1, last - n]
            better = whole > 0
            last = last[better]
            backed_off = np.minimum(self.order - 1, in_doc[last]) - n
            score[last] = np.log(whole[better] / context[better]) + backed_off * np.log(factor)
        return np.bincount(self.doc, weights=score, minlength=len(size))


def score_fluency(docs: DataFrame, order: int = 3, factor: float = 0.4, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """(id, n_words, log_score, mean_log_score) of every document; a higher mean is more fluent.

    Natural logarithms, summed over all words of the whole text, with A to Z in
    lower case.  A text without words has the sum 0 and no mean.  Rows of equal id
    count as separate documents.
    """
    blocks, n = B.in_blocks(docs.select(id_col, text_col), id_col, text_col, block_bytes)
    by_block, key_bits = blocks.groupBy("block"), _key_bits(n)

    @releasing
    def ask(key, table):
        return B.request_rows(key[0].as_py(), *_Block(table, order, key_bits).keys(), n)

    @releasing
    def finish(key, table, counts):
        block = _Block(table, order, key_bits)
        total = block.scores(B.answers(counts, np.uint64), factor)
        return pa.table([table["id"], pa.array(block.words.counts, pa.int64()), pa.array(total)], names=["id", "n_words", "log_score"])

    counts = B.combine(by_block.applyInArrow(ask, B.REQUEST), n, np.uint64, np.add.reduceat)
    out = by_block.cogroup(counts.groupBy("block")).applyInArrow(finish, "id long, n_words long, log_score double")
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return out.select(F.nullif(F.col("id"), F.lit(int(B.NO_ID))).alias("id"), "n_words", "log_score", mean.alias("mean_log_score"))
