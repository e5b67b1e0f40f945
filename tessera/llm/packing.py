"""Packing of tokenized documents into training sequences of bounded size.

Each document becomes its token ids and an end mark; only documents longer than a
sequence are cut.  A piece takes from a sequence's three capacities: tokens,
documents and attention cost (the sum of squared lengths when documents do not
attend to each other).  Pieces are placed largest first, each into the open
sequence that it leaves with the smallest weighted residual norm, among those
where it fits every capacity.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import in_parts, releasing
from tessera.llm.word_memo import WordMemo, gather
from tessera.llm.words import words_of
from tessera.session import materialize

#: Pieces packed together.  A group leaves at most about one sequence partly filled.
GROUP_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@functools.cache
def _memo(tokenizer_path: str) -> WordMemo:
    """Token ids of words; kept by a Python worker between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return WordMemo(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], limit=1_000_000)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document, with the place and a checksum of their ids.

    The tokenizer must treat words that white space parts one by one.  A null text
    is an empty one, of which only the end mark remains.
    """

    def pieces(batches):
        memo = _memo(tokenizer_path)
        for batch in in_parts(batches):
            words = words_of(batch["text"])
            slots = memo.slots_of(words)
            size = memo.offsets[slots + 1] - memo.offsets[slots]
            ids = gather(memo.values, memo.offsets[slots], size).astype("<u4")
            edge = np.concatenate([[0], np.cumsum(size)])[words.first]
            rows = []
            for doc, lo, hi in zip(batch["id"].to_pylist(), edge[:-1], edge[1:], strict=True):
                own = np.append(ids[lo:hi], np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(own), max_tokens)):
                    part = own[at : at + max_tokens]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float]) -> np.ndarray:
    """The bin of each item, for lengths in descending order.

    Capacities and weights are for tokens, documents and attention cost.  An item
    that alone exceeds a capacity still gets a bin of its own.
    """
    size = np.array(capacity, dtype=np.float64)
    weight = np.array(weights, dtype=np.float64)[:, None]
    items = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / size[:, None]
    least = items[:, -1:] if len(lengths) else items  # no later item is smaller
    left, names, used = np.empty((3, 64)), np.empty(64, np.int64), 0
    out, bins, slack = np.empty(len(lengths), np.int64), 0, 1e-12
    for i in range(len(lengths)):
        item = items[:, i : i + 1]
        after = left[:, :used] - item
        norm = np.where((after >= -slack).all(axis=0), (weight * after * after).sum(axis=0), np.inf)
        at = int(norm.argmin()) if used else -1
        if at < 0 or norm[at] == np.inf:
            if used == left.shape[1]:
                left, names = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([names, np.empty_like(names)])
            at, used, bins = used, used + 1, bins + 1
            left[:, at], names[at] = 1.0, bins - 1
        left[:, at] -= item[:, 0]
        out[i] = names[at]
        if (left[:, at] < least[:, 0] - slack).any():  # full: the last open bin takes its place
            used -= 1
            left[:, at], names[at] = left[:, used], names[used]
    return out


def pack(pieces: DataFrame, max_tokens: int, max_documents: int | None = None, max_attention: int | None = None, weights=(1.0, 0.01, 0.01)) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    Without a limit of its own, a sequence may hold any number of documents and
    any attention cost that its tokens allow.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    @releasing
    def place(key, table):
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        length = table["length"].to_numpy()
        bins = best_fit(length, capacity, weights)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        new = np.diff(bins[order], prepend=-1) != 0
        offset = np.empty(len(length), np.int64)
        offset[order] = before - before[new][np.cumsum(new) - 1]
        table = table.drop_columns("pack")
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offset))

    # The row's number spreads equal rows; ``pieces`` must be saved, so that it stays the same.
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1, max_documents: int | None = None, max_attention: int | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``max_tokens`` tokens.

    An empty or null text takes one token, its end mark.  Repeated rows are packed
    each; a null id stays null.
    """
    return pack(materialize(token_pieces(docs, tokenizer_path, max_tokens, end_id)), max_tokens, max_documents, max_attention)
