"""Key lookups between blocks of documents.

Several operators must learn something about a hashed key (an anchor, an n-gram,
a shingle) from all documents that hold it, and bring the answer back.  Sending
one row per occurrence would shuffle more than the texts themselves.  Here the
documents are grouped once into blocks of bounded size.  Each block asks about
its *distinct* keys, sorted and packed into one binary value per key range
("bucket"); the bucket combines what all blocks said about a key and answers with
one value per key, in the order asked, so that keys never travel back.

A key held by a third of all documents costs one entry per block, not one per
document.  Every step is a function of its group alone: a lost task can run again
and gives the same rows.

A block never sends more than ``FAN`` rows.  With more blocks than that, what ``FAN``
of them ask about one range is merged first, and the merged requests are split into
narrower ranges in a further exchange, and so on.  So the work per block stays the
same however many blocks there are, and so does the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import releasing

REQUEST = "bucket long, block int, keys binary, vals binary"
ANSWER = "block int, bucket long, vals binary"
_REQUEST = pa.schema([("bucket", pa.int64()), ("block", pa.int32()), ("keys", pa.binary()), ("vals", pa.binary())])
_ANSWER = pa.schema([("block", pa.int32()), ("bucket", pa.int64()), ("vals", pa.binary())])

#: Most key ranges that one block asks, and most blocks that one group of requests holds.
FAN = 256

#: The id that a document without one is given: it comes after all others.
NO_ID = np.iinfo(np.int64).max


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Documents as (block, id, text, rest) and the number of blocks, each of about ``block_bytes`` of text.

    ``rest`` holds the other columns, and the id as it was, whatever their names are.
    Rows without an id, or of one id, are spread over all blocks by their texts.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    return docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"),
    ), blocks


def with_text(docs: DataFrame, text_col: str, text="text"):
    """Struct of the columns of ``docs``, in their order, from ``rest`` and a new text."""
    return F.struct(*[F.col(text).alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array by significance, so that shuffle compression removes high zero bytes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(dtype)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, counts): a stable order that brings equal keys together, and the runs of equal keys in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


def request_rows(block: int, keys: np.ndarray, values: np.ndarray, blocks: int, fan: int = FAN, within: tuple[int, int] = (0, 0)) -> pa.Table:
    """One row per key range for a block's distinct, ascending ``keys`` and what it says about each.

    ``blocks`` is the number of blocks that ask.  ``within`` is (level, bucket) of the
    range that holds all keys, when it is to be split further.
    """
    level, bucket = within
    place = keys >> np.uint64(32)
    for _ in range(level):
        place = place * np.uint64(fan) & np.uint64(0xFFFF_FFFF)
    ranges = min(blocks, fan)
    edge = np.searchsorted(place * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    spans = [(b, int(lo), int(hi)) for b, (lo, hi) in enumerate(zip(edge[:-1], edge[1:], strict=True)) if hi > lo]
    steps = np.diff(keys, prepend=np.uint64(0))
    packed = []
    for _, lo, hi in spans:
        part = steps[lo:hi].copy()
        part[0] = keys[lo]
        packed.append(pack(part))
    return pa.table(
        [
            pa.array([bucket * fan + b for b, _, _ in spans], pa.int64()),
            pa.array([block] * len(spans), pa.int32()),
            pa.array(packed, pa.binary()),
            pa.array([pack(values[lo:hi]) for _, lo, hi in spans], pa.binary()),
        ],
        schema=_REQUEST,
    )


class _Requests:
    """What several blocks ask about one key range, brought together by key."""

    def __init__(self, table: pa.Table):
        self.table = table
        keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        self.ends = np.cumsum([len(k) for k in keys])
        self.keys = np.concatenate(keys)
        self.order, self.starts, self.counts = grouped(self.keys)

    def distinct(self) -> np.ndarray:
        return self.keys[self.order][self.starts]

    def combined(self, dtype, how: Callable) -> np.ndarray:
        """One value per distinct key."""
        values = np.concatenate([unpack(x, dtype) for x in self.table["vals"].to_pylist()])
        return how(values[self.order], self.starts).astype(dtype)

    def reply(self, told: np.ndarray) -> pa.Table:
        """Each block's answers, from one value per distinct key."""
        out = np.empty(len(self.order), dtype=told.dtype)
        out[self.order] = np.repeat(told, self.counts)
        parts = np.split(out, self.ends[:-1])
        return pa.table([self.table["block"], self.table["bucket"], pa.array([pack(p) for p in parts], pa.binary())], schema=_ANSWER)


def combine(requests: DataFrame, blocks: int, dtype, how: Callable, merge: Callable | None = None, fan: int = FAN, level: int = 0) -> DataFrame:
    """Answers to the ``requests`` of ``blocks`` blocks.

    ``how(values, starts)`` gets what blocks said, ordered by key, and where each
    key begins; it returns one value per key.  ``merge`` does the same for a part of the
    blocks, whose result is then combined with that of others; it is ``how`` if not given.
    """
    if blocks <= fan:

        @releasing
        def answer(table: pa.Table) -> pa.Table:
            asked = _Requests(table)
            return asked.reply(asked.combined(dtype, how))

        return requests.groupBy("bucket").applyInArrow(answer, ANSWER)

    @releasing
    def ask(key, table):
        asked = _Requests(table)
        return request_rows(key[1].as_py(), asked.distinct(), asked.combined(dtype, merge or how), sets, fan, (level + 1, key[0].as_py()))

    @releasing
    def pass_on(key, table, told):
        return _Requests(table).reply(answers(told, dtype))

    sets = math.ceil(blocks / fan)
    by_set = requests.withColumn("set", F.expr(f"int(block div {fan})")).groupBy("bucket", "set")
    told = combine(by_set.applyInArrow(ask, REQUEST), sets, dtype, how, merge, fan, level + 1)
    told = told.withColumn("range", F.expr(f"bucket div {fan}"))
    return by_set.cogroup(told.groupBy("range", "block")).applyInArrow(pass_on, ANSWER)


def answers(table: pa.Table, dtype) -> np.ndarray:
    """The answers a block received, in the order of the keys it asked about."""
    if not table.num_rows:
        return np.zeros(0, dtype=dtype)
    rows = sorted(zip(table["bucket"].to_pylist(), table["vals"].to_pylist(), strict=True))
    return np.concatenate([unpack(x, dtype) for _, x in rows])


def string_array(data: np.ndarray, lengths: Iterable[int], nulls: pa.Array | None = None) -> pa.Array:
    """A string column from its bytes and the length of each value."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(lengths, dtype=np.int64))]).astype(np.int64)
    out = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    if nulls is not None and nulls.true_count:
        out = pc.if_else(nulls, pa.scalar(None, pa.large_string()), out)
    return out.cast(pa.string())
