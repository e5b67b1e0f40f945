"""Bounds on the memory of Python tasks.

Spark keeps its Python processes between tasks.  What a task has used must go back
to the system at its end, or it adds up with the needs of every later stage.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; working arrays take some fifty times as much.
PART_BYTES = 1 << 20


def release() -> None:
    """Give freed memory back to the system, where the C library offers that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(function: Callable) -> Callable:
    """``function``, for a group of rows, that releases memory when it has returned."""

    @functools.wraps(function)
    def run(*args):
        try:
            return function(*args)
        finally:
            release()

    run.__signature__ = inspect.signature(function)  # Spark counts the parameters
    return run


def text_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> list[tuple[int, int]]:
    """(first row, rows) of runs of texts with about ``part_bytes`` each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(ends // part_bytes)) + 1).tolist(), len(texts)]
    return [(lo, hi - lo) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]


def in_parts(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of bounded text; memory is released at the end."""
    try:
        for batch in batches:
            for at, rows in text_parts(batch[text_col]):
                yield batch.slice(at, rows)
    finally:
        release()
