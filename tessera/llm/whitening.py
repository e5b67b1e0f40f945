"""Whitening of embeddings along their leading principal components.

Spark adds up exact whole-number sums and products over all vectors; only a matrix
of the vectors' dimensions reaches the driver.  There, spectrum slicing finds the
components: the signs of the pivots of a shifted matrix tell how many eigenvalues lie
above the shift, which isolates each one and afterwards proves its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Entries count in units of one part in 1024, from an origin that keeps common ones above zero.
UNITS, ORIGIN = 1024, 100_000
#: Vectors with entries beyond this are left out like infinite ones; sums of the others are exact.
LARGEST = 32_768.0
#: Rows that are held as numbers at a time.
ROWS = 8_192


# --- eigenvalues on the driver ------------------------------------------------------


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law these are the positive pivots of its factors L D L^T.  Pivots
    are chosen as Bunch and Kaufman do; one of two rows has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    limit, above, k = (1 + 17**0.5) / 8, 0, 0
    while k < len(a):
        below = np.abs(a[k + 1 :, k])
        most = below.max(initial=0.0)
        size = 1
        if most > 0 and abs(a[k, k]) < limit * most:
            r = k + 1 + int(below.argmax())
            others = np.abs(a[k:, r])
            others[r - k] = 0
            if abs(a[k, k]) * others.max() < limit * most**2:
                if abs(a[r, r]) < limit * others.max():
                    size = 2
                to = k + size - 1
                a[[to, r]] = a[[r, to]]
                a[:, [to, r]] = a[:, [r, to]]
        pivot, rest = a[k : k + size, k : k + size], a[k + size :, k : k + size]
        if size == 2 or pivot[0, 0] != 0:
            a[k + size :, k + size :] -= rest @ np.linalg.solve(pivot, rest.T)
        above += 1 if size == 2 else int(pivot[0, 0] > 0)
        k += size
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """The eigenvalue and unit eigenvector that Rayleigh quotient iteration reaches from ``shift``, at right angles to those found."""
    v = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(60):
        v -= found.T @ (found @ v)
        v /= np.linalg.norm(v)
        if step > 2:  # the first steps, at a fixed shift, turn to the eigenvector nearest to it
            shift = v @ matrix @ v
            if np.linalg.norm(matrix @ v - shift * v) <= noise:
                break
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:  # exactly an eigenvalue
            v = np.linalg.solve(matrix - (shift + noise) * np.eye(len(matrix)), v)
    return float(v @ matrix @ v), v


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the ``count`` largest positive eigenvalues, falling.

    An interval with exactly one eigenvalue is halved until the iteration that starts
    inside it ends inside it.  Eigenvalues that are equal to rounding can't be parted;
    any vectors at right angles then stand for them.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-12)
    noise = 8 * np.finfo(float).eps * top
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(count, size) + 1):
        low, high = size * noise, top + noise
        if count_above(matrix, low) < number:
            break  # no spread is left
        above_low, above_high = size, 0
        while True:
            middle = (low + high) / 2
            if above_low == number and above_high == number - 1 or high - low <= noise:
                value, vector = _refined(matrix, middle, vectors, noise)
                if low - noise <= value <= high + noise or high - low <= noise:
                    break
            above = count_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


# --- sums on Spark ------------------------------------------------------------------


def _whole_numbers(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """(rows, their vectors in whole units) for all usable vectors of one length: ``size``, or each that occurs."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = part["vector"]
            entries = pc.fill_null(pc.cast(vectors.values, pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            edge = vectors.offsets.to_numpy()
            bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) <= LARGEST))])
            usable = pc.is_valid(vectors).to_numpy(zero_copy_only=False) & (bad[edge[1:]] == bad[edge[:-1]])
            lengths = np.where(usable, np.diff(edge), 0)
            for length in np.unique(lengths) if size is None else [size]:
                rows = np.flatnonzero(lengths == length)
                if length and len(rows):
                    values = entries[edge[rows][:, None] + np.arange(length)]
                    yield part.take(pa.array(rows)), np.floor(UNITS * values).astype(np.int64) + ORIGIN


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors, their number and their sums."""
    totals: dict[int, np.ndarray] = {}
    for _, x in _whole_numbers(batches):
        totals[x.shape[1]] = totals.get(x.shape[1], 0) + np.concatenate([[len(x)], x.sum(axis=0)])
    for length, sums in totals.items():
        yield pa.RecordBatch.from_pydict({"length": [length], "sums": [sums]}, pa.schema([("length", pa.int32()), ("sums", pa.list_(pa.int64()))]))


def _products(of: Callable[[np.ndarray], np.ndarray], size: int, kind: str):
    """A task's sum of the products of every two columns of ``of(vectors)``, one row for each column."""
    whole = kind == "long"
    schema = pa.schema([("row", pa.int32()), ("sums", pa.list_(pa.int64() if whole else pa.float64()))])

    def rows(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"row": list(range(len(total))), "sums": list(total)}, schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, most = None, 0.0
        for _, x in _whole_numbers(batches, size):
            y = of(x)
            largest = max(1.0, float(np.abs(y).max()) ** 2)
            # Products of doubles are exact up to 2**53, their sums as longs up to 2**63.
            step = max(1, int(2**53 / largest)) if whole else len(y)
            for at in range(0, len(y), step):
                part = y[at : at + step].astype(float)
                product = (part.T @ part).astype(np.int64 if whole else float)
                if total is not None and whole and most + largest * len(part) >= 2**62:
                    yield rows(total)
                    total, most = None, 0.0
                total = product if total is None else total + product
                most += largest * len(part)
        if total is not None:
            yield rows(total)

    return add


def _added(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, width: int, kind: str) -> list[list]:
    """The products of :func:`_products` over all vectors, as a square list."""
    parts = vectors.mapInArrow(_products(of, size, kind), f"row int, sums array<{kind}>")
    cells = parts.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column")
    exact = "decimal(38,0)" if kind == "long" else "double"
    out = [[0] * width for _ in range(width)]
    for row, column, value in cells.agg(F.sum(F.col("value").cast(exact))).collect():
        out[row][column] = int(value) if kind == "long" else value
    return out


@dataclass
class Whitening:
    """Components of a set of vectors.

    ``count`` vectors of ``size`` entries with the exact ``sums``; ``explained``: each
    component's share of the variance; ``identity_error``: how far the covariance of the
    whitened vectors is from the identity, as measured on all of them.
    """

    size: int
    count: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """(``x`` less the nearest whole number to the mean, what is left of the sums after that)."""
        middle = [(2 * s + self.count) // (2 * self.count) for s in self.sums]
        return x - np.array(middle), [s - self.count * m for s, m in zip(self.sums, middle, strict=True)]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        near, left = self.centred(x)
        return (near - np.array(left) / self.count) @ self.axes.T


def _named(df: DataFrame, vector_col: str) -> DataFrame:
    return df.select(F.col(f"`{vector_col}`").alias("vector"))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """The leading components of all usable vectors, or None if there is no such vector.

    Unusable are nulls, vectors with null, infinite or huge entries, empty ones, and
    those not of the commonest length.  Directions without any spread are no components,
    so there may be fewer than asked for.
    """
    column = _named(vectors, vector_col)
    lengths = materialize(column.mapInArrow(_lengths, "length int, sums array<long>"))
    commonest = lengths.groupBy("length").agg(F.sum(F.col("sums")[0]).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if commonest is None:
        return None
    size, n = commonest
    sums = lengths.where(F.col("length") == size).select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    model = Whitening(size, n, [int(v) for _, v in sorted(sums.collect())[1:]], np.zeros((0, size)), [], 0.0)

    products = _added(column, lambda x: model.centred(x)[0], size, size, "long")
    _, left = model.centred(np.zeros((1, size), dtype=np.int64))
    covariance = np.array([[(n * p - a * b) / (n * n) for p, b in zip(row, left, strict=True)] for row, a in zip(products, left, strict=True)])
    values, axes = leading_components(covariance, components)
    if not len(values):
        return model
    model.axes = axes / np.sqrt(values)[:, None]
    model.explained = [float(v) for v in values / np.trace(covariance)]
    again = np.array(_added(column, model.whitened, size, len(values), "double")) / n
    model.identity_error = float(np.abs(again - np.eye(len(values))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """(row, deviation, whitened) for every usable vector.

    ``row`` has all columns of ``vectors``; ``whitened`` has the components in order;
    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of vectors fitted, in units of 1/1024.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")
    source = vectors.select(row, F.col(f"`{vector_col}`").alias("vector"))
    n = model.count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _whole_numbers(batches, model.size):
            near, left = model.centred(x)
            own, cross, rest = (near**2).sum(axis=1).tolist(), (near @ np.array(left)).tolist(), sum(v * v for v in left)
            far = [Decimal(n * n * a - 2 * n * b + rest) for a, b in zip(own, cross, strict=True)]
            white = model.whitened(x)
            edges = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [rows["row"], pa.array(far, pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(edges), pa.array(white.reshape(-1)))], names=["row", "deviation", "whitened"]
            )

    return source.mapInArrow(run, source.select("row", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")).schema)
