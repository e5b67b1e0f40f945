"""A quality classifier learnt from trusted good texts and unlabelled ones.

Bad text has no end of kinds, so no examples of it are needed: the unlabelled texts
are a mixture of good and bad, and the share of good ones is estimated first.  The
model minimises the non-negative unbiased risk: the loss of calling unlabelled
texts bad, less the part that good texts have in it, never below zero, plus the
loss of calling trusted texts good.  Each step of the minimisation adds up the
derivatives over all unlabelled texts on Spark.

The model adds a weight for each range of a text's measures (shares of symbols,
capitals and repeats, word lengths), so scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import release, text_parts
from tessera.llm.words import Words, window_hashes, window_starts, words_of
from tessera.session import materialize

_CLASSES = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b"!", b"?", b".", b",", b"|", b"#*$%&<>", b"@/\\_=+~^", b"\n", b"'\"-:;()[]{}`"]
MEASURES = len(_CLASSES) + 6


def _repeats(doc: np.ndarray, keys: np.ndarray, docs: int) -> np.ndarray:
    """How many of each document's keys it has had before."""
    order = np.lexsort((keys, doc))
    again = (doc[order][1:] == doc[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    return np.bincount(doc[order][1:][again], minlength=docs)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text, from all of it; a part of the texts at a time bounds the memory."""
    return np.concatenate([_measures(texts.slice(at, rows)) for at, rows in text_parts(texts)])


def _measures(texts: pa.Array) -> np.ndarray:
    words: Words = words_of(texts)
    doc, n, hashes = words.doc_of_word(), words.counts, words.hashes()
    lengths = np.diff(np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))]))
    byte_doc = np.repeat(np.arange(len(lengths)), lengths)
    kind = np.full(256, len(_CLASSES), dtype=np.int64)
    for i, members in enumerate(_CLASSES):
        kind[list(members)] = i
    width = len(_CLASSES) + 1
    classes = np.bincount(byte_doc * width + kind[words.data], minlength=len(lengths) * width).reshape(-1, width)[:, :-1]
    size = words.end - words.start
    chars, some = np.maximum(np.bincount(doc, weights=size, minlength=len(n)), 1), np.maximum(n, 1)
    fits = window_starts(words.first, 3)
    letters = np.maximum(classes[:, :2].sum(axis=1) + classes[:, 3], 1)
    columns = [
        np.log1p(n),
        chars / some,
        _repeats(doc, hashes, len(n)) / some,
        _repeats(doc[: len(fits)][fits], window_hashes(hashes, 3)[fits], len(n)) / some,
        np.bincount(doc, weights=(size > 20), minlength=len(n)) / some,
        classes[:, 0] / letters,
    ]
    return np.column_stack([classes / chars[:, None], *columns]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Edges of the ranges of each measure, and a weight for each range."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        at = _ranges(rows, self.edges)
        return 1 / (1 + np.exp(-(self.weights[np.arange(at.shape[1]), at].sum(axis=1) + self.bias)))


def _ranges(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, rows[:, i], side="left") for i, e in enumerate(edges)])


def estimate_prior(cuts: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray, n_trusted: int, n_unlabelled: int) -> float:
    """Share of good texts among the unlabelled ones, from the shares of both that score above each of ``cuts``.

    Above any score, the unlabelled texts hold at least their good part, so the
    smallest ratio of the two shares bounds it; the margin keeps thin tails out.
    """
    margin = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(n_trusted) + 1 / np.sqrt(n_unlabelled))
    return float(np.clip(np.min((unlabelled + margin) / np.maximum(trusted, 1e-9)) - margin, 0.01, 0.99))


def _columns(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A column for each range of each measure, one where a text lies in it, and a last one of ones."""
    at, width = _ranges(rows, edges), edges.shape[1] + 1
    out = np.zeros((len(rows), at.shape[1] * width + 1))
    out[np.arange(len(rows))[:, None], at + np.arange(at.shape[1]) * width] = 1
    out[:, -1] = 1
    return out


def _bad_loss(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Sums over texts of the loss of calling them bad, with its first and second derivatives, in one row."""
    f = x @ w
    p = 1 / (1 + np.exp(-f))
    return np.concatenate([[len(x), np.logaddexp(0, f).sum()], p @ x, ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


class _Unlabelled:
    """The measures of all unlabelled texts, of which only sums reach the driver."""

    def __init__(self, measured: DataFrame, ranges: int):
        self.rows = measured.select("m")
        shares = [i / ranges for i in range(1, ranges)]
        # A group for each measure, so that their summaries do not all meet in one task.
        values = self.rows.select(F.posexplode("m").alias("measure", "value")).groupBy("measure")
        found = sorted(values.agg(F.percentile_approx("value", shares, 1_000).alias("edges")).collect())
        self.edges = np.array([r.edges for r in found], dtype=np.float32)

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all texts of ``of(columns)``, a row of numbers."""
        edges = self.edges

        def add(batches):
            total = 0
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    part = batch["m"].slice(at, 4096).flatten().to_numpy().reshape(-1, MEASURES)
                    total = total + of(_columns(part, edges))
            if not np.isscalar(total):
                yield pa.record_batch({"v": pa.array([total], pa.list_(pa.float64()))})

        sums = self.rows.mapInArrow(add, "v array<double>").select(F.posexplode("v").alias("place", "value"))
        return np.array([v for _, v in sorted(sums.groupBy("place").agg(F.sum("value")).collect())])


def _minimise(evaluate: Callable, size: int, ridge: float = 0.03, passes: int = 25) -> np.ndarray:
    """Newton's method on ``evaluate(w)``: (loss, gradient, second derivatives, whether ``w`` is allowed)."""
    best, w, step = (np.inf, np.zeros(size)), np.zeros(size), np.zeros(size)
    for _ in range(passes):
        loss, gradient, curvature, allowed = evaluate(w)
        loss += ridge / 2 * w @ w
        if not allowed or loss > best[0] + 1e-9:  # too far: half the way
            step = step / 2
            w = best[1] + step
            if np.abs(step).max() < 1e-3:
                break
            continue
        done = best[0] - loss < 1e-6
        best = (loss, w)
        if done:
            break
        step = -np.linalg.solve(curvature + ridge * np.eye(size), gradient + ridge * w)
        w = w + step
    return best[1]


def fit(trusted: np.ndarray, unlabelled: _Unlabelled) -> QualityModel:
    """Model from the measures of trusted good texts and of all unlabelled ones."""
    good, size = _columns(trusted, unlabelled.edges), MEASURES * (unlabelled.edges.shape[1] + 1) + 1

    def losses(w: np.ndarray):
        """Mean losses of calling the trusted and the unlabelled texts bad, with their derivatives."""
        for sums in (_bad_loss(good, w), unlabelled.total(lambda x: _bad_loss(x, w))):
            mean = sums / sums[0]
            yield mean[1], mean[2 : 2 + size], mean[2 + size :].reshape(size, size)

    centre = good.mean(axis=0)

    def apart(w: np.ndarray):
        (a, da, dda), (b, db, ddb) = losses(w)
        return a - centre @ w + b, da - centre + db, dda + ddb, True

    # Trusted against unlabelled first: the order of these scores gives the prior.
    first = _minimise(apart, size)
    scores = good @ first
    cuts = np.quantile(scores, np.linspace(0.02, 0.9, 45))
    above = lambda x, w=first: np.append((x @ w > cuts[:, None]).sum(axis=1), len(x)).astype(float)
    counts = unlabelled.total(above)
    prior = estimate_prior(cuts, above(good)[:-1] / len(good), counts[:-1] / counts[-1], len(good), int(counts[-1]))

    def risk(w: np.ndarray):
        (a, _, _), (b, db, ddb) = losses(w)
        # The risk of bad texts, b - prior * a, may not fall below zero: the model would learn single texts by heart.
        return b - prior * centre @ w, db - prior * centre, ddb, b >= prior * a

    w = _minimise(risk, size)
    return QualityModel(unlabelled.edges, w[:-1].reshape(MEASURES, -1), float(w[-1]), prior)


def fit_quality_model(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000, ranges: int = 8) -> QualityModel | None:
    """Model from ``trusted`` (ids of good texts) and all texts of ``docs``, which count as unlabelled.

    At most ``sample`` trusted texts are used, chosen by a hash of the id; ranges, prior
    and risk come from every text.  None if no trusted id has a text.
    """

    def measure(texts: pa.Array) -> pa.Array:
        try:
            return pa.FixedSizeListArray.from_arrays(pa.array(measures(texts).reshape(-1)), MEASURES).cast(pa.list_(pa.float32()))
        finally:
            release()

    text = F.col(f"`{text_col}`").cast("string")
    measured = materialize(docs.select(F.col(f"`{id_col}`").alias("id"), F.arrow_udf(measure, "array<float>")(text).alias("m")))
    ids = trusted.select(F.col(trusted.columns[0]).alias("id")).join(measured.select("id"), "id", "left_semi").distinct()
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(sample)  # at most ``sample`` ids, so small enough to broadcast
    good = measured.join(F.broadcast(chosen), "id", "left_semi").dropDuplicates(["id"]).select("m").toArrow()["m"].combine_chunks()
    good = good.flatten().to_numpy().reshape(-1, MEASURES)
    return fit(good, _Unlabelled(measured, ranges)) if len(good) else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """(document, score): every input row as a struct, and the probability that its whole text is good.

    A null text is scored as an empty one.  Without a model every score is 0.5.
    """

    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    if model is None:
        return docs.select(document, F.lit(0.5).alias("score"))

    def score(texts: pa.Array) -> pa.Array:
        try:
            return pa.array(model.score(measures(texts)).astype(np.float64))
        finally:
            release()

    # Only the text goes to Python and only the score comes back.
    return docs.select(document, F.arrow_udf(score, "double")(F.col(f"`{text_col}`").cast("string")).alias("score"))
