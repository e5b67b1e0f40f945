"""Whitening of embeddings."""

from __future__ import annotations

import numpy as np

from tessera.llm.queries import whitened_embeddings
from tessera.llm.whitening import count_above, fit_whitening, leading_components, whiten


def test_components_equal_a_full_decomposition():
    random = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        half = random.standard_normal((size, size + 3)) * random.uniform(0.1, 30, (size, 1))
        matrix = half @ half.T
        exact = np.linalg.eigvalsh(matrix)[::-1]
        assert all(count_above(matrix, (a + b) / 2) == i + 1 for i, (a, b) in enumerate(zip(exact, exact[1:])))
        values, vectors = leading_components(matrix, 8)
        assert np.allclose(values, exact[:8], rtol=1e-11)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10 * exact[0])


def test_close_equal_and_missing_eigenvalues():
    q, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((6, 6)))
    for spectrum in ([5, 5 - 1e-9, 5 - 2e-9, 1, 1e-3, 0], [2, 2, 2, 1, 1, 0], [0] * 6):
        matrix = (q * np.array(spectrum, dtype=float)) @ q.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_components(matrix, 6)
        assert np.allclose(values, [v for v in spectrum if v], atol=1e-13)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_equals_plain_numpy(spark, sf001):
    found = whitened_embeddings(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    x = np.floor(1024 * np.stack(table.embedding).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    white = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[table.vec_id].to_numpy()
    got *= np.sign((got * white).sum(axis=0))
    assert np.allclose(got, white, atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:8] / values.sum(), rtol=1e-10)
    far = ((n * x - sums) ** 2).sum(axis=1)
    assert dict(zip(found.vec_id, found.deviation)) == dict(zip(table.vec_id, far))


def test_unusable_vectors_and_odd_tables(spark):
    rows = [(1, [0.0, 1.0], "a"), (2, [2.0, 1.0], "b"), (2, [2.0, 1.0], "b"), (None, [4.0, 1.0], "c")]
    unusable = [(3, None, "d"), (4, [1.0, None], "e"), (5, [float("nan"), 1.0], "f"), (6, [float("inf"), 1.0], "g"), (7, [], "h"), (8, [1.0, 2.0, 3.0], "i"), (9, [1e30, 0.0], "j")]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, vector string")
    model = fit_whitening(table)
    assert (model.size, model.count, len(model.explained)) == (2, 4, 1)  # all vary along one direction only
    found = whiten(table, model).collect()
    assert sorted((r.row.vector, round(abs(r.whitened[0]), 9), int(r.deviation)) for r in found) == [
        ("a", round(2**0.5, 9), (4 * 2048) ** 2), ("b", 0, 0), ("b", 0, 0), ("c", round(2**0.5, 9), (4 * 2048) ** 2),
    ]
    assert fit_whitening(table.where("vec_id = 3")) is None and fit_whitening(table.limit(0)) is None
    same = table.where("vec_id = 2")
    assert [list(r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [[], []]
