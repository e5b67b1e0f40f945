"""Held-out accuracy of the classifier, which sees no bad example."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.quality_model import estimate_prior, fit_quality_model, score_quality


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(0)
    trusted, mixed = rng.normal(3, 1, 8000), np.concatenate([rng.normal(3, 1, 6000), rng.normal(-3, 1, 2000)])
    cuts = np.quantile(trusted, np.linspace(0.02, 0.9, 45))
    above = lambda x: (x > cuts[:, None]).mean(axis=1)
    assert estimate_prior(cuts, above(trusted), above(mixed), len(trusted), len(mixed)) == pytest.approx(0.75, abs=0.03)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = fit_quality_model(docs, labels.where("quality = 1 and doc_id % 4 != 0").select("doc_id"))
    held = score_quality(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model)
    got = {r.quality: r["avg(right)"] for r in held.selectExpr("document.quality", "double((score >= 0.7) = (document.quality = 1)) right").groupBy("quality").avg("right").collect()}
    assert got[1] > 0.98 and got[0] > 0.9


def test_every_unlabelled_text_counts(spark):
    """Made-up texts, three in ten of them junk; few trusted ones are used, but all others."""
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdeimnorst"), rng.integers(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.integers(30, 80))).capitalize() + "."
    rows = [(i, "#$% | " * int(rng.integers(5, 40)) if i % 10 < 3 else good()) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_quality_model(docs, docs.where("doc_id % 10 = 5").select("doc_id"), sample=200)
    assert model.prior == pytest.approx(0.7, abs=0.1)
    wrong = score_quality(docs, model).where("(score >= 0.5) = (document.doc_id % 10 < 3)").count()
    assert wrong < 30


def test_no_trusted_texts_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "", 5.0)], "doc_id long, text string, score double")
    model = fit_quality_model(docs, docs.select("doc_id").limit(0))
    assert model is None
    assert [(r.document.score, r.score) for r in score_quality(docs, model).collect()] == [(5.0, 0.5)] * 2
    one = fit_quality_model(docs, docs.select("doc_id"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, one).collect())
