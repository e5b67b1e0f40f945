"""Backoff scores against a plain version that counts the other documents anew."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tessera.llm.language_model import score_fluency


def test_equals_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", "A", "b a", *(" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 60))) for _ in range(40)), "new words only"]
    docs = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(d[i : i + n]) for n in (1, 2, 3) for i in range(len(d) - n + 1)) for d in docs]
    every = sum(grams, Counter())

    def score(d, own):
        seen, total, out = every - own, max(1, sum(map(len, docs)) - len(d)), 0.0
        for i in range(len(d)):
            longest = min(2, i)
            for n in range(longest, -1, -1):
                if seen[tuple(d[i - n : i + 1])] or not n:
                    context = seen[tuple(d[i - n : i])] if n else total
                    out += math.log(max(seen[tuple(d[i - n : i + 1])], 0.5) / context) + (longest - n) * math.log(0.4)
                    break
        return out

    got = {r.id: r for r in score_fluency(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_bytes=500).collect()}
    for i, (d, own) in enumerate(zip(docs, grams, strict=True)):
        assert got[i].n_words == len(d) and got[i].log_score == pytest.approx(score(d, own)), i
    assert got[0].mean_log_score is None


def test_empty_table(spark):
    assert score_fluency(spark.createDataFrame([], "doc_id long, text string")).collect() == []
