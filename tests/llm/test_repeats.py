"""Passage removal against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.repeats import COVERS, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("period", COVERS)
def test_covers_have_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("window", [50, 8])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "é", "das", "x y", "🙂", *(f"w{i}" for i in range(300))]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([window - 1, window, window + 1, 3 * window]))] for _ in range(6)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, " ".join(passages[3])), (5, " ".join(passages[3]))]
    for doc_id in range(6, 60):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randrange(80))]
        rows.append((doc_id, "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)))
    docs = spark.createDataFrame([(i, t, "b", i) for i, t in rows], "doc_id long, text string, block string, n_words long")
    got = remove_repeats(docs, window=window, block_bytes=2000).collect()
    assert all(tuple(r.document.asDict()) == ("doc_id", "text", "block", "n_words") for r in got)
    assert sorted((r.document.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.document.text or ""))) for r in got) == brute_force(rows, window)


def test_null_id_and_empty_table(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, words), (3, words)], "doc_id long, text string")
    assert {(r.document.doc_id, r.n_removed) for r in remove_repeats(docs).collect()} == {(None, 60), (3, 0)}
    assert remove_repeats(docs.limit(0)).collect() == []
