"""Shingle similarity join against all pairs, and components against a union-find."""

from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm import similar
from tessera.llm.components import components
from tessera.llm.similar import bitmap, possible_pairs, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, links):
    least = {i: i for i in ids}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        least[b] = a
    return {i: find(i) for i in ids}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE_ROWS", 8)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(900)}"
    line = [word() for _ in range(12)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"), (1006, "É a b c d e"), (1007, "é a b c d e")]
    seeds = [[word() for _ in range(rng.choice([6, 20, 60, 200]))] for _ in range(12)]
    for doc_id in range(160):
        words = list(rng.choice(seeds))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        if rng.random() < 0.4:
            words += line
        if rng.random() < 0.2:
            words = words[: -len(words) // 6 or None]
        rows.append((doc_id, " ".join(words)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component) for r in similar_documents(docs, block_bytes=4000).collect()}
    least = smallest_reachable(sets, links)
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_bitmaps_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(1)
    for size in (3, 40, 700):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        two = one[: -(-3 * len(one) // 4)]
        bits = similar._folded([bitmap(one), bitmap(two)])
        i, _ = possible_pairs(np.zeros(2), np.array([len(one), len(two)]), np.array([0, 1]), bits, np.array([2, 2]), 75)
        assert len(i) == 1


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(7, text, 1), (7, text, 1), (None, text, 2), (9, None, 3)], "doc_id long, text string, n long")
    got = sorted(((r.id, r.n_shingles, r.component) for r in similar_documents(docs).collect()), key=str)
    assert got == [(7, 3, 7), (7, 3, 7), (9, 0, 9), (None, 3, 7)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_components_of_long_chains(spark):
    rng = random.Random(3)
    ids = list(range(400))
    links = [(i, i + 1) for i in range(150)] + [(rng.choice(ids), rng.choice(ids)) for _ in range(80)] + [(399, 399)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    least = smallest_reachable(ids, links)
    assert got == {i: least[i] for a, b in links if a != b for i in (a, b)}
