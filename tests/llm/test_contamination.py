"""Benchmark items planted in documents."""

from __future__ import annotations

import random

from tessera.llm.contamination import find_leaks


def test_finds_whole_and_slightly_changed_items(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [[word() for _ in range(rng.choice([3, 13, 30, 60]))] for _ in range(60)]
    filler = lambda n: [word() for _ in range(n)]
    rows, planted = [(900, None), (901, ""), (902, "w1"), (None, " ".join(items[0]))], {(None, 0)}
    for i, item in enumerate(items):
        text = list(item)
        if i % 3 == 1 and len(item) >= 30:
            text[1] = "changed"
        if i % 3 == 2 and len(item) >= 30:
            text = text[2:]
        rows.append((i, " ".join([*filler(i), *text, *filler(5)]).upper()))
        planted.add((i, i))
        rows.append((1000 + i, " ".join([*filler(50), *item[: len(item) // 2], *filler(50)])))  # half an item is no leak
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*[(i, " ".join(t)) for i, t in enumerate(items)], (77, None), (78, " ")], "item_id long, text string")
    got = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted
    assert all(r.start == r.doc_id and r.n_words == len(items[r.item_id]) for r in got if r.similarity == 1 and r.doc_id)
    assert find_leaks(docs.limit(0), benchmark).collect() == find_leaks(docs, benchmark.limit(0)).collect() == []
