"""Shard sizes, slots and mixture of sources."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tessera.llm import sharding
from tessera.llm.sharding import interleaved_shards


def test_every_shard_has_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    sources = ["big"] * 600 + ["mid"] * 300 + [None] * 90 + [f"s{i}" for i in range(13)]
    rows = [(i, "é" * (i % 7) if i % 11 else None, s, i) for i, s in enumerate(sources)] + [(None, "x", "big", 0), (5, "again", "mid", 0), (5, "again", "mid", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place long")
    got = interleaved_shards(docs, 10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 10, len(rows) // 10 + 1}
    for source in ("big", "mid", None):
        share = Counter(r.shard for r in got if r.source == source)
        # A cut may shift by a few rows, as other sources' rows fall on either side of it.
        assert max(share.values()) - min(share[i] for i in range(10)) <= 5
    size = lambda t: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, *size(t)) for i, t, _, _ in rows)
    assert sorted(map(str, got)) == sorted(map(str, interleaved_shards(docs.repartition(7), 10).collect()))


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", "s")], "doc_id long, text string, source string")
    assert len({r.shard for r in interleaved_shards(docs, 40).collect()}) == 2
    assert interleaved_shards(docs.limit(0), 40).collect() == []
