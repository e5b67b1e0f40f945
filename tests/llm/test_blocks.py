"""The exchange between blocks against plain dictionaries, over several levels of ranges."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import blocks as B


@pytest.mark.parametrize("fan", [2, 3, 64])
def test_answers_equal_plain_minimum(spark, fan):
    rng = np.random.default_rng(fan)
    pool = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    blocks, requests, asked = 20, [], {}
    for block in range(blocks - 1):  # the last one asks nothing
        keys = np.unique(np.append(rng.choice(pool, 30), pool[0]))
        values = rng.integers(-50, 50, len(keys))
        rows = B.request_rows(block, keys, values, blocks, fan).to_pylist()
        assert len(rows) <= fan
        requests += [tuple(r.values()) for r in rows]
        asked[block] = (keys, values)
    least = {}
    for keys, values in asked.values():
        for key, value in zip(keys, values, strict=True):
            least[key] = min(value, least.get(key, value))
    told = B.combine(spark.createDataFrame(requests, B.REQUEST), blocks, np.int64, np.minimum.reduceat, fan=fan).toArrow()
    for block, (keys, _) in asked.items():
        mine = told.filter(np.asarray(told["block"]) == block)
        assert B.answers(mine, np.int64).tolist() == [least[key] for key in keys]


def test_rows_without_an_id_are_spread(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(400)], "doc_id long, text string")
    spread, blocks = B.in_blocks(docs, "doc_id", "text", 4000)
    sizes = [r["count"] for r in spread.groupBy("block").count().collect()]
    assert blocks > 5 and len(sizes) == blocks and max(sizes) < 120
