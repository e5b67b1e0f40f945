"""Interval sums against a brute-force loop, with points and ends on bucket boundaries."""

from __future__ import annotations

import random

from tessera.operators.intervals import DAY_MS, HOUR_MS, MINUTE_MS, interval_sums


def test_interval_sums_match_brute_force(spark):
    rnd = random.Random(12)
    base = 20_000 * DAY_MS
    def instant():
        unit = rnd.choice([1, 1000, MINUTE_MS, HOUR_MS, DAY_MS])
        return base + rnd.randrange(0, 5 * DAY_MS // unit) * unit + rnd.choice([0, 0, 1, -1])
    points = [(f"k{rnd.randrange(3)}", instant(), rnd.randrange(1, 10)) for _ in range(600)]
    intervals = []
    for i in range(300):
        lo = rnd.choice([instant(), rnd.choice(points)[1]])
        hi = lo + rnd.choice([0, 1, MINUTE_MS, 59_999, HOUR_MS, DAY_MS, 3 * DAY_MS, rnd.randrange(1, 4 * DAY_MS)])
        intervals.append((i, f"k{rnd.randrange(3)}", lo, hi))
    pdf = spark.createDataFrame(points, "key string, t bigint, v bigint")
    idf = spark.createDataFrame(intervals, "id bigint, key string, lo bigint, hi bigint")
    got = {r["id"]: r["v"] for r in interval_sums(pdf, idf, ["key"], ["v"]).collect()}
    for i, key, lo, hi in intervals:
        expected = sum(v for k, t, v in points if k == key and lo < t <= hi)
        assert got[i] == expected, (i, lo, hi)
