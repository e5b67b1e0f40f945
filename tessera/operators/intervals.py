"""Sums of point values over time intervals, per key, without pairing every
interval with every point of its key.

For intervals ``(lo, hi]`` over points ``(key, t, values...)`` the sum is
``F(hi) - F(lo)`` with ``F(x)`` = the sum of values at ``t <= x``.  ``F`` is split
along calendar buckets aligned to the epoch:

* whole days between the two ends come from per-(key, day) totals, found by
  expanding each interval into the (few) days it spans;
* the hours of ``x``'s day before ``x``'s hour come from per-(key, day, hour)
  totals joined on (key, day): at most 24 rows per end;
* the minutes of ``x``'s hour before ``x``'s minute come from per-(key, hour,
  minute) totals joined on (key, hour): at most 60 rows per end;
* inside ``x``'s minute, a running sum ordered by time (points before ends at
  equal times, so a point at ``x`` counts as ``t <= x``).

All totals are hash aggregates with partial aggregation.  The only window runs
over one (key, minute), so even a key holding a large share of all points puts
at most one minute of its points into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _buckets(t: str) -> list:
    return [
        F.floor(F.col(t) / DAY_MS).alias("day"),
        F.floor(F.col(t) / HOUR_MS).alias("hour"),
        F.floor(F.col(t) / MINUTE_MS).alias("minute"),
    ]


def interval_sums(points: DataFrame, intervals: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per interval id, the sum of each value column over points of its key with ``lo < t <= hi``.

    ``points`` has ``keys``, ``t`` (epoch ms) and the ``values`` columns (numeric);
    ``intervals`` has ``id``, ``keys``, ``lo`` and ``hi`` (epoch ms).  Intervals
    with no points get zeros; every interval id appears once.
    """
    keys = list(keys)
    vals = list(values)
    p = points.select(*keys, "t", *vals, *_buckets("t"))
    # Minute totals are the one aggregate over the points; hour and day totals
    # roll up from them (the minute exchange is shared by all three).
    min_tot = p.groupBy(*keys, "day", "hour", "minute").agg(*[F.sum(v).alias(v) for v in vals])
    hour_tot = min_tot.groupBy(*keys, "day", "hour").agg(*[F.sum(v).alias(v) for v in vals])
    day_tot = hour_tot.groupBy(*keys, "day").agg(*[F.sum(v).alias(v) for v in vals])

    spans = intervals.select("id", *keys, "lo", "hi").filter(F.col("hi") > F.col("lo"))
    d_lo, d_hi = F.floor(F.col("lo") / DAY_MS), F.floor(F.col("hi") / DAY_MS)
    days = spans.filter(d_hi > d_lo).select("id", *keys, F.explode(F.sequence(d_lo, d_hi - 1)).alias("day"))
    day_part = days.join(day_tot, [*keys, "day"]).select("id", *[F.col(v).alias(v) for v in vals])

    ends = spans.select(
        "id",
        *keys,
        F.inline(F.array(F.struct(F.col("lo").alias("x"), F.lit(-1).alias("sign")), F.struct(F.col("hi").alias("x"), F.lit(1).alias("sign")))),
    ).select("id", *keys, "x", "sign", *_buckets("x"))

    h = hour_tot.select(*keys, "day", F.col("hour").alias("h"), *vals)
    hour_part = (
        ends.join(h, [*keys, "day"])
        .filter(F.col("h") < F.col("hour"))
        .select("id", *[(F.col("sign") * F.col(v)).alias(v) for v in vals])
    )
    m = min_tot.select(*keys, "hour", F.col("minute").alias("m"), *vals)
    minute_part = (
        ends.join(m, [*keys, "hour"])
        .filter(F.col("m") < F.col("minute"))
        .select("id", *[(F.col("sign") * F.col(v)).alias(v) for v in vals])
    )

    cell = [*keys, "minute"]
    touched = ends.select(*cell).distinct()
    zero = [F.lit(0).cast(dict(p.dtypes)[v]).alias(v) for v in vals]
    point_rows = p.join(touched, cell, "left_semi").select(
        *cell, "t", F.lit(0).alias("kind"), F.lit(None).cast(intervals.schema["id"].dataType).alias("id"), F.lit(0).alias("sign"), *vals
    )
    end_rows = ends.select(*cell, F.col("x").alias("t"), F.lit(1).alias("kind"), "id", "sign", *zero)
    running = Window.partitionBy(*cell).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    exact_part = (
        point_rows.unionByName(end_rows)
        .select("kind", "id", "sign", *[F.sum(v).over(running).alias(v) for v in vals])
        .filter(F.col("kind") == 1)
        .select("id", *[(F.col("sign") * F.col(v)).alias(v) for v in vals])
    )

    parts = day_part.unionByName(hour_part).unionByName(minute_part).unionByName(exact_part)
    sums = parts.groupBy("id").agg(*[F.sum(v).alias(v) for v in vals])
    return (
        intervals.select("id")
        .distinct()
        .join(sums, "id", "left")
        .select("id", *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in vals])
    )
