"""Events stored so that any trailing window can be added up cheaply.

A window from one instant to another covers whole days, whose totals are stored per
profile, and the ends of at most a few other days, whose single events are read.
Totals lie in parts by a hash of their key, so a batch reads only the parts of the
keys it touched.  Every ``MERGE_EVERY`` batches all totals are merged, so the cost of a
batch depends on the number of keys and days, not on how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.constants import DAY_MS
from tessera.operators.counters import event_parts
from tessera.sources.store import read_if_any

#: Parts of the keys.  Each is one file per batch, or several if it has many rows.
PARTS = 16
MERGE_EVERY = 20
#: About how many rows one task sorts or adds up, so that its memory does not grow with a batch.
TASK_ROWS = 400_000
#: Up to this many tasks, Spark deals rows out file by file; for more it first gathers a whole input split in memory.
MOST_TASKS = 200
_SUMS = ("events", "amounts", "units")


def _tasks(rows: int) -> int:
    return min(MOST_TASKS, max(1, -(-rows // TASK_ROWS)))


class DayTotals:
    """Stored events and their totals by day, for counters of ``keys``.

    ``details`` are the columns besides the keys that counters tell apart.  Every
    write is under its batch id, and a replayed batch overwrites its own.  Days before
    ``oldest_ms`` are left out when totals are merged.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], details: Sequence[str], oldest_ms: int):
        self.spark, self.oldest_ms, self.keys, self.columns = spark, oldest_ms, list(keys), [*dict.fromkeys([*keys, "customer_id", "event_type", *details])]
        self.events_path, self.totals_path, self.merged_path = f"{root}/events", f"{root}/day_totals", f"{root}/merged_totals"

    def _write(self, rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path)

    def _by_day(self, parts: DataFrame) -> DataFrame:
        """Totals by day, in file order; a part with many rows is dealt out to several tasks and files."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(PARTS)).cast("int")
        sizes = {r.part: r["count"] for r in parts.groupBy(part.alias("part")).count().collect()}  # at most PARTS numbers
        slices = [_tasks(sizes.get(p, 0)) for p in range(PARTS)]
        first = [sum(sizes.get(q, 0) for q in range(p)) // TASK_ROWS for p in range(PARTS)]
        days = parts.withColumn("timestamp", (F.floor(F.col("timestamp") / DAY_MS) * DAY_MS).cast("bigint"))
        sums = [F.sum(c).cast("decimal(38,0)" if c == "units" else "bigint").alias(c) for c in _SUMS]
        group = [*self.columns, "timestamp"]
        totals = days.repartition(_tasks(sum(sizes.values())), *group).groupBy(*group).agg(*sums).withColumn("part", part)
        of_part = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("part") + 1)
        task = of_part(first) + F.pmod(F.xxhash64("customer_id", "timestamp"), of_part(slices))
        count = max(f + n for f, n in zip(first, slices))
        return totals.repartitionById(count, task.cast("int")).sortWithinPartitions("part", "timestamp")

    def add(self, events: DataFrame, batch_id: int, once_per_id: bool = False) -> DataFrame:
        """Store a batch of events; returns the keys that it holds."""
        parts = event_parts(events).select(*self.columns, "timestamp", *_SUMS)
        if once_per_id:
            parts = self._new_ids(events, batch_id)
        # Ordered by time, so that a reader of some hours skips all other row groups.
        dealt = parts.repartition(_tasks(events.count()), "customer_id", "timestamp")
        self._write(dealt.sortWithinPartitions("timestamp"), self.events_path, batch_id)
        stored = read_if_any(self.spark, self.events_path)
        if stored is None:
            return parts.select(*self.keys).limit(0)
        own = stored.filter(F.col("batch_id") == batch_id)
        self._write(self._by_day(own), self.totals_path, batch_id, "part")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            needed = self._totals(batch_id - MERGE_EVERY).filter(F.col("timestamp") > self.oldest_ms - DAY_MS)
            self._write(self._by_day(needed), self.merged_path, batch_id, "part")
        return read_if_any(self.spark, self.totals_path).filter(F.col("batch_id") == batch_id).select(*self.keys, "part").distinct()

    def _new_ids(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Parts of the events whose id no earlier one of their account has; those without an id are all new."""
        known = F.col("event_id").isNotNull()
        parts = event_parts(events.filter(known).dropDuplicates(["account_id", "event_id"]).unionByName(events.filter(~known)), "event_id")
        parts = parts.select(*self.columns, "timestamp", *_SUMS, "event_id")
        stored = read_if_any(self.spark, self.events_path)
        if stored is None:
            return parts
        before = stored.filter(F.col("batch_id") < batch_id).select("account_id", "event_id").filter(known)
        return parts.join(before, ["account_id", "event_id"], "left_anti").select(*parts.columns)

    def _totals(self, merged_by: int | None = None) -> DataFrame | None:
        """All totals by day: the last merged ones (up to batch ``merged_by``) and those of the batches since."""
        rows, merged = read_if_any(self.spark, self.totals_path), read_if_any(self.spark, self.merged_path)
        if merged is None:
            return rows
        if merged_by is not None:
            merged = merged.filter(F.col("batch_id") <= merged_by)
        last = merged.agg(F.max("batch_id")).first()[0]
        if last is None:
            return rows
        return merged.filter(F.col("batch_id") == last).unionByName(rows.filter(F.col("batch_id") > last))

    def window(self, as_of_ms: int, lengths_ms: Sequence[int], touched: DataFrame | None = None) -> DataFrame | None:
        """Addable parts of all events from the longest of ``lengths_ms`` before ``as_of_ms`` up to it.

        A part stands for one event, or for a whole day that each of the windows holds
        or leaves out as a whole.  With ``touched`` (rows of :meth:`add`), only parts of
        those keys.
        """
        events, totals = read_if_any(self.spark, self.events_path), self._totals()
        if events is None or totals is None:
            return None
        start = as_of_ms - max(lengths_ms)
        cut = sorted({as_of_ms // DAY_MS} | {(as_of_ms - ms) // DAY_MS for ms in lengths_ms if (as_of_ms - ms) % DAY_MS})
        in_cut = lambda c: F.col(c).between(cut[0] * DAY_MS, as_of_ms) & F.floor(F.col(c) / DAY_MS).isin(cut)
        # Each day's range by itself reaches the parquet reader.
        ranges = F.lit(False)
        for day in cut:
            ranges = ranges | F.col("timestamp").between(max(start, day * DAY_MS), min(as_of_ms, (day + 1) * DAY_MS - 1))
        events = events.filter(ranges)
        totals = totals.filter(F.col("timestamp").between(start, as_of_ms) & ~in_cut("timestamp"))
        if touched is not None:
            parts = [r.part for r in touched.select("part").distinct().collect()]  # at most PARTS numbers
            totals = totals.filter(F.col("part").isin(parts))
        columns = [*self.columns, "timestamp", "events", "amounts", F.col("units").cast("decimal(38,0)").alias("units")]
        rows = totals.select(*columns).unionByName(events.select(*columns))
        return rows if touched is None else self._of_keys(rows, touched.select(*self.keys))

    def _of_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """The ``rows`` of ``keys``; many keys are dealt out with their rows, so that no task sorts or adds up too many."""
        number = keys.count()
        if number <= TASK_ROWS:
            return rows.join(F.broadcast(keys), self.keys, "left_semi")
        tasks = _tasks(number + rows.count())
        dealt = keys.repartition(tasks, *self.keys).hint("shuffle_hash")
        return rows.repartition(tasks, *self.keys).join(dealt, self.keys, "left_semi")
