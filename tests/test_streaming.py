"""Streams equal their batch counterparts, also across a restart from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import diff
from rows import AS_OF_MS, DAY, HOUR, event, events_df
from tessera.operators import counters
from tessera.sources.tables import read_table


def split_events(sf_dir: str, out_dir: str, parts: int) -> None:
    """Copy the event table into ``parts`` files, in file order."""
    table = pq.read_table(f"{sf_dir}/customer_events.parquet")
    step = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def nonzero(rows) -> list[tuple]:
    """Expired counters are written as 0, which a zero purchase sum also is: compare the rest."""
    return [tuple(r) for r in rows.filter("metric_value != 0").select("account_id", "customer_id", "metric_name", "metric_value", "computed_at").collect()]


@pytest.mark.parametrize("keys", [["account_id"], ["account_id", "customer_id"]])
def test_no_task_sorts_a_whole_batch_or_account(spark, tmp_path, monkeypatch, keys):
    from pyspark.sql import functions as F

    from tessera.streaming import day_totals

    monkeypatch.setattr(day_totals, "TASK_ROWS", 50, raising=False)
    batch = events_df(spark, [event("email_opened", i * HOUR, f"c{i}") for i in range(600)]).coalesce(1)
    totals = day_totals.DayTotals(spark, str(tmp_path), keys, [], 0)
    totals.add(batch, 0)
    for path in (totals.events_path, totals.totals_path):  # a file holds what one task sorted, or one part of it
        files = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
        assert sum(r["count"] for r in files) == 600 and max(r["count"] for r in files) <= 100


def test_no_task_adds_up_a_whole_window(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from tessera.streaming import day_totals

    monkeypatch.setattr(day_totals, "TASK_ROWS", 50)
    totals = day_totals.DayTotals(spark, str(tmp_path), ["account_id", "customer_id"], [], 0)
    touched = totals.add(events_df(spark, [event("email_opened", i * HOUR, f"c{i}") for i in range(600)]), 0)
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:  # as for keys too many to broadcast
        spark.conf.set(name, "-1")
    try:
        tasks = totals.window(AS_OF_MS, [30 * DAY], touched).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert sum(r["count"] for r in tasks) == 600 and max(r["count"] for r in tasks) <= 100


def test_large_batches_are_dealt_out_without_gathering_input_splits(spark):
    from tessera.streaming import day_totals

    threshold = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    assert day_totals._tasks(10**9) <= threshold
