"""Inputs that must neither stop a job nor pass unnoticed: part files, odd JSON bodies, corrupt records."""

from __future__ import annotations

import pytest
from record_decoder import decode_event
from tessera.operators.features import counters_wide
from tessera.operators.segments import RULE_TEXT, default_rules, segment_from_counters, segment_members
from tessera.sources.tables import read_table, stream_table


def test_streams_read_single_files_and_part_files(spark, sf001, tmp_path):
    given = read_table(spark, sf001, "decision_log")
    given.repartition(3).write.parquet(f"{tmp_path}/decision_log.parquet")

    def arrived(folder, checkpoint):
        seen = []
        query = stream_table(spark, folder, "decision_log").writeStream.foreachBatch(lambda df, _: seen.append(df.count()))
        query.option("checkpointLocation", f"{tmp_path}/{checkpoint}").trigger(availableNow=True).start().awaitTermination()
        return sum(seen)

    assert arrived(sf001, "one") == arrived(str(tmp_path), "parts") == given.count()
    given.limit(5).write.mode("append").parquet(f"{tmp_path}/decision_log.parquet")
    assert arrived(str(tmp_path), "parts") == 5


def _long(n):
    n = (n << 1) ^ (n >> 63) if n < 1 << 63 else n << 1
    out = b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


@pytest.mark.parametrize(("time", "decodes"), [(1_790_000_000_000, True), (10**17, False), (1 << 66, False)])
def test_corrupt_numbers_drop_the_record(time, decodes):
    text = lambda s: _long(len(s)) + s
    record = b"\0\0\0\0\x11" + text(b"e") + text(b"c") + text(b"a") + _long(1) + _long(time) + _long(0) * 5
    assert (decode_event(record) is not None) == decodes


@pytest.mark.parametrize("name", sorted(RULE_TEXT))
def test_a_rule_needs_only_its_own_metrics(spark, sf001, name):
    counters = read_table(spark, sf001, "customer_counters")
    everyone = segment_members(counters_wide(counters), default_rules()[name])
    own = segment_from_counters(counters, name)
    assert sorted(own.collect()) == sorted(everyone.collect())
