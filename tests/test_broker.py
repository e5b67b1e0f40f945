"""Broker record decoding against records encoded here, and event validation."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
from record_decoder import decode_event

from tessera.sources.broker import decode_batch, decode_records

TYPES = ["email_opened", "link_clicked", "purchase_made", "page_viewed", "cart_abandoned"]


def zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def text(s: str) -> bytes:
    raw = s.encode("utf-8")
    return zigzag(len(raw)) + raw


def opt(value, enc) -> bytes:
    return b"\x00" if value is None else b"\x02" + enc(value)


def encode(event_id, customer, account, etype, ts, campaign=None, product=None, category=None, amount=None, subject=None) -> bytes:
    body = text(event_id) + text(customer) + text(account) + zigzag(TYPES.index(etype)) + zigzag(ts)
    body += opt(campaign, text) + opt(product, text) + opt(category, text)
    body += opt(amount, lambda v: struct.pack("<d", v)) + opt(subject, text)
    return b"\x00\x00\x00\x00\x11" + body


def test_round_trip_and_rejections(spark):
    good = encode("e1", "c1", "shop", "purchase_made", 1_796_000_000_123, "", "p", "Café", 12.5, "hi \U0001f600")
    assert decode_event(good) == ("e1", "c1", "shop", "purchase_made", 1_796_000_000_123, None, "p", "Café", 12.5, "hi \U0001f600")
    assert decode_event(None) is None
    assert decode_event(good[:5]) is None
    assert decode_event(good[:-3]) is None
    assert decode_event(good + b"\x00") is None
    bad_enum = b"\x00\x00\x00\x00\x11" + text("e") + text("c") + text("a") + zigzag(9) + zigzag(1) + b"\x00" * 5
    assert decode_event(bad_enum) is None
    rows = [(0, i, "t", v) for i, v in enumerate([good, good[:4], None, encode("e2", "c", "a", "page_viewed", -5)])]
    df = spark.createDataFrame(rows, "partition int, offset bigint, topic string, value binary")
    got = decode_records(df).collect()
    assert [r["event_id"] for r in got] == ["e1", "e2"]
    assert got[1]["timestamp"] == -5


def test_equals_the_plain_decoder_on_random_and_corrupt_records():
    """Records and damage made up at random."""
    chance = random.Random(7)
    word = lambda: "".join(chance.choice("abé\U0001f600 ") for _ in range(chance.choice([0, 1, 5, 200])))
    maybe = lambda make: make() if chance.random() < 0.6 else None
    values = [None, b"", b"\x00" * 5, b"\x00" * 6, b"\x00" * 5 + b"\xff" * 12, b"\x00" * 5 + b"\xfe" + b"\xff" * 8 + b"\x01" + b"a" * 20]
    for _ in range(4000):
        value = bytearray(encode(word(), word(), word(), chance.choice(TYPES), chance.randint(-(2**45), 2**47), *(maybe(word) for _ in range(3)), maybe(chance.random), maybe(word)))
        for _ in range(chance.choice([0, 0, 1, 3])):
            value[chance.randrange(5, len(value))] = chance.randrange(256)
        values.append(bytes(value[: chance.choice([len(value), len(value), chance.randrange(len(value))])]))
    batch = pa.record_batch({"partition": pa.array([1] * len(values), pa.int32()), "offset": range(len(values)), "topic": ["t"] * len(values), "value": pa.array(values, pa.binary())})
    for part in (batch, batch.slice(3, 500), batch.slice(0, 0)):
        expected = [(at, *event) for at, value in zip(part["offset"].to_pylist(), part["value"].to_pylist()) if (event := decode_event(value))]
        found = decode_batch(part).to_pylist()
        assert repr([tuple(r.values())[1:2] + tuple(r.values())[3:] for r in found]) == repr(expected)
    assert 1000 < len(decode_batch(batch)) < 3500


def test_validation_reasons_in_order(spark):
    from tessera.operators.validation import validate_events

    rows = [("", None, None, "x", None), ("e", None, "a", "page_viewed", 1), ("e", "c", "", "page_viewed", 1),
            ("e", "c", "a", "page_viewed", None), ("e", "c", "a", "Page_Viewed", 1), ("e", "c", "a", "unsubscribed", 1)]
    df = spark.createDataFrame(rows, "event_id string, customer_id string, account_id string, event_type string, timestamp bigint")
    got = [(r["reason"], r["valid"]) for r in validate_events(df).collect()]
    assert got == [("missing_event_id", False), ("missing_customer_id", False), ("missing_account_id", False),
                   ("missing_timestamp", False), ("bad_event_type", False), (None, True)]
