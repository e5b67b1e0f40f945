"""Encode and decode the framed binary event records of the event topic.

A record value is a 5-byte frame (magic byte, 4-byte schema id) followed by one
Avro binary-encoded event: ``event_id``, ``customer_id``, ``account_id`` (strings),
``event_type`` (enum index), ``timestamp`` (long, epoch ms) and a ``properties``
record of five nullable fields (campaign_id, product_id, product_category
strings, amount double, email_subject string).

:func:`decode_records` runs a fixed-schema decoder over Arrow batches with
``mapInArrow``.  It reads one field of all records of a batch at a time, so no Python
runs per record.  A record that does not decode
completely (truncated, trailing bytes, bad enum index, bad UTF-8) is dropped;
that completeness check is why this decoder is used rather than ``from_avro``
(which needs the separate spark-avro package and ignores trailing bytes).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.functions.constants import AVRO_EVENT_TYPE_SYMBOLS

FRAME_BYTES = 5

DECODED_SCHEMA = (
    "partition int, offset bigint, topic string, event_id string, customer_id string, account_id string, "
    "event_type string, timestamp bigint, campaign_id string, product_id string, product_category string, "
    "amount double, email_subject string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("topic", pa.string()),
        ("event_id", pa.string()),
        ("customer_id", pa.string()),
        ("account_id", pa.string()),
        ("event_type", pa.string()),
        ("timestamp", pa.int64()),
        ("campaign_id", pa.string()),
        ("product_id", pa.string()),
        ("product_category", pa.string()),
        ("amount", pa.float64()),
        ("email_subject", pa.string()),
    ]
)


# Event times from year 1 to 9999; others are corrupt and no timestamps.
MIN_EVENT_MS, MAX_EVENT_MS = -62_135_596_800_000, 253_402_300_799_999


class _Cursor:
    """A place in every record of a batch, all moved on field by field.

    ``ok`` turns false for a record that breaks off or can't be read; what is read of
    it after that means nothing.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        data = values.buffers()[2]
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.at, self.end = offsets[:-1] + FRAME_BYTES, offsets[1:]
        self.ok = (self.end > self.at) & values.is_valid().to_numpy(zero_copy_only=False)

    def long(self, among: np.ndarray | None = None) -> np.ndarray:
        """A zig-zag integer of seven bits a byte from each record, or only from those ``among``."""
        value = np.zeros(len(self.at), np.uint64)
        rows = np.flatnonzero(self.ok if among is None else self.ok & among)
        for shift in range(0, 70, 7):
            inside = self.at[rows] < self.end[rows]
            self.ok[rows[~inside]] = False
            rows = rows[inside]
            if not len(rows):
                break
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            if shift == 63:  # the last byte has one bit of a 64-bit integer, and none follows
                self.ok[rows[byte > 1]] = False
            value[rows] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            rows = rows[byte > 127]
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def skip(self, size: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Where the next ``size`` bytes begin, which the cursor passes."""
        self.ok &= ~among | ((size >= 0) & (size <= self.end - self.at))
        start = self.at.copy()
        self.at += np.where(among & self.ok, size, 0)
        return start

    def present(self) -> np.ndarray:
        """Whether an optional field has a value."""
        branch = self.long()
        self.ok &= (branch == 0) | (branch == 1)
        return self.ok & (branch == 1)

    def text(self, optional: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, bytes, whether there is a value) of a text."""
        there = self.present() if optional else self.ok.copy()
        size = self.long(there)
        return self.skip(size, there), size, there

    def bytes_of(self, field: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray, blank_is_null: bool = False) -> pa.Array:
        """The texts of some whole records, as they are."""
        start, size, there = (x[rows] for x in field)
        size = np.where(there, size, 0)
        edges = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(start - edges[:-1], size) + np.arange(edges[-1])]
        found = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        return pc.if_else(pa.array(there & (size > 0) if blank_is_null else there), found, pa.scalar(None, pa.large_binary()))


def _is_text(values: pa.Array) -> np.ndarray:
    """Which values are valid UTF-8 or null."""
    try:
        values.cast(pa.large_string())
        return np.ones(len(values), bool)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return np.zeros(1, bool)
        half = len(values) // 2  # few records are corrupt, so halving finds them soon
        return np.concatenate([_is_text(values.slice(0, half)), _is_text(values.slice(half))])


def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The events of the records of a batch that decode completely."""
    cursor = _Cursor(batch["value"])
    event_id, customer_id, account_id = cursor.text(), cursor.text(), cursor.text()
    symbol, timestamp = cursor.long(), cursor.long()
    cursor.ok &= (symbol >= 0) & (symbol < len(AVRO_EVENT_TYPE_SYMBOLS)) & (timestamp >= MIN_EVENT_MS) & (timestamp <= MAX_EVENT_MS)
    campaign, product, category = (cursor.text(optional=True) for _ in range(3))
    has_amount = cursor.present()
    amount = cursor.skip(np.full(len(symbol), 8), has_amount)
    subject = cursor.text(optional=True)
    rows = np.flatnonzero(cursor.ok & (cursor.at == cursor.end))

    texts = [cursor.bytes_of(f, rows) for f in (event_id, customer_id, account_id, product, subject)]
    texts += [cursor.bytes_of(f, rows, blank_is_null=True) for f in (campaign, category)]
    valid = np.logical_and.reduce([_is_text(t) for t in texts])
    rows, texts = rows[valid], [t.filter(pa.array(valid)).cast(pa.large_string()).cast(pa.string()) for t in texts]
    event_id, customer_id, account_id, product, subject, campaign, category = texts
    some = has_amount[rows]
    amounts = np.zeros(len(rows))
    amounts[some] = cursor.data[amount[rows[some]][:, None] + np.arange(8)].reshape(-1).view("<f8")
    sent = batch.select(["partition", "offset", "topic"]).take(pa.array(rows))
    kinds = pa.array(AVRO_EVENT_TYPE_SYMBOLS).take(pa.array(symbol[rows]))
    columns = [event_id, customer_id, account_id, kinds, pa.array(timestamp[rows]), campaign, product, category, pa.array(amounts, mask=~some), subject]
    return pa.RecordBatch.from_arrays([*sent.columns, *columns], schema=_ARROW_SCHEMA)


def _decode_batches(batches):
    for batch in batches:
        yield decode_batch(batch)


def decode_records(messages: DataFrame) -> DataFrame:
    """Decoded events with ``partition``, ``offset`` and ``topic``; undecodable records dropped.

    Empty-string ``campaign_id`` and ``product_category`` become null; ``ts`` is
    the event time as a UTC timestamp.
    """
    raw = messages.select("partition", "offset", "topic", "value")
    return raw.mapInArrow(_decode_batches, DECODED_SCHEMA).withColumn("ts", F.timestamp_millis("timestamp"))


# ---- encoding --------------------------------------------------------------------------

EVENT_TOPIC = "customer-events"
SCHEMA_ID = 17


def _long_hex(value: Column, groups: int = 10) -> Column:
    """Hex digits of a zig-zag varint: seven bits a byte, lowest first, the top bit set on all but the last."""
    z = F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63))
    out = []
    for i in range(groups):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(127)) + F.when(more, 128).otherwise(0)
        digits = F.lpad(F.hex(byte), 2, "0")
        out.append(digits if i == 0 else F.when(rest != 0, digits).otherwise(F.lit("")))
    return F.concat(*out)


def _string_hex(text: Column) -> Column:
    return F.concat(_long_hex(F.octet_length(text).cast("bigint"), groups=5), F.hex(F.encode(text, "UTF-8")))


@F.pandas_udf(LongType())
def _little_endian(amount: pd.Series) -> pd.Series:
    """The bytes of each double from the lowest up, read as an integer."""
    return pd.Series(amount.to_numpy(dtype=np.float64).view(np.int64).byteswap())


def _optional_hex(value: Column, encoded: Column) -> Column:
    return F.when(value.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), encoded))


def encoding_problem() -> Column:
    """Why an event does not fit the topic's schema, or null when it does."""
    reason = F.when(F.col("event_id").isNull(), "missing_event_id")
    for name in ("customer_id", "account_id", "timestamp"):
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    known = F.coalesce(F.col("event_type").isin(*AVRO_EVENT_TYPE_SYMBOLS), F.lit(False))
    return reason.when(~known, "unknown_event_type")


def encode_records(events: DataFrame) -> DataFrame:
    """Records (topic, key, value) of events that fit the topic's schema, keyed by customer.

    The record is put together as hex digits by built-in functions; only the bytes
    of the amounts come from a vectorised function.
    """
    position = F.array_position(F.array(*[F.lit(t) for t in AVRO_EVENT_TYPE_SYMBOLS]), F.col("event_type")) - 1
    props = {name: F.col(f"properties.{name}") for name in ("campaign_id", "product_id", "product_category", "email_subject")}
    optional = {name: _optional_hex(value, _string_hex(value)) for name, value in props.items()}
    record = F.concat(
        F.lit(f"00{SCHEMA_ID:08X}"),
        *[_string_hex(F.col(name)) for name in ("event_id", "customer_id", "account_id")],
        _long_hex(position, groups=1),
        _long_hex(F.col("timestamp")),
        optional["campaign_id"],
        optional["product_id"],
        optional["product_category"],
        _optional_hex(F.col("properties.amount"), F.lpad(F.hex("amount_bytes"), 16, "0")),
        optional["email_subject"],
    )
    fitting = events.filter(encoding_problem().isNull()).withColumn("amount_bytes", _little_endian(F.col("properties.amount")))
    return fitting.select(F.lit(EVENT_TOPIC).alias("topic"), F.encode("customer_id", "UTF-8").alias("key"), F.unhex(record).alias("value"))
