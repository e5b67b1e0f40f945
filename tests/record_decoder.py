"""A plain decoder of framed event records, one at a time, to compare the vectorised one with."""

from __future__ import annotations

import struct

from tessera.functions.constants import AVRO_EVENT_TYPE_SYMBOLS
from tessera.sources.broker import FRAME_BYTES, MAX_EVENT_MS, MIN_EVENT_MS


class _Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Zig-zag varint at ``pos``; returns (value, next position)."""
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise _Truncated
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    if acc >> 64:  # no 64-bit integer
        raise _Truncated
    return (acc >> 1) ^ -(acc & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise _Truncated
    return buf[pos : pos + n].decode("utf-8"), pos + n


def _read_optional(buf: bytes, pos: int, reader) -> tuple[object, int]:
    branch, pos = _read_long(buf, pos)
    if branch == 0:
        return None, pos
    if branch != 1:
        raise _Truncated
    return reader(buf, pos)


def _read_double(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 8 > len(buf):
        raise _Truncated
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def decode_event(value: bytes | None):
    """The event fields of one framed record, or None when it does not decode completely."""
    if value is None or len(value) < FRAME_BYTES + 1:
        return None
    buf = bytes(value)
    try:
        pos = FRAME_BYTES
        event_id, pos = _read_string(buf, pos)
        customer_id, pos = _read_string(buf, pos)
        account_id, pos = _read_string(buf, pos)
        symbol, pos = _read_long(buf, pos)
        if not 0 <= symbol < len(AVRO_EVENT_TYPE_SYMBOLS):
            return None
        ts, pos = _read_long(buf, pos)
        if not MIN_EVENT_MS <= ts <= MAX_EVENT_MS:
            return None
        campaign, pos = _read_optional(buf, pos, _read_string)
        product, pos = _read_optional(buf, pos, _read_string)
        category, pos = _read_optional(buf, pos, _read_string)
        amount, pos = _read_optional(buf, pos, _read_double)
        subject, pos = _read_optional(buf, pos, _read_string)
    except (_Truncated, UnicodeDecodeError):
        return None
    if pos != len(buf):
        return None
    return (
        event_id,
        customer_id,
        account_id,
        AVRO_EVENT_TYPE_SYMBOLS[symbol],
        ts,
        campaign or None,
        product,
        category or None,
        amount,
        subject,
    )
