"""Column expressions used across operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_epoch_ms(as_of: datetime | str | int) -> int:
    """Epoch milliseconds of an instant given as datetime, ISO text or millis."""
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(round(as_of.timestamp() * 1000))


def ts_lit(epoch_ms: int) -> Column:
    """Timestamp literal for an epoch-millisecond instant."""
    return F.timestamp_millis(F.lit(epoch_ms))


def blank_to_null(col: Column | str) -> Column:
    """The string, or null when it is empty (empty strings act as missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def strict_int(col: Column) -> Column:
    """Integer value of text made only of an optional sign and digits, else null."""
    return F.when(col.rlike(_INT_PATTERN), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """Long value of text made only of an optional sign and digits, else null."""
    return F.when(col.rlike(_INT_PATTERN), col.try_cast("bigint"))


def strict_double(col: Column) -> Column:
    """Double value of a decimal number in text ('nan', 'inf' and '' give null)."""
    return F.when(col.rlike(_DECIMAL_PATTERN), col.try_cast("double"))


def ms_of(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def hmac_sha256_base64(message: Column, secret: str) -> Column:
    """Base64 HMAC-SHA256 (RFC 2104) of a binary column under a fixed secret.

    Built from two nested ``sha2`` calls so it runs in the JVM: the key is padded
    to the 64-byte block, XORed with the inner and outer pads on the driver, and
    only the two padded keys enter the plan as binary literals.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\x00")
    inner_key = bytes(b ^ 0x36 for b in key)
    outer_key = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_key), message), 256))
    outer = F.unhex(F.sha2(F.concat(F.lit(outer_key), inner), 256))
    return F.base64(outer)
