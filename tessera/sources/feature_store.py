"""Exported feature vectors: string hashes keyed ``customer:{account}:{customer}``.

Vectors are exported as ``fields array<struct<name, value>>`` with an
``expires_at`` instant; reading them back filters out expired rows and parses
each field with a strict grammar, falling back to the field's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import strict_double, strict_int, strict_long, to_epoch_ms, ts_lit
from tessera.functions.constants import FEATURE_FIELDS, FEATURE_TTL_MS

_KEY_PATTERN = r"^[^:]*:([^:]*):(.*)$"


def field_text(name: str) -> Column:
    """Raw text of field ``name`` of the ``fields`` list (first occurrence), or null."""
    return F.try_element_at(F.filter(F.col("fields"), lambda f: f["name"] == F.lit(name)), F.lit(1))["value"]


def parse_key() -> list[Column]:
    """account_id (between the first and second ':') and customer_id (the rest)."""
    key = F.col("redis_key")
    matched = key.rlike(_KEY_PATTERN)
    return [
        F.when(matched, F.regexp_extract(key, _KEY_PATTERN, 1)).alias("account_id"),
        F.when(matched, F.regexp_extract(key, _KEY_PATTERN, 2)).alias("customer_id"),
    ]


def unexpired(store: DataFrame, as_of) -> DataFrame:
    """Rows whose ``expires_at`` is after ``as_of``."""
    return store.filter(F.col("expires_at") > ts_lit(to_epoch_ms(as_of)))


def load_features(store: DataFrame, as_of) -> DataFrame:
    """Unexpired vectors as typed columns with per-field defaults."""
    parsers = {"double": strict_double, "int": strict_int, "bigint": strict_long}
    cols = []
    for name, kind, default in FEATURE_FIELDS:
        text = field_text(name)
        value = text if kind == "string" else parsers[kind](text)
        cols.append(F.coalesce(value, F.lit(default).cast(kind)).alias(name))
    return unexpired(store, as_of).select(*parse_key(), *cols)


def to_text(col: Column, kind: str) -> Column:
    """Text form of a feature value that :func:`load_features` parses back."""
    if kind == "string":
        return col
    if kind == "timestamp":
        return F.unix_millis(col).cast("string")
    return col.cast("string")


def export_features(features: DataFrame, as_of) -> DataFrame:
    """Feature vectors as hashes that expire 48 hours after ``as_of``."""
    entries = []
    for name, kind, _ in FEATURE_FIELDS:
        source_kind = "timestamp" if name == "updated_at" and dict(features.dtypes).get(name) == "timestamp" else kind
        entries.append(
            F.struct(F.lit(name).alias("name"), to_text(F.col(name), source_kind).alias("value"))
        )
    return features.select(
        F.concat(F.lit("customer:"), F.col("account_id"), F.lit(":"), F.col("customer_id")).alias("redis_key"),
        F.array(*entries).alias("fields"),
        ts_lit(to_epoch_ms(as_of) + FEATURE_TTL_MS).alias("expires_at"),
    )


def policy_inputs(store: DataFrame, as_of, feature_names) -> DataFrame:
    """Unexpired profiles with the policy features as doubles; missing or bad values are 0."""
    return unexpired(store, as_of).select(
        *parse_key(),
        F.array(*[F.coalesce(strict_double(field_text(n)), F.lit(0.0)) for n in feature_names]).alias("x"),
    )
