"""Shards that each hold the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked; the rank as a share
of the source's size says how far through the source a row is.  Ordered by that
share, every stretch of the corpus holds all sources in proportion, so equal cuts
make shards of the same mixture.

Ranks are found in two steps, as places within small hash ranges and as sums over
the ranges before, so that no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Rows ranked by one task at a time, about.
RANGE_ROWS = 5_000


def _unit(*columns: Column | str) -> Column:
    """A number from 0 to below 1 from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, share: str, ranges: int, within: list[str], then: list[str]) -> DataFrame:
    """``rows`` with ``place``, the 0-based rank by (share, *then) among rows of equal ``within``, and their number ``total``."""
    rows = rows.withColumn("_range", F.floor(F.col(share) * ranges))
    size = rows.groupBy(*within, "_range").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*within)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    size = size.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("total"))
    same = F.col("_range") == F.col("_r")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    own = F.row_number().over(Window.partitionBy(*within, "_range").orderBy(share, *then)) - 1
    ranked = rows.withColumn("_own", own).join(size, same)
    return ranked.withColumn("place", F.col("_before") + F.col("_own")).drop("_range", "_r", "_n", "_before", "_own", *[f"_{c}" for c in within])


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus 16.  Shards differ by one row at most;
    ``slot`` counts each shard's rows from 0.  Rows without a source are a source of
    their own, a null text is an empty one, and repeated rows are dealt each.  The
    same rows and seed always give the same shards.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    slim = materialize(slim.withColumn("shuffled", _unit("doc_id", "text_crc32", F.lit(seed))))
    ranges = max(1, slim.count() // RANGE_ROWS)
    ranked = _ranked(slim, "shuffled", ranges, ["source"], ["doc_id", "text_crc32"]).withColumnRenamed("place", "rank")
    # The offset spreads sources of a few rows over the whole length.
    share = (F.col("rank") + _unit("source", F.lit(seed))) / F.col("total")
    placed = _ranked(ranked.withColumn("share", share).drop("total"), "share", ranges, [], ["source", "doc_id", "text_crc32"])
    shard = F.expr(f"((place + 1) * {shards} - 1) div total")
    slot = F.expr(f"place - (shard * total) div {shards}")
    placed = placed.withColumn("shard", shard).withColumn("slot", slot)
    return placed.select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long"))
