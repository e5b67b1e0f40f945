"""Lines that several documents share: menus, notices, licence headers, signatures.

Every line becomes a normalised key, and each key's documents are counted.  A line
whose key enough documents hold stays in the first of them alone.  Lines travel as
96-bit hashes with their positions; the texts themselves are shuffled once, to lose
the lines at the positions found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: The hashes that stand for a line's key.
KEY = ["key", "check"]
#: A key held by more than one in this many lines is looked up by broadcast, so there are never more such keys than this.
COMMON_SHARE = 10_000
#: The id of documents without one: they come after all others.
NO_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """The line without white space around it and with A to Z in lower case."""
    line = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() is much faster, and changes the same letters where all characters are ASCII.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, upper, lower))


def _shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``lines`` whose key at least ``min_docs`` documents hold, but for the first of these documents."""
    holders = lines.groupBy(*KEY, "id").agg(F.count("*").alias("n")).groupBy(*KEY)
    shared = holders.agg(F.min("id").alias("first"), F.count("*").alias("docs"), F.sum("n").alias("n"))
    shared = materialize(shared.where(F.col("docs") >= min_docs))
    # Lines that a large part of all documents hold would meet in one task of a shuffle join.
    limit = lines.count() // COMMON_SHARE
    common = F.broadcast(shared.where(F.col("n") > limit)) if limit else F.broadcast(shared)
    found = lines.join(common, KEY)
    if limit:
        rest = lines.join(common, KEY, "left_anti")
        found = found.unionByName(rest.join(shared.where(F.col("n") <= limit), KEY))
    return found.where(F.col("id") > F.col("first"))


def remove_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(document, n_lines, n_dropped): every row of ``docs`` without the lines that an earlier document has.

    Lines end at ``\\n``.  Two lines are the same if they differ only in white space
    around them and in the case of A to Z.  A line of at least ``min_chars`` characters
    that at least ``min_docs`` documents hold stays in the one with the smallest id,
    as often as it stands there; all other lines stay, and so does their order.

    ``document`` has the columns of ``docs``.  A null text counts as an empty one,
    which is one empty line.  Rows of one id count as one document, and so do the
    rows without an id, after all others.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"),
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.split(text, "\n").alias("lines"),
    )
    lines = rows.select("id", "digest", F.posexplode("lines").alias("position", "line")).select("id", "digest", "position", line_key(F.col("line")).alias("line"))
    lines = lines.where(F.length("line") >= min_chars)
    lines = materialize(lines.select("id", "digest", "position", F.xxhash64("line").alias("key"), F.hash("line").alias("check")))

    # Rows of one id may hold different texts, so the text's hash tells whose positions these are.
    dropped = _shared_lines(lines, min_docs).groupBy("id", "digest").agg(F.collect_set("position").alias("dropped"))
    found = rows.join(dropped, ["id", "digest"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept_text = F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    return found.select(
        F.struct(*[kept_text.alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns]).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
