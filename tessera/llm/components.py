"""Connected components of a table of links.

Alternating *large stars* and *small stars*: every round replaces each node's
links by links to the smallest node it knows, so the number of links never grows
and all nodes end up linked to the smallest of their component after a few
rounds, whatever the shape.  Links stay in DataFrames; each round is saved in
the shared checkpoint folder, which keeps lineage short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest neighbour."""
    near = links.select("a", "b")
    if large:
        near = near.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    out = joined.where(F.col("b") > F.col("a")) if large else joined.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return out.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (columns ``a`` and ``b``): the smallest node it reaches.

    Nodes that only link to themselves, and links with a null, are left out.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen, links = state, materialize(_star(_star(links, large=True), large=False))
