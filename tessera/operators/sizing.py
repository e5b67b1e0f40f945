"""Size-checked broadcasts.

A side is broadcast only after counting it up to a bound (a bounded job that
stops reading once the bound is passed).  Beyond the bound the join is left to
Spark: a shuffle join that adaptive execution may still convert, and whose
skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
