"""How many rows the exchanges of a finished query moved."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_rows(df: DataFrame) -> tuple[int, int]:
    """Run ``df``; returns how many rows it has and how many all exchanges of its plan wrote."""
    found = len(df.collect())
    total, nodes, seen = 0, [df._jdf.queryExecution().executedPlan()], set()
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif kind == "ReusedExchangeExec":
            nodes.append(node.child())
        else:
            if kind == "ShuffleExchangeExec" and node.id() not in seen:
                seen.add(node.id())
                total += node.metrics().apply("shuffleRecordsWritten").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found, total
