"""Repair of damaged chats, so that system, user and assistant take turns again.

Spark finds each turn's fault and writes a conversation as a short string, two
letters a turn.  A depth-first branch and bound on that string finds the cheapest
edits; the texts join in again only when the edits are applied, row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

SPACE = " \t\n\x0b\x0c\r"
#: Cost of removing a turn, giving it another role, adding an empty one, and leaving one without an end.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns whose letters one task joins at a time.
PIECE = 50_000

# What the repaired turns end with so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a new user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
#: The state after a turn that keeps its role, by the role's initial; None where it can't stand.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "-": (None,) * 4}
NEVER = 1 << 60

_PLAN = "conversation struct<id:{id}>, illegal long, cost long, audit string, repaired array<struct<source:int,role:string>>"


def _edits(turn: str | None, state: int) -> list[tuple[str, int, int]]:
    """What can be done in ``state`` before the next turn or with it: (letter, cost, next state), in order of the letters.

    ``turn`` is the role's initial and the fault: ``x`` must go, ``t`` is truncated.
    """
    out = [("I", INSERT, DUE[state])]
    if turn:
        out.insert(0, ("D", DELETE, state))
        if turn[1] != "x":
            extra = TRUNCATED if turn[1] == "t" else 0
            if (kept := KEPT[turn[0]][state]) is not None:
                out.append(("K", extra, kept))
            out.append(("R", REROLE + extra, DUE[state]))
    return out


#: All edits, by turn (None after the last one) and state.
EDITS = {turn: [_edits(turn, s) for s in STATES] for turn in [None, *(r + f for r in KEPT for f in "xt.")]}


def suffix_bounds(turns: list[str]) -> tuple[list[int], int]:
    """(for each turn a lower bound on the cost from it on, whatever came before; the cost of the whole)."""
    bounds = [0] * (len(turns) + 1)
    costs = [0, NEVER, NEVER, 0]
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            costs = [min(cost + costs[to] for letter, cost, to in EDITS[turns[i]][s] if letter != "I") for s in STATES]
        for _ in range(2):  # no repair needs more than two new turns in one place
            costs = [min(costs[s], INSERT + costs[DUE[s]]) for s in STATES]
        bounds[i] = min(costs)
    return bounds, costs[START]


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits after which the roles read ``(s?(ua)+)?``; of equal cost, the first letters in ASCII order.

    The search takes letters in order, so among equal costs the first result is the
    one wanted, and a later prefix must be cheaper than all before it that reached the
    same turn in the same state.
    """
    bounds, least = suffix_bounds(turns)
    best, audit = least + 1, ""
    reached = [[NEVER] * 4 for _ in bounds]
    letters: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        i, state, cost, depth, letter = stack.pop()
        if cost + bounds[i] >= best or cost >= reached[i][state]:
            continue
        reached[i][state] = cost
        del letters[max(depth - 1, 0):]
        letters.append(letter)
        if i == len(turns) and state in (START, ASSISTANT):
            best, audit = cost, "".join(letters)
            if best == least:
                break
        for name, price, to in reversed(EDITS[turns[i] if i < len(turns) else None][state]):
            stack.append((i + (name != "I"), to, cost + price, depth + 1, name))
    return best, audit


def repaired_turns(turns: list[str], audit: str) -> list[tuple[int | None, str | None]]:
    """(place of the turn it was, or None for a new one; its new role, or None if it keeps its own) for each turn after the edits."""
    out, place, last = [], 0, ""
    for letter in audit:
        if letter == "K":
            out.append((place, None))
            last = turns[place][0]
        elif letter in "IR":
            role = "assistant" if last == "u" else "user"
            out.append((place if letter == "R" else None, role))
            last = role[0]
        place += letter != "I"
    return out


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = {"su", "ua", "au"}
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            illegal, costs, audits, repaired = [], [], [], []
            for letters in part["letters"].to_pylist():
                turns = [letters[i : i + 2] for i in range(0, len(letters), 2)]
                illegal.append(sum(a[0] + b[0] not in legal for a, b in zip(turns, turns[1:])))
                cost, audit = cheapest_edits(turns)
                costs.append(cost)
                audits.append(audit)
                repaired.append([{"source": s, "role": r} for s, r in repaired_turns(turns, audit)])
            kind = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [part["conversation"], pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(repaired, kind)],
                names=["conversation", "illegal", "cost", "audit", "repaired"],
            )


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, repaired): the faults of each conversation with the cheapest edits, and the turns after them.

    ``report``: ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles do not follow one another), ``cost``, and
    ``audit``: one letter per edit, for Delete, Insert, Keep and Rerole.  ``repaired``:
    ``conv_id``, ``position`` from 0, ``turn`` (null if new), ``role``, ``text``.

    Turns go by number, those without one first; turns of one number go by role and
    text.  A null role or text is an empty one.  Rows without a conversation id are
    one conversation.  Other columns are left out.
    """
    ident = F.struct(F.col(f"`{conv_col}`").alias("id"))  # a struct is never null, so joins find rows without an id too
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(ident.alias("conversation"), F.col(f"`{turn_col}`").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = materialize(rows.withColumn("place", F.row_number().over(in_order) - 1))

    said = F.btrim("text", F.lit(SPACE))
    slim = rows.select("conversation", "turn", "place", "role", F.xxhash64("text").alias("digest"), (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("cut"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("cut"), "truncated").otherwise("none")
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("."))
    slim = slim.withColumn("fault", fault).select("conversation", "turn", "place", "fault", letters.alias("letters"))

    def joined(order: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "letters"))), lambda x: x["letters"]), "").alias("letters")

    faults = ["blank", "duplicate", "truncated"]
    pieces = slim.groupBy("conversation", F.expr(f"place div {PIECE}").alias("piece")).agg(
        joined("place"), F.count_distinct("turn").alias("numbers"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults],
    )
    # A number on both sides of a piece's border counts once.
    before = Window.partitionBy("conversation").orderBy("piece")
    again = F.coalesce((F.lag("high").over(before) == F.col("low")).cast("long"), F.lit(0))
    whole = materialize(pieces.withColumn("numbers", F.col("numbers") - again).groupBy("conversation").agg(
        joined("piece"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *[F.sum(f).alias(f) for f in faults],
    ))
    kind = turns.schema[conv_col].dataType.simpleString()
    plans = materialize(whole.select("conversation", "letters").mapInArrow(_plan, _PLAN.format(id=kind)))
    report = whole.join(plans, "conversation").select(F.col("conversation.id").alias("conv_id"), "gaps", *faults, "illegal", "cost", "audit")

    edited = plans.select("conversation", F.posexplode("repaired").alias("position", "new")).select("conversation", "position", F.col("new.source").alias("place"), F.col("new.role").alias("new_role"))
    added = edited.where("place IS NULL").select("conversation", "position", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = edited.where("place IS NOT NULL").join(rows, ["conversation", "place"]).select("conversation", "position", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    return report, kept.unionByName(added).select(F.col("conversation.id").alias("conv_id"), "position", "turn", "role", "text")
