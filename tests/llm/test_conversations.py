"""Repair of conversations.  All turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from tessera.llm.conversations import cheapest_edits, repair_conversations, repaired_turns

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}


def _brute_force(turns: list[str]) -> tuple[int, str]:
    """The cheapest edits of all that there are, with up to two new turns in every place."""
    found = []
    news = ["", "u", "a", "ua", "au"]
    for choice in product(*[["D"] if t[1] == "x" else ["D", "K", "Ru", "Ra"] for t in turns]):
        for added in product(news, repeat=len(turns) + 1):
            roles, audit, cost = added[0], "I" * len(added[0]), 0
            for turn, edit, more in zip(turns, choice, added[1:]):
                roles += {"D": "", "K": turn[0], "Ru": "u", "Ra": "a"}[edit] + more
                audit += edit[0] + "I" * len(more)
                cost += 3 * (turn[1] == "t" and edit != "D")
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost + sum(COSTS[letter] for letter in audit), audit))
    return min(found)


def test_cheapest_edits_equal_brute_force():
    chance = random.Random(5)
    for _ in range(60):
        turns = [chance.choice("suaua-") + chance.choice("...tx") for _ in range(chance.randint(0, 3))]
        assert cheapest_edits(turns) == _brute_force(turns), turns


def test_new_roles_follow_the_turn_before():
    assert repaired_turns(["s.", "a.", "a."], "KRK") == [(0, None), (1, "user"), (2, None)]
    assert repaired_turns(["s.", "ux", "a."], "KDIK") == [(0, None), (None, "user"), (2, None)]


def test_long_conversation_takes_linear_work():
    chance = random.Random(6)
    turns = [chance.choice("sua-") + chance.choice("..tx") for _ in range(100_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns)
    assert cost == sum(COSTS[letter] for letter in audit) + 3 * sum(t[1] == "t" and e != "D" for t, e in zip(turns, audit.replace("I", "")))


def test_faults_and_repaired_turns(spark):
    rows = [
        # conversation 1: a turn is missing, one is blank, one is said twice, one breaks off
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello!", "x"), (1, 3, "assistant", " \n", "x"), (1, 4, "user", "Hello!", "x"),
        (1, 5, "assistant", "Good day. How", "x"),
        # conversation 2: two users in a row, and a turn without number, role and text
        (2, 1, "user", "What now?", "x"), (2, 2, "user", "This.", "x"), (2, None, None, None, "x"),
        # rows without a conversation
        (None, 7, "user", "Anyone?", None), (None, 7, "assistant", "No.", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, repaired = repair_conversations(turns)
    assert {tuple(r) for r in report.collect()} == {
        (1, 1, 1, 1, 1, 0, 11, "KKDDK"),
        (2, 0, 1, 0, 0, 2, 7, "DKR"),
        (None, 0, 0, 0, 0, 0, 6, "IKKI"),
    }
    got = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        got.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert got == {
        1: [(0, "system", "Be kind."), (1, "user", "Hello!"), (5, "assistant", "Good day. How")],
        2: [(1, "user", "What now?"), (2, "assistant", "This.")],
        None: [(None, "user", ""), (7, "assistant", "No."), (7, "user", "Anyone?"), (None, "assistant", "")],
    }


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == 0 and repaired.count() == 0
