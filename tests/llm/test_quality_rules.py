"""Text measures against plain Python, and the votes on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm.quality_rules import RULES, judge_quality, rule_weights, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "é🙂 #*$%&|<>!\n" * 3, "a\r\nb\x0bc\x0cd e"]
    for size in (5, 12, 60, 300, 3000):
        texts += ["".join(rng.choice("abcdé") + rng.choice([" ", "  ", "\n"]) for _ in range(size)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_measures(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_texts_that_fail_one_rule_are_told_from_good_ones():
    fine = (1,) * len(RULES)
    prior, ratios = rule_weights([(fine, 900), ((-1, *fine[1:]), 40), ((1, -1, -1, *fine[3:]), 40), ((0, *fine[1:]), 20)])
    odds = lambda votes: prior + sum(r[v] for r, v in zip(ratios, votes, strict=True) if v)
    assert odds(fine) > 0 and odds((0, *fine[1:])) > 0
    assert odds((-1, *fine[1:])) < 0 and odds((1, -1, -1, *fine[3:])) < 0


@pytest.mark.parametrize("rule", range(len(RULES)))
def test_a_common_kind_of_text_is_kept_though_one_rule_is_against_it(rule):
    votes = lambda *against: tuple(-1 if i in against else 1 for i in range(len(RULES)))
    others = [i for i in range(len(RULES)) if i != rule]
    junk = [votes(*others[:2]), votes(*others[2:4])]
    prior, ratios = rule_weights([(votes(), 6300), (votes(rule), 3000), *[(v, 350) for v in junk]])
    odds = lambda votes: prior + sum(r[v] for r, v in zip(ratios, votes, strict=True) if v)
    assert odds(votes()) > 0 and odds(votes(rule)) > 0
    assert max(map(odds, junk)) < 0


def test_counts_of_symbol_runs_and_of_words_without_letters(spark):
    docs = spark.createDataFrame([(1, "a$$$ b### c%% | - é 7 &&&&&&"), (2, None)], "doc_id long, text string")
    assert [(r.n_symbol_runs, r.n_letterless) for r in text_measures(docs).orderBy("doc_id").collect()] == [(4, 3), (0, 0)]


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    assert [0 < r.quality < 1 for r in judge_quality(docs).collect()] == [True] * 3
    assert judge_quality(docs.limit(0)).collect() == []
