"""Quality filtering by rules that vote, weighed by how reliable they turn out to be.

Each rule looks at one property of a text and votes *good* or *bad*, or abstains.
Expectation-maximisation over all texts estimates how often each rule votes so on
good and on bad texts, without labels, and the votes then give each text a
posterior probability of being good.

A rare vote against a text all but rejects it, even alone.  A rule that is alone in
voting against many texts has met a kind of text, such as code, rather than junk:
how often it is wrong is then estimated freely, and its vote alone rejects nothing.

Everything runs in DataFrame functions.  Only the number of texts with each
combination of votes reaches the driver, at most ``3 ** len(RULES)`` rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

_SPACE, _WORD = r"[ \t-\r]", r"[^ \t-\r]"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes good where ``value`` is at most ``good``, bad where it is at least ``bad``, and else abstains."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)


#: Shares of words or letters; texts without words get null values, and no vote.
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", 0.10, 0.30),
    Rule("symbol_runs", "n_symbol_runs / nullif(n_words, 0)", 0.01, 0.10),
    Rule("no_letters", "n_letterless / nullif(n_words, 0)", 0.20, 0.40),
    Rule("exclamations", "n_exclamations / nullif(n_words, 0)", 0.10, 0.30),
    Rule("capitals", "n_capitals / nullif(word_chars, 0)", 0.15, 0.40),
    Rule("repeated_runs", "n_repeat_words / nullif(n_words, 0)", 0.10, 0.20),
    Rule("repeated_words", "if(n_words < 20, null, 1 - n_distinct / n_words)", 0.70, 0.85),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", 0.10, 0.30),
    Rule("word_length", "abs(word_chars / nullif(n_words, 0) - 6)", 2.5, 5.0),
)

#: The most good texts that a rule may vote against, as a share, while it is alone in
#: voting against at most ``COMMON`` of all texts.  Rules are set to be sure of a bad
#: vote; without this, rare texts that fail one rule alone would pass as good ones.
FALSE_ALARMS = 0.002
COMMON = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int = 5) -> Column:
    """How many of the words lie in runs of ``size`` words that occur at least twice."""
    last = F.size(words) - size

    def runs(hashes: Column) -> Column:
        run = lambda i: F.xxhash64(*[hashes[i + k] for k in range(size)])
        return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), last), run))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + size).alias("until"), (a["n"] + i + size - F.greatest(a["until"], i)).alias("n")),
            lambda a: a["n"],
        )

    def repeated(found: Column) -> Column:
        # One number holds the hash, less its lowest bits, and the place; sorted, equal runs are neighbours.
        places = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(found).cast("double")))).cast("long")

        def starts(ordered: Column, m: Column) -> Column:
            same = lambda x, i: (x - F.pmod(x, m) == F.get(ordered, i) - F.pmod(F.get(ordered, i), m)).eqNullSafe(True)
            return F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: F.pmod(x, m).cast("int"))

        keys = lambda m: F.sort_array(F.transform(found, lambda h, i: h - F.pmod(h, m) + i))
        return covered(F.sort_array(_let(places, lambda m: _let(keys(m), lambda ordered: starts(ordered, m)))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(hashes, runs), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(repeated(r)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, characters, symbols and repeats of each whole text; all 0 for a null text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    only = lambda others: F.length(F.regexp_replace("text", others, ""))
    of_words = lambda w: F.struct(F.length(F.array_join(w, "")).alias("word_chars"), F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"), _repeated_words(w).alias("n_repeat_words"), F.size(F.filter(w, lambda x: ~x.rlike(r"[\p{L}\p{N}]"))).alias("n_letterless"))
    of_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    measured = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        _let(F.array_remove(F.split("text", f"{_SPACE}+"), ""), of_words).alias("w"),
        _let(F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)), of_lines).alias("l"),
        only(f"[^{SYMBOLS}]+").alias("n_symbols"),
        F.regexp_count("text", F.lit(rf"([{SYMBOLS}])\1\1")).alias("n_symbol_runs"),
        only("[^!]+").alias("n_exclamations"),
        only(r"\P{Lu}+").alias("n_capitals"),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_lines", "n_exclamations", "n_capitals", "n_symbol_runs", "n_letterless")
    flat = measured.select("*", "w.*", "l.*")
    return flat.select("doc_id", *[F.col(c).cast("long") for c in names])


def rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """(prior log-odds, log-likelihood ratios of each rule's votes) of good against bad texts.

    ``patterns``: combinations of votes with the number of texts that have each.
    The first guess calls texts good that no rule votes against, leaving out rules
    that are alone against more than ``COMMON`` of all texts.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, []
    alone = Counter()
    for votes, n in patterns:
        if votes.count(-1) == 1:
            alone[votes.index(-1)] += n
    unsure = {rule for rule, n in alone.items() if n > COMMON * total}
    good = [0.01 if any(v < 0 and rule not in unsure for rule, v in enumerate(votes)) else 0.99 for votes, _ in patterns]
    for _ in range(rounds):
        share = (sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) + 1) / (total + 2)
        prior, ratios = math.log(share / (1 - share)), []
        for rule in range(len(patterns[0][0])):
            blamed = []
            for side in (good, [1 - g for g in good]):
                cast = [(v[rule], p * n) for p, (v, n) in zip(side, patterns, strict=True) if v[rule]]
                blamed.append((sum(w for v, w in cast if v < 0) + 0.5) / (sum(w for _, w in cast) + 1))
            if rule not in unsure:
                blamed[0] = min(blamed[0], FALSE_ALARMS)
            ratios.append({-1: math.log(blamed[0] / blamed[1]), 1: math.log((1 - blamed[0]) / max(1 - blamed[1], 1e-9))})
        odds = [prior + sum(r[v] for r, v in zip(ratios, votes, strict=True) if v) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-700.0, min(700.0, o)))) for o in odds]
    return prior, ratios


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of each text, each rule's vote (struct ``votes``) and ``quality``, the posterior probability that it is good.

    A text without words gets no votes, and so the share of good texts as its
    quality.  Repeated rows are judged each.
    """
    measures = materialize(text_measures(docs, id_col, text_col))
    voted = measures.withColumn("votes", F.struct(*[rule.vote().alias(rule.name) for rule in RULES]))
    patterns = [(tuple(row["votes"]), row["count"]) for row in voted.groupBy("votes").count().collect()]
    prior, ratios = rule_weights(patterns)
    odds = F.lit(prior)
    for rule, ratio in zip(RULES, ratios, strict=False):
        vote = F.col("votes")[rule.name]
        odds += F.when(vote == 1, ratio[1]).when(vote == -1, ratio[-1]).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
