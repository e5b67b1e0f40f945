"""Removal of lines that several documents share."""

from __future__ import annotations

from importlib import resources

from compare import diff, duckdb_rows

from tessera.llm.line_repeats import remove_repeated_lines
from tessera.llm.queries import unrepeated_lines

FOOTER = "All rights reserved."


def _kept(docs, **options) -> dict:
    return {r.document.doc_id: (r.document.text, r.n_lines, r.n_dropped) for r in remove_repeated_lines(docs, **options).collect()}


def test_equals_reference_sql(spark, sf001):
    sql = resources.files("tessera.llm").joinpath("repeated_lines.sql").read_text(encoding="utf-8")
    _, expected = duckdb_rows(sf001, sql, extra=["documents"])
    only_spark, only_sql = diff(unrepeated_lines(spark, sf001).collect(), expected)
    assert not only_spark and not only_sql


def test_lines_stay_in_the_first_document_alone(spark):
    rows = [
        (3, f"three\n  {FOOTER.upper()}\t\nend"),
        (1, f"{FOOTER}\none\n{FOOTER}"),
        (2, f"{FOOTER}"),
        (4, "short\nÄRZTE UND ÄPFEL\n"),
        (5, "short\närzte und äpfel\nÄrzte und Äpfel"),
        (6, None),
        (7, ""),
    ]
    assert _kept(spark.createDataFrame(rows, "doc_id long, text string")) == {
        1: (f"{FOOTER}\none\n{FOOTER}", 3, 0),
        2: ("", 1, 1),
        3: ("three\nend", 3, 1),
        4: ("short\nÄRZTE UND ÄPFEL\n", 3, 0),
        5: ("short\närzte und äpfel", 3, 1),  # only A to Z are folded
        6: ("", 1, 0),
        7: ("", 1, 0),
    }


def test_threshold_and_odd_rows(spark):
    """Repeated rows and rows without an id are no further documents; clashing columns stay as they are."""
    text = f"{FOOTER}\nown words"
    rows = [(1, text, "a", 1), (1, text, "b", 2), (2, text, "c", 3), (None, text, "d", 4), (None, f"x\n{FOOTER}", "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position string, `a.key` int")
    found = remove_repeated_lines(docs, min_docs=3, min_chars=10)
    assert found.select("document.*").columns == docs.columns
    assert sorted((r.document.position, r.document["a.key"], r.document.text) for r in found.collect()) == [
        ("a", 1, text), ("b", 2, text), ("c", 3, "own words"), ("d", 4, "own words"), ("e", 5, "x"),
    ]
    assert {t for t, _, _ in _kept(docs, min_docs=4).values()} == {text, f"x\n{FOOTER}"}


def test_common_lines_and_empty_table(spark):
    """A line that every document holds, among more lines than common keys are looked up for."""
    docs = spark.range(15_000).selectExpr("id AS doc_id", f"concat('{FOOTER}', '\\n', 'line number ', id div 2) AS text")
    found = remove_repeated_lines(docs)
    assert found.groupBy("n_dropped").count().orderBy("n_dropped").collect() == [(0, 1), (1, 7_499), (2, 7_500)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
