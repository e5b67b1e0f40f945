"""All stages of the corpus pipeline on a sample table."""

from __future__ import annotations

from corpus_pipeline import STAGES, cut_repeated_passages, drop_contaminated, keep_good_texts, keep_one_of_similar, run


def test_stages_keep_columns_and_take_effect(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(STAGES):
        path = f"{tmp_path}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        found = spark.read.parquet(path)
        if number < len(STAGES) - 1:
            assert found.columns == docs.columns
        docs = found
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-2] > 0
    assert run(spark, folder).select("doc_id").distinct().count() == sizes[-1]


def test_all_documents_stay_without_trusted_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a clean text"), (2, None)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.doc_id for r in keep_good_texts(spark, docs, str(tmp_path)).collect()) == [1, 2]


def test_rows_with_repeated_or_null_ids_are_judged_each(spark, tmp_path):
    # Made-up texts of numbered words.
    text = lambda name, n=80: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("a")), (None, text("a")), (None, text("b")), (2, text("c")), (2, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = [(1, text("a")), (2, text("c")), (2, text("d")), (None, text("b"))]
    found = lambda kept: sorted(map(tuple, kept.collect()), key=str)
    assert found(keep_one_of_similar(spark, docs, "")) == sorted(once, key=str)
    assert found(cut_repeated_passages(spark, docs, "")) == sorted(once, key=str)
    spark.createDataFrame([(1, text("b", 30)), (2, text("d", 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert found(drop_contaminated(spark, docs, str(tmp_path))) == sorted([*rows[:3], rows[4]], key=str)
