"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and returns documents of
the same columns; the last returns the packed pieces.  ``run`` saves every stage
as Parquet in the shared checkpoint folder and reads it back, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import find_leaks
from tessera.llm.packing import pack_documents
from tessera.llm.quality_model import fit_quality_model, score_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.similar import similar_documents
from tessera.operators.sizing import broadcast_if_small
from tessera.session import checkpoint_dir, materialize


#: Column that tells rows apart inside a stage.
ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row in ``ROW``, in the order of the ids, null ids last.

    The id itself is the key unless ids are null or repeated; then the numbered rows
    are saved, so that every later use sees the same keys.
    """
    odd = F.col("doc_id").isNull() | (F.col("count") > 1)
    if not docs.groupBy("doc_id").count().agg(F.max(odd)).first()[0]:
        return docs.withColumn(ROW, F.col("doc_id"))
    place = docs.withColumn(ROW, F.monotonically_increasing_id())
    number = F.nullif(F.monotonically_increasing_id(), F.lit(-1))  # never null, but of a nullable type like all columns of a file
    return materialize(place.orderBy(F.col("doc_id").asc_nulls_last(), ROW).withColumn(ROW, number))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no trusted text is there to learn from."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    model = fit_quality_model(docs, trusted)
    if model is None:
        return docs
    scored = score_quality(docs, model)
    return scored.where("score >= 0.7").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = with_row_keys(docs)
    groups = materialize(similar_documents(rows, ROW))
    others = groups.where("component < id").select(F.col("id").alias(ROW)).distinct()
    return rows.join(broadcast_if_small(others), ROW, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go."""
    kept = remove_repeats(with_row_keys(docs), ROW).where("n_removed = 0 or n_removed < n_words")
    return kept.select("document.*").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = with_row_keys(docs)
    found = find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=ROW)
    leaks = materialize(found.select(F.col("doc_id").alias(ROW)).distinct())
    return rows.join(broadcast_if_small(leaks), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_tokens=4096)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the table ``documents`` after all stages."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
