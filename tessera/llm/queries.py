"""Jobs ``job(spark, data_dir) -> DataFrame`` over the corpus tables, one per operator.

Each applies its operator to a whole table and reports the result in flat columns
that can be compared between runs: digests and counts in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import find_leaks
from tessera.llm.html_text import extract_text
from tessera.llm.language_model import score_fluency
from tessera.llm.line_repeats import remove_repeated_lines
from tessera.llm.packing import pack_documents
from tessera.llm.quality_model import fit_quality_model, score_quality
from tessera.llm.quality_rules import judge_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.sharding import interleaved_shards
from tessera.llm.similar import similar_documents
from tessera.llm.token_counts import count_tokens
from tessera.llm.whitening import fit_whitening, whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("document.text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeats(docs).select("document.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document already has, and a digest of the rest."""
    found = remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of five-word shingles and the first document of its group of near copies."""
    found = similar_documents(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its words and its tokens under a unigram vocabulary, to plan budgets and mixtures."""
    return count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), max_tokens=4096)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 40 shards of equal row counts and equal mixture of sources."""
    shards = interleaved_shards(_table(spark, data_dir, "documents"), shards=40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ruled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the plain limits, and whether the weighed rules keep it."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its score under a trigram model of all other documents."""
    return score_fluency(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the classifier's score; the labels of a quarter of the ids are held out from training, to measure it."""
    held_out = lambda c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = _table(spark, data_dir, "labels").where("quality = 1").where(~held_out("doc_id")).select("doc_id")
    model = fit_quality_model(docs, trusted)
    scored = score_quality(docs, model).select("document.doc_id", held_out("document.doc_id").alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its main text."""
    found = extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and each of the eight leading components: its whitened value, for search by plain distance."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(v) for v in model.explained]).cast("array<double>")
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
