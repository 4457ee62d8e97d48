"""Corpus jobs over the ``documents`` table: each takes (spark, tables folder) and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import divergence, line_dedup, minhash, mixing, packing, passages, ppm, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labels of three folds out of four."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(id_fold(F.col("doc_id"), 4) != 2)
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", (id_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many an earlier document already holds, and a digest of the text that stays."""
    marked = line_dedup.mark_repeated_lines(table(spark, tables_dir, "documents"))
    return marked.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the mix of weighted sources takes, repeats counted."""
    sizes = mixing.document_sizes(table(spark, tables_dir, "documents"))
    plan = mixing.mixing_plan(sizes)
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * mixing.copies(F.col("doc_id"))).alias("taken")))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer, keep_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates, named by the class's smallest document id."""
    return minhash.near_duplicate_classes(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it is kept.

    Texts of under 50 words, or with over half their words in repeated
    three-word runs, fail outright; the others are judged by how far they
    diverge from their language.
    """
    figures = divergence.quality_figures(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return figures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & ~F.col("diverges")).alias("kept"), "word_distance", "class_distance")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages found elsewhere too, and a digest of the words that stay."""
    left = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a byte model of nine tenths of them, beside a word-frequency baseline."""
    docs = table(spark, tables_dir, "documents")
    scored = ppm.score_documents(docs, id_fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
