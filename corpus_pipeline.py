"""Prepare a training corpus from a ``documents`` table, stage by stage.

Toxic documents go, repeated lines go, one document of each group of
near-duplicates stays, the sources are mixed to their target weights, and the
result is tokenised and packed into training sequences.  Each stage is a
function of (spark, docs, tables folder) whose result is written as Parquet
and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import line_dedup, minhash, mixing, packing, toxicity
from lakewatch.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a classifier fitted on the ``labels`` table does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < toxicity.REJECT_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out each line that a document of smaller id already holds."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents until it has its share of the words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
