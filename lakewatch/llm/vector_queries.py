"""Search jobs over the ``embeddings`` table: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import topk


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by integer inner product.

    Components are quantised to whole 64ths.  Vectors that are NULL or hold a
    NULL or non-finite component take no part.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vectors = (spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").filter(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))
    return topk.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 20)
