"""Mix sources to target weights by repeating and thinning whole documents.

Tokens are summed per source, each source's target is divided by that sum, and
the resulting rate says how often its documents appear: floor(rate) times, and
once more with a probability equal to the fraction.  That draw is a hash of the
document id and a seed, so reruns and recomputed tasks agree.  Document sizes
are heavy-tailed, so one draw can land far from a small source's target; a
source therefore draws with every seed of a fixed set and keeps the seed whose
total comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_RATE = 3
SEEDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return F.xxhash64(doc_id, seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Per source: its size and target.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL
    last, weigh ``weights`` in turn and share the whole size; a target stops
    at ``max_rate`` times the source's size and the excess is shared again by
    weight.  The windows run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("place", F.row_number().over(named))
                  .withColumn("weight", weight)
                  .withColumn("cap", max_rate * F.col("source_size"))
                  .withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of full_at.  level: the share per weight if all before this one are full.
    level = ((F.sum("source_size").over(everything) - F.sum("cap").over(filling) + F.col("cap"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
    return (per_source.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "place", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(sizes: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """Per source: size, target, whole repeats, the fraction left, and the seed of its draws.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(source_targets(sizes).withColumn("repeats", F.floor(rate).cast("int"))
                  .withColumn("fraction", rate - F.col("repeats")).withColumnRenamed("source", "of"))
    drawn = sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
        *(F.sum(F.when(_draw(F.col("doc_id"), F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{k}")
          for k in range(seeds)))
    gap = lambda k: F.abs(F.col(f"s{k}") + F.col("repeats") * F.col("source_size") - F.col("target"))
    best = F.array_min(F.array(*(F.struct(gap(k).alias("gap"), F.lit(k).alias("seed")) for k in range(seeds))))["seed"]
    drawn = drawn.withColumnRenamed("of", "drawn_of")
    return stored(plan.join(drawn, F.col("of").eqNullSafe(F.col("drawn_of")))
                  .select("of", "source_size", "target", "repeats", "fraction", best.alias("seed")))


def copies(doc_id: Column) -> Column:
    """How often a document appears, from its id and its source's plan columns."""
    return F.col("repeats") + (_draw(doc_id, F.col("seed")) < F.col("fraction")).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and word count per document, stored once so that the texts are read once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as its source's plan says, with the input's columns.

    NULL and empty texts have size 0 and are repeated like the rest of their source.
    """
    plan = mixing_plan(document_sizes(docs))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(plan, F.col("row.source").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("row.doc_id")))))
            .select("row.*"))
