"""Drop lines that an earlier document already holds, against levelled sorted runs of line hashes.

The runs are an index of every line seen so far, each with the smallest
document id holding it.  Documents come in batches of ascending id.  A batch
is reduced to its distinct lines, merge-anti-joined with the runs, and what is
left becomes a new sorted run.  When a level holds ``fan_in`` runs they are
compacted into one run of the next level, so a batch never meets more than a
few runs however many came before it.

A line's key is the line without surrounding white space and with A-Z
lower-cased.  Keys shorter than ``MIN_KEY_CHARS`` code points are never
dropped.  Rows without a document id are left as they are; rows that share an
id count as one document.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.config import new_run_dir

MIN_KEY_CHARS = 10
BATCHES = 4
FAN_IN = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH = ["line_hash", "line_hash_2"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """The index: sorted runs of (line hash, owner), bucketed alike so that joins between them need no shuffle."""

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN) -> None:
        self._spark, self._fan_in = spark, fan_in
        self._folder = new_run_dir(spark, "line_runs")
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self._buckets, *HASH).write.format("parquet")
         .bucketBy(self._buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self._folder}/{name}").saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self._spark.table(name) for level in self.levels for name in level]

    def owners(self) -> DataFrame:
        """Every line hash seen so far with the smallest document id holding it."""
        found, *rest = self.runs()
        for run in rest:
            found = found.unionByName(run)
        return found

    def add(self, batch: DataFrame) -> None:
        """Add lines (doc_id, hashes) of documents whose ids are all above those added before."""
        fresh = batch.groupBy(*HASH).agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run.select(*HASH).hint("merge"), HASH, "left_anti")
        self.levels[0].append(self._write(fresh))
        for depth, level in enumerate(self.levels):
            if len(level) < self._fan_in:
                break
            merged = self._spark.table(level[0])
            for name in level[1:]:
                merged = merged.unionByName(self._spark.table(name))
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(merged))
            self.levels[depth] = []


def _batch_of(doc_id: Column, docs: DataFrame, batches: int) -> Column:
    """Number a document's batch by where its id lies among the quantiles of all ids."""
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    return sum(((doc_id > F.lit(cut)).cast("int") for cut in sorted(set(cuts or []))), F.lit(0))


def mark_repeated_lines(docs: DataFrame, batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """Per input row: ``row`` (all its columns), ``n_lines``, ``n_dropped`` and ``kept`` (the text that stays).

    A NULL or empty text is one empty line, which stays.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    key = line_key(F.col("line"))
    folder = f"{new_run_dir(spark, 'line_keys')}/lines"
    (rows.filter("doc_id IS NOT NULL")
     .select("doc_id", "text_hash", F.posexplode(F.split(text, "\n")).alias("at", "line"))
     .select("doc_id", "text_hash", "at", key.alias("key"))
     .filter(F.length("key") >= MIN_KEY_CHARS)
     .select("doc_id", "text_hash", "at", F.xxhash64("key").alias(HASH[0]), F.xxhash64(F.lit(1), "key").alias(HASH[1]),
             _batch_of(F.col("doc_id"), docs, batches).alias("batch"))
     .write.partitionBy("batch").parquet(folder))
    lines = spark.read.schema(
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, at int, {HASH[0]} long, {HASH[1]} long, batch int"
    ).parquet(folder)
    index = LineRuns(spark, fan_in)
    for batch in range(batches):
        index.add(lines.filter(F.col("batch") == batch))
    dropped = (lines.join(index.owners(), HASH).filter("doc_id <> owner")
               .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped")))
    split = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
    kept = F.array_join(F.transform(stay, lambda i: split[i]), "\n")
    return (rows.join(dropped, ["doc_id", "text_hash"], "left")
            .select("row", F.size(split).cast("long").alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), text).otherwise(kept).alias("kept")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, same columns, without the lines that a document of smaller id holds."""
    marked = mark_repeated_lines(docs)
    changed = F.col("n_dropped") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("row.text")).alias("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept")).otherwise(F.col("row.n_chars")).cast(
            docs.schema["n_chars"].dataType).alias("n_chars")
    return marked.select(*(new.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns))
