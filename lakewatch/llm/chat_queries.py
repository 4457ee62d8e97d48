"""Jobs over chat turns (``conv_id, turn, role, text``) and labelled vectors: each takes its rows and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm import chat_repair, reply_trees


def text_sha256(text):
    return F.sha2(text.cast("binary"), 256)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the mended turns, for every conversation of ``conversations``.

    One that has no rows in ``turns`` has no faults, no edits and no text.
    """
    mended = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = chat_repair.repair_conversations(turns).withColumn("repaired_sha256", text_sha256(mended)).withColumnRenamed("conv_id", "of")
    every = conversations.select("conv_id").distinct()
    return (every.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", text_sha256(F.lit(""))).alias("repaired_sha256")))


def as_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each row, by turn, replies to the one before it."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return (turns.select("conv_id", "turn", "role", "text").withColumn("place", place)
            .select(F.struct("conv_id", "place").alias("message_id"),
                    F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def format_report(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: digests of its turns and of what the model learns to say."""
    read = (reply_trees.format_branches(as_replies(turns))
            .select(F.col("leaf.conv_id").alias("conv_id"), reply_trees.formatted_text(F.col("segments")).alias("formatted"),
                    reply_trees.trained_text(F.col("segments")).alias("trained"))
            .select("conv_id", "formatted", "trained", reply_trees.read_turns(F.col("formatted")).alias("turns")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), text_sha256(lines).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), text_sha256(F.col("trained")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
