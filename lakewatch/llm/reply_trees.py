"""Turn reply trees into training conversations: pick each tree's best branches and format them.

Messages name the message that they reply to.  Repeated self-joins double how
far up each message sees, so its branch is known after as many joins as the
depth has binary digits.  Branches are ranked by score, and the messages of
the chosen ones are gathered by walking down the same doubled links.

A formatted conversation is a list of segments.  Their texts follow each other
in what the model reads; those marked ``trained`` are what it learns to say.
Where a message itself holds one of the control strings, a backslash behind
its first character keeps it from being read as one; reading takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Marks of this template and of other common ones.
CONTROL_STRINGS = (TURN_START, ROLE_END, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _behind_first(backslash: str) -> str:
    """A pattern for the place behind a control string's first character, any backslashes there left aside."""
    firsts = sorted({control[0] for control in CONTROL_STRINGS})
    rests = {first: "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first) for first in firsts}
    return "|".join(rf"(?<={re.escape(first)}){backslash}(?=\\*+(?:{rest}))" for first, rest in rests.items())


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _behind_first(""), r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _behind_first(r"\\"), "")


def _one_each(messages: DataFrame) -> DataFrame:
    return (messages.filter("message_id IS NOT NULL").groupBy("message_id")
            .agg(F.min(F.struct("parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), "role", "text")).alias("message"))
            .select("message_id", "message.*"))


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``leaf`` (the last message), ``place`` (0 for the first) and ``message_id`` of the best root-to-leaf branches of every tree.

    A branch's score is the mean of its messages' scores; ties go to the
    smaller leaf.  A message whose parent is NULL or missing starts a tree.
    Messages that reply to each other in a circle belong to no tree.
    """
    links = stored(_one_each(messages).select("message_id", "parent_id", "score"))
    ids = links.select(F.col("message_id").alias("up"))
    replies = stored(links.filter("parent_id IS NOT NULL").join(ids, F.col("parent_id") == F.col("up")).select("message_id", "up", "score"))
    row = ["message_id", "up", "top", "score", "length"]
    done = stored(links.join(replies, "message_id", "left_anti")
                  .select("message_id", F.lit(None).cast(links.schema["message_id"].dataType).alias("up"), F.col("message_id").alias("top"), "score",
                          F.lit(1).cast("long").alias("length")))
    still = replies.select("message_id", "up", F.col("message_id").alias("top"), "score", F.lit(1).cast("long").alias("length"))
    jumps, most, left = [], links.count(), replies.count()
    while left and 2 ** len(jumps) <= most:  # what is left after that many doublings hangs on a circle
        jumps.append(still.select("message_id", "up"))
        above = done.unionByName(still).select(F.col("message_id").alias("above"), F.col("up").alias("next"), F.col("top").alias("new_top"),
                                               F.col("score").alias("more"), F.col("length").alias("longer"))
        moved = stored(still.join(above, F.col("up") == F.col("above"))
                       .select("message_id", F.col("next").alias("up"), F.col("new_top").alias("top"), (F.col("score") + F.col("more")).alias("score"),
                               (F.col("length") + F.col("longer")).alias("length")))
        done, still = done.unionByName(moved.filter("up IS NULL").select(row)), moved.filter("up IS NOT NULL")
        left = still.count()
    best = Window.partitionBy("top").orderBy(F.desc("mean"), "message_id")
    leaves = (done.join(replies.select(F.col("up").alias("message_id")).distinct(), "message_id", "left_anti")
              .withColumn("mean", F.col("score") / F.col("length")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_tree))
    walked = stored(leaves.select(F.col("message_id").alias("leaf"), (F.col("length") - 1).alias("place"), "message_id"))
    for k, jump in enumerate(jumps):  # each adds only the messages that it newly reaches
        further = walked.join(jump, "message_id").select("leaf", (F.col("place") - 2**k).alias("place"), F.col("up").alias("message_id"))
        walked = walked.unionByName(stored(further))
    return walked


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``leaf`` and ``segments``, an array of (text, trained), of every chosen branch.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``; other columns are left out.  A NULL role or text counts as
    empty, a NULL score as 0.  Rows without an id take no part; of rows that
    share one, the least does.
    """
    says = _one_each(messages).select("message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (best_branches(messages, per_tree).join(says, "message_id").groupBy("leaf")
             .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns")))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    return turns.select("leaf", F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(TURN_START), escaped(turn.role), F.lit(ROLE_END)), F.lit(False)),
        segment(escaped(turn.text), turn.role == "assistant"),
        segment(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """What the model reads."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """What the model learns to say, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.trained), lambda s: unescaped(s.text)), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    parts = F.transform(turns, lambda turn: F.split(F.substring(turn, len(TURN_START) + 1, 2**31 - 1), re.escape(ROLE_END)))
    return F.transform(parts, lambda part: F.struct(unescaped(part[0]).alias("role"), unescaped(part[1]).alias("text")))
