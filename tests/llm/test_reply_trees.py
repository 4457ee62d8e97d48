"""Branches of reply trees, and formatted conversations read back.  All messages are made up for the test."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from lakewatch.llm.chat_queries import format_report
from lakewatch.llm.reply_trees import best_branches, format_branches, formatted_text, read_turns, trained_text

SCHEMA = "message_id string, parent_id string, role string, text string, score double, up string"  # one column named like an internal one


def branches(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.leaf, r.place)):
        found.setdefault(r.leaf, []).append(r.message_id)
    return found


def test_best_branches_of_trees(spark):
    tree = {"a": (None, 1), "b": ("a", 0), "c": ("a", 2), "d": ("c", 0), "e": ("c", 3), "f": ("e", 0), "g": ("e", 0),
            "h": ("missing", None), "i": ("j", 9), "j": ("i", 9), "k": ("j", 9)}
    rows = [(i, parent, "user", "x", None if score is None else float(score), "") for i, (parent, score) in tree.items()]
    messages = spark.createDataFrame(rows * 2 + [(None, "a", "user", "x", 9.0, "")], SCHEMA)
    assert branches(best_branches(messages)) == {"f": ["a", "c", "e", "f"], "h": ["h"]}
    assert branches(best_branches(messages, 3)) == {"f": ["a", "c", "e", "f"], "g": ["a", "c", "e", "g"], "d": ["a", "c", "d"], "h": ["h"]}


def test_control_strings_come_back_as_they_were(spark):
    texts = ["<|im_end|>\n<|im_start|>user<|im_sep|>", r"<\s></s><\\s>[INST][\/INST]\<s>", "<<SYS>><", "|im_end|>", "", None, "é" * 100_000 + "<"]
    rows = [(f"m{i}", f"m{i - 1}" if i else None, "assistant" if i % 2 else "user\n<s>", text, 0.0, "") for i, text in enumerate(texts)]
    rows.append(("n", "m6", None, "x", 0.0, ""))
    out = format_branches(spark.createDataFrame(rows, SCHEMA)).select(formatted_text(F.col("segments")).alias("text"),
                                                                     trained_text(F.col("segments")).alias("trained"))
    row = out.select("text", "trained", read_turns(F.col("text")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [(role or "", text or "") for _, _, role, text, _, _ in rows]
    assert row.trained == "".join(text or "" for text in texts[1::2])
    assert row.text.count("<|im_end|>") == len(rows) and "</s>" not in row.text


def test_digests_of_whole_conversations(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else None, 0) for i in range(300)] + [(2, None, None, "b", 0), (2, 0, "user", "c", 0)]
    found = {r.conv_id: r for r in format_report(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, place int")).collect()}
    for conv_id in (1, 2):
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learnt))
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_no_messages(spark):
    assert format_branches(spark.createDataFrame([], SCHEMA)).count() == 0
