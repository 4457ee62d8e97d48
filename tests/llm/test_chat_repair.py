"""Conversation repair against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache

from lakewatch.llm.chat_queries import repair_report
from lakewatch.llm.chat_repair import BLOCK, block_tables, cheapest_edits, repair_conversations

WHOLE = re.compile("(s?(ua)+)?")


def every_repair(symbols: list[int]) -> tuple[int, str]:
    """The cheapest edits by plain recursion over the speakers written so far, the alphabetically first of equal ones."""
    @cache
    def best(at: int, out: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(symbols) and WHOLE.fullmatch(out) else []
        out = out[-1:] if out.endswith("u") else "ua" if out.endswith("a") else out  # what is written matters no further back
        steps = []
        if inserted < 3:
            steps += [(5, "I", at, out + who, inserted + 1) for who in "ua"]
        if at < len(symbols):
            symbol = symbols[at]
            steps.append((2, "D", at + 1, out, 0))
            if symbol != 8:
                extra = 5 * (symbol >= 4)
                steps += [(1 + extra, "R", at + 1, out + who, 0) for who in "ua"]
                steps.append((extra, "K", at + 1, out + "sua?"[symbol % 4], 0))
        for cost, letter, then, written, again in steps:
            if re.fullmatch("s?(ua)*u?", written) and not (written.startswith("s") and len(written) > 1 and written[1] != "u"):
                left, rest = best(then, written, again)
                found.append((cost + left, letter + rest))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def whole_after(symbols: list[int], edits: str) -> bool:
    """Whether the edits lead to a whole conversation for some choice of the speakers that they name."""
    written, left = {""}, iter(symbols)
    for edit in edits:
        symbol = next(left) if edit != "I" else None
        if edit == "K":
            written = {w + "sua?"[symbol % 4] for w in written}
        elif edit in "IR":
            written = {w + who for w in written for who in "ua"}
    return next(left, None) is None and any(WHOLE.fullmatch(w) for w in written)


def test_block_lookups_find_the_cheapest_and_first_edits():
    rng = random.Random(5)
    for _ in range(400):
        symbols = [rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randrange(10))]
        found = cheapest_edits(symbols)
        assert found == every_repair(symbols), symbols
        assert whole_after(symbols, found[1])


def test_tables_hold_every_block():
    tables = block_tables(BLOCK)
    assert tables.to.shape == (len(tables.vectors), 9**BLOCK)
    assert tables.to.max() < len(tables.vectors) < 200


def test_faults_edits_and_turns_of_small_conversations(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi there", 0), (1, 3, "assistant", "Hello.", 0), (1, 3, "assistant", "Hello.", 0),
            (2, 0, "user", " \n", 0), (3, 0, None, "Who?", 0), (3, 1, "user", None, 0), (3, None, "user", "First.", 0), (None, 5, "user", "No id!", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")  # a column named like a result
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (1, 0, 1, 1, 1, 5, "RDKD")
    assert [(t.role, t.text) for t in first.turns] == [("user", "Be kind."), ("assistant", "Hello.")]
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].turns) == (1, 2, "D", [])
    # "First." has no turn and comes first; the speaker of "Who?" is unknown and becomes the assistant.
    assert (found[3].gaps, found[3].audit, found[3].cost) == (0, "KRD", 3)
    assert [(t.role, t.text) for t in found[3].turns] == [("user", "First."), ("assistant", "Who?")]
    assert found[None].audit == "D"
    gone = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, gone).collect()}
    assert (report[9].cost, report[9].audit, report[9].repaired_sha256[:8]) == (0, "", "e3b0c442")
    assert report[None].audit == "D" and len(report) == 3


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)]
    rows[4000] = (1, 4000, "assistant", "x" * 200_000 + ".")
    schema = "conv_id long, turn long, role string, text string"
    found = repair_conversations(spark.createDataFrame(rows, schema)).first()
    assert (found.cost, found.audit.count("K"), found.audit.count("R"), len(found.turns)) == (1, 8999, 1, 9000)
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
