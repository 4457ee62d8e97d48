"""Mend damaged conversations with the cheapest edits that restore the order of speakers.

A whole conversation is an optional system turn, then user and assistant turns
in strict alternation, or nothing at all.  Turns can be kept, given to the
other speaker, deleted or inserted; blank and repeated turns must go, and a
turn that breaks off costs extra if it stays.

What matters of a turn is one of nine symbols, and what matters of all later
turns is the cost of finishing from each of four states.  Less its minimum,
such a cost vector takes few values, so its way across every block of
``BLOCK`` symbols is worked out once, in a table.  A conversation is read from
its end, one lookup a block.  The edits are then traced from its start, block
by block, and each step takes the alphabetically first of the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
# A turn that may stay is its speaker's place in INITIALS (3: any other), and 4 more if it breaks off.
MUST_GO = 8
SYMBOLS = 9
BLOCK = 4
CONVERSATIONS_AT_ONCE = 256

RESULT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


def kept_state(symbol: int, state: int) -> int | None:
    """The state after a turn that stays as it is, or None where its speaker may not follow."""
    speaker = symbol % 4
    if speaker == 0:
        return SYSTEM if state == START else None
    return speaker + 1 if speaker < 3 and FOLLOWS[state] == speaker + 1 else None


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


FINISHED = with_insertions([0, 99, 99, 0])


def before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of finishing from each state before a turn, given that after it."""
    costs = [DELETE + cost for cost in after]
    if symbol != MUST_GO:
        extra = BROKEN_OFF if symbol >= 4 else 0
        for state in range(4):
            kept = kept_state(symbol, state)
            ways = [costs[state], REROLE + extra + after[FOLLOWS[state]]]
            costs[state] = min(ways if kept is None else [*ways, extra + after[kept]])
    return with_insertions(costs)


class BlockTables(NamedTuple):
    vectors: list[tuple[int, ...]]  # cost vectors less their minimum
    to: np.ndarray                  # by vector after a block and block: the vector before it
    cost: np.ndarray                # and what its minimum gains


@cache
def block_tables(length: int) -> BlockTables:
    """The way of every cost vector across every block of so many symbols."""
    if length == 1:
        vectors, steps = [FINISHED], []
        for vector in vectors:  # grows while new vectors come up
            found = [before(symbol, vector) for symbol in range(SYMBOLS)]
            lows = [min(costs) for costs in found]
            plain = [tuple(c - low for c in costs) for costs, low in zip(found, lows)]
            vectors.extend(dict.fromkeys(p for p in plain if p not in vectors))
            steps.append(([vectors.index(p) for p in plain], lows))
        to, cost = np.array(steps).transpose(1, 0, 2)
        return BlockTables(vectors, to, cost)
    one, rest = block_tables(1), block_tables(length - 1)
    join = lambda table: table.transpose(0, 2, 1).reshape(len(one.vectors), -1)  # the first symbol counts most
    return BlockTables(one.vectors, join(one.to[rest.to]), join(one.cost[rest.to] + rest.cost[:, :, None]))


@lru_cache(100_000)
def trace_block(block: tuple[int, ...], after: int, state: int) -> tuple[str, int]:
    """The first of the cheapest edits across a block, and the state that they lead to."""
    costs = [block_tables(1).vectors[after]]
    for symbol in reversed(block):
        costs.append(before(symbol, costs[-1]))
    edits = ""
    for symbol, here, then in zip(block, costs[::-1], costs[-2::-1]):
        while True:
            follows, left = FOLLOWS[state], here[state]
            kept, extra = kept_state(symbol, state), BROKEN_OFF if symbol >= 4 else 0
            if left == DELETE + then[state]:
                edits += "D"
                break
            if left == INSERT + here[follows]:
                edits, state = edits + "I", follows
                continue
            if kept is not None and left == extra + then[kept]:
                edits, state = edits + "K", kept
            else:
                edits, state = edits + "R", follows
            break
    return edits, state


def cheapest_edits(symbols: list[int]) -> tuple[int, str]:
    """The least cost of mending a conversation, and its edits: Delete, Insert, Keep, Rerole."""
    tables = block_tables(BLOCK)
    head = len(symbols) % BLOCK
    blocks = [tuple(symbols[:head]), *(tuple(symbols[i:i + BLOCK]) for i in range(head, len(symbols), BLOCK))]
    at, cost, borders = 0, 0, [0]
    for block in reversed(blocks):
        if not block:
            continue
        found = tables if len(block) == BLOCK else block_tables(len(block))
        code = 0
        for symbol in block:
            code = code * SYMBOLS + symbol
        cost += int(found.cost[at, code])
        at = int(found.to[at, code])
        borders.append(at)
    cost += tables.vectors[at][START]
    state, edits = START, []
    for block, after in zip(filter(None, blocks), reversed(borders[:-1])):
        letters, state = trace_block(block, after, state)
        edits.append(letters)
    edits.append("I" * (FINISHED[state] // INSERT))
    return cost, "".join(edits)


def mend(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and mended turns of one conversation, given its (turn, role, text) in order."""
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = text.rstrip(BLANKS)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if not words.endswith(ENDINGS) else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        speaker = INITIALS.find(role[:1]) if role else -1
        symbols.append(MUST_GO if fault in ("blank", "duplicate") else (speaker if speaker >= 0 else 3) + 4 * (fault == "truncated"))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, edits = cheapest_edits(symbols)
    mended, state, left = [], START, iter(zip(rows, symbols))
    for edit in edits:
        (_, role, text), symbol = next(left) if edit != "I" else ((None, "", ""), 0)
        if edit == "D":
            continue
        state = kept_state(symbol, state) if edit == "K" else FOLLOWS[state]
        mended.append({"role": role if edit == "K" else NAMES[state], "text": text})
    return gaps, *faults.values(), illegal, cost, edits, mended


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest edits, and its turns after them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  Rows are taken by turn, those without one first, and rows
    of one turn by role and text.  A NULL role or text counts as empty, and
    rows without a ``conv_id`` form a conversation of their own.

    ``gaps`` counts turn numbers that are missing; ``blank``, ``duplicate``
    and ``truncated`` rows by their first fault; ``illegal`` neighbours whose
    speakers may not follow each other.  ``audit`` has one letter per edit:
    Delete, Insert, Keep or Rerole.  ``turns`` is what stays.
    """
    kind = turns.schema["conv_id"].dataType
    held = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = RESULT.format(id=kind.simpleString())

    def mend_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = ((conv_id, *mend([row[1:] for row in of])) for conv_id, of in groupby(rows, itemgetter(0)))
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [None, *[pa.int64()] * 6, pa.string(), pa.list_(turn)]
        while some := list(islice(found, CONVERSATIONS_AT_ONCE)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*some), types)], names)

    return held.mapInArrow(mend_all, schema)
