"""Remove passages that occur more than once, found exactly with super-k-mers of words.

A window is ``WINDOW_WORDS`` consecutive words.  Its minimiser is the smallest
hash among its short runs of words, so equal windows have equal minimisers,
and neighbouring windows mostly share theirs.  Neighbours with one minimiser
travel to its bucket as one packed string, where the windows are sorted and
equal ones counted word for word.

Minimisers seen once are settled by a count, and their strings never travel.
The strings of a very frequent minimiser would crowd one task; its windows
travel by themselves instead and meet by their own digest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored, written

WINDOW_WORDS = 35
ANCHOR_WORDS = 5
# Strings that one bucket takes; beyond it the bucket's windows are dealt out singly.
BUCKET_STRINGS = 100_000
TEXTS_AT_ONCE = 512
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchors(words: list[bytes]) -> np.ndarray:
    """A hash of each run of ``ANCHOR_WORDS`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = len(words) - ANCHOR_WORDS + 1
    runs = np.zeros(n, np.uint64)
    for i in range(ANCHOR_WORDS):
        runs = (runs + codes[i:i + n] + np.uint64(1)) * _MULTIPLIER
        runs ^= runs >> np.uint64(31)
    return runs


def super_kmers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each super-k-mer, and all anchors."""
    if len(words) < WINDOW_WORDS:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    anchor = anchors(words)
    span, low, width = WINDOW_WORDS - ANCHOR_WORDS + 1, anchor, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    start = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return start, np.diff(np.append(start, len(low))), low[start], anchor


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _list_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A text's distinct minimisers, each with the number of places where its run of words stands."""
    for part in _parts(batches):
        row, names, places = [], [], []
        for i, text in enumerate(part.column("text").to_pylist()):
            _, _, low, anchor = super_kmers(_words(text))
            if len(low):
                low, anchor = np.sort(low), np.sort(anchor)
                low = low[np.append(True, low[1:] != low[:-1])]
                row.append(np.full(len(low), i))
                names.append(low)
                places.append(np.searchsorted(anchor, low, "right") - np.searchsorted(anchor, low, "left"))
        if row:
            at = pa.array(np.concatenate(row))
            yield pa.record_batch([part.column("doc_id").take(at), part.column("text_hash").take(at),
                                   pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(places))],
                                  ["doc_id", "text_hash", "minimiser", "places"])


def _pack_strings(bucket_strings: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            rows = []
            for i, (text, shared) in enumerate(zip(part.column("text").to_pylist(), part.column("shared").to_pylist())):
                words, seen = _words(text), {s["minimiser"]: s["n"] for s in shared}
                start, count, low, _ = super_kmers(words)
                for first, n, minimiser in zip(start.tolist(), count.tolist(), low.view(np.int64).tolist()):
                    if seen.get(minimiser, 0) > bucket_strings:
                        for at in range(first, first + n):
                            window = b" ".join(words[at:at + WINDOW_WORDS])
                            rows.append((i, at, minimiser, None, blake2b(window, digest_size=16).digest()))
                    elif minimiser in seen:
                        rows.append((i, first, minimiser, b" ".join(words[first:first + n + WINDOW_WORDS - 1]), None))
            if rows:
                at, first, minimiser, packed, window = zip(*rows)
                yield pa.record_batch([part.column("doc_id").take(pa.array(at)), part.column("text_hash").take(pa.array(at)),
                                       pa.array(first, pa.int64()), pa.array(minimiser, pa.int64()), pa.array(packed, pa.binary()),
                                       pa.array(window, pa.binary())],
                                      ["doc_id", "text_hash", "first", "minimiser", "packed", "window"])

    return pack


def repeated_windows(strings: list[bytes], times: list[int]) -> list[np.ndarray]:
    """For each distinct packed string, standing ``times`` in the corpus, which of its windows occur more than once."""
    marks, windows = [], []
    for i, packed in enumerate(strings):
        ends = np.flatnonzero(np.frombuffer(packed + b" ", np.uint8) == 32)
        n = len(ends) - WINDOW_WORDS + 1
        marks.append(np.full(n, times[i] > 1))
        start = np.append(0, ends[:-1] + 1)[:n].tolist()
        windows += [(packed[a:b], i, at) for at, (a, b) in enumerate(zip(start, ends[WINDOW_WORDS - 1:].tolist()))]
    windows.sort()
    for a, b in zip(windows, windows[1:]):
        if a[0] == b[0]:
            marks[a[1]][a[2]] = marks[b[1]][b[2]] = True
    return marks


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of each packed string; the rows of a bucket follow each other."""
    def settle(rows: dict[bytes, list[tuple]]) -> list[tuple]:
        marks = repeated_windows(list(rows), [len(places) for places in rows.values()])
        found = []
        for places, mark in zip(rows.values(), marks):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], mark.astype(np.int8), [0]]))).tolist()
            found += [(doc_id, text_hash, first + a, b - a) for doc_id, text_hash, first in places for a, b in zip(edge[::2], edge[1::2])]
        return found

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        doc_id, text_hash, first, n = zip(*found)
        return pa.record_batch([pa.array(doc_id, id_type), pa.array(text_hash, pa.int64()), pa.array(first, pa.int64()), pa.array(n, pa.int64())],
                               ["doc_id", "text_hash", "first", "n"])

    bucket, rows, found, id_type = None, defaultdict(list), [], None
    for part in _parts(batches):
        id_type = part.schema.field("doc_id").type
        for minimiser, packed, *place in zip(*(part.column(c).to_pylist() for c in ("minimiser", "packed", "doc_id", "text_hash", "first"))):
            if minimiser != bucket:
                found += settle(rows)
                bucket, rows = minimiser, defaultdict(list)
            rows[packed].append(tuple(place))
        if len(found) > 20_000:
            yield batch_of(found)
            found = []
    found += settle(rows)
    if found:
        yield batch_of(found)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
            words = _words(text)
            stays = np.ones(len(words), bool)
            for run in runs or ():
                stays[run["first"]:run["first"] + run["n"] + WINDOW_WORDS - 1] = False
            left = [words[i] for i in np.flatnonzero(stays)] if runs else words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8"))
        yield pa.record_batch([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by blanks.

    A word goes if a window over it has the same words as a window that starts
    anywhere else, in the same document or another.  All copies go.  Texts
    shorter than a window stay whole, NULL counts as empty.  Rows without an
    id are compared but left whole.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    listed = written(texts.mapInArrow(_list_minimisers, f"doc_id {id_type}, text_hash long, minimiser long, places long"), "passages")
    shared = stored(listed.groupBy("minimiser").agg(F.sum("places").alias("n")).filter("n > 1"))
    wanted = listed.join(shared, "minimiser").groupBy(*key).agg(F.collect_set(F.struct("minimiser", "n")).alias("shared"))
    wanted = wanted.withColumnsRenamed({"doc_id": "of", "text_hash": "of_hash"})
    same_text = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    strings = texts.join(wanted, same_text).select(*key, "text", "shared").mapInArrow(
        _pack_strings(bucket_strings), f"doc_id {id_type}, text_hash long, first long, minimiser long, packed binary, window binary")
    runs = (strings.filter("packed IS NOT NULL").repartition("minimiser").sortWithinPartitions("minimiser")
            .mapInArrow(_count_buckets, f"doc_id {id_type}, text_hash long, first long, n long"))
    if shared.filter(F.col("n") > bucket_strings).count():
        single = strings.filter("window IS NOT NULL").select(*key, "first", "window")
        again = single.groupBy("window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("window")
        runs = runs.unionByName(single.join(again, "window").select(*key, "first", F.lit(1).cast("long").alias("n")))
    runs = runs.groupBy(*key).agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    return texts.join(runs, key, "left").mapInArrow(_cut_out, f"doc_id {id_type}, n_words long, n_removed long, kept string")
