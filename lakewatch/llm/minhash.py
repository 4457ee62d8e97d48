"""Near-duplicate documents: weighted minhash signatures from thrown darts, banded, then checked exactly.

A document is the multiset of its five-word shingles.  Every unit of weight of
a shingle owns a strip on which hashed darts fall at random ranks, the same
darts in every document that has that unit.  Each dart belongs to one
signature coordinate, and a coordinate keeps its earliest dart, so two
documents agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  Only darts below a rank chosen from the document's weight
are thrown: about k ln k + 2k for k coordinates, however long the text.

Documents that agree on all coordinates of a band share a bucket.  Those that
can't be alike to any other go first: a copy with many words changed has too
few shingles that occur elsewhere at all.  Buckets are never expanded into
their pairs.  Members meet the one whose shingles most others have too, which
makes one class of most groups.  What stays outside such a class is compared
with all its neighbours in blocks, by products of shingle matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lakewatch.llm.components import components
from lakewatch.llm.storage import stored, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
# Weight of a block of texts that are compared at once, and what each text counts besides its own.
BLOCK_WEIGHT, TEXT_WEIGHT = 500_000, 250
UNITS_AT_ONCE = 4096
TEXTS_AT_ONCE = 512
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_B
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``size`` words, repeats kept; a shorter text is one run."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(1, len(codes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(size, len(codes))):
        runs = _mix(runs * _MIX_A + codes[i:i + n] + np.uint64(1))
    return np.sort(runs)


def _weight_units(runs: np.ndarray) -> np.ndarray:
    """One distinct hash per unit of weight: the n-th repeat of a shingle is a unit of its own."""
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    repeat = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    return _mix(runs + repeat.astype(np.uint64) * _MIX_A)


def signature(runs: np.ndarray, k: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The id of the earliest dart of each coordinate."""
    unit = _weight_units(runs)
    limit = (k * np.log(k) + 2 * k) / len(unit)
    while True:
        strips, rank, n = unit, np.zeros(len(unit)), 0
        darts, ranks = [], []
        while len(strips):
            n += 1
            dart = _mix(strips + np.uint64(n * int(_MIX_B) % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            hit = rank < limit
            strips, rank = strips[hit], rank[hit]
            darts.append(dart[hit])
            ranks.append(rank)
        dart = _mix(np.concatenate(darts) ^ _MIX_A)
        order = np.argsort(-np.concatenate(ranks), kind="stable")
        earliest, filled = np.zeros(k, np.uint64), np.zeros(k, bool)
        coordinate = (dart[order] % np.uint64(k)).astype(np.int64)
        earliest[coordinate] = dart[order]  # the last write, the lowest rank, stays
        filled[coordinate] = True
        if filled.all():
            return earliest
        limit *= 1.5


def band_keys(runs: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    rows = signature(runs).reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key * _MIX_A + rows[:, i])
    return key.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle arrays."""
    a, b = np.sort(_weight_units(a)), np.sort(_weight_units(b))
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(a) + len(b) - shared)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            same, keys = [], []
            for text in part.column(1).to_pylist():
                words = (text or "").encode("utf-8", "replace").split()
                same.append(sha256(b" ".join(words)).digest())
                keys.append(band_keys(shingles(words)) if words else np.zeros(0, np.int64))
            yield pa.record_batch([part.column(0), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                  ["doc_id", "words", "buckets"])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            units = [_weight_units(shingles(text.encode("utf-8", "replace").split())) for text in part.column(1).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(units)), [len(u) for u in units]))
            yield pa.record_batch([part.column(0).take(row), pa.array(np.concatenate(units).view(np.int64))], ["doc_id", "unit"])


def shared_weight(texts: DataFrame) -> DataFrame:
    """Per text: ``weight`` of its shingles, ``shared``, the weight that any other of the texts has too, and ``common``.

    The last is larger the more texts have the same shingles, so the copy with
    the fewest changes has the largest of its group.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    units = texts.select("doc_id", "text").mapInArrow(_units, f"doc_id {id_type}, unit long")
    held = units.groupBy("unit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (units.join(held, "unit", "left").groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("weight"), F.count("n").alias("shared"), F.avg(F.log2(F.coalesce("n", F.lit(1)))).alias("common")))


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    cut = lambda text: shingles(text.encode("utf-8", "replace").split())
    return pd.Series([similarity(cut(x), cut(y)) >= SIMILARITY for x, y in zip(a, b)], dtype=bool)


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many units each of one list of texts shares with each of another."""
    rows = [np.repeat(np.arange(len(side)), [len(u) for u in side]) for side in (a, b)]
    every, unit = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    columns = np.split(unit, [len(rows[0])])
    both = np.isin(np.arange(len(every)), columns[0]) & np.isin(np.arange(len(every)), columns[1])
    place, found = np.cumsum(both) - 1, np.zeros((len(a), len(b)))
    rows, columns = zip(*((r[both[c]], place[c[both[c]]]) for r, c in zip(rows, columns)))
    for low in range(0, int(both.sum()), UNITS_AT_ONCE):
        held = []
        for side, r, c in zip((a, b), rows, columns):
            now = (c >= low) & (c < low + UNITS_AT_ONCE)
            held.append(np.zeros((len(side), UNITS_AT_ONCE), np.float32))
            held[-1][r[now], c[now] - low] = 1
        found += held[0] @ held[1].T
    return found


def _links_of_tile(tile: pa.Table) -> pa.Table:
    asks = tile.column("asks").to_numpy()
    ids, roots = tile.column("doc_id").to_pylist(), tile.column("root").to_pylist()
    units = [_weight_units(shingles(text.encode("utf-8", "replace").split())) for text in tile.column("text").to_pylist()]
    a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = {}
    if len(a) and len(b):
        weight, both = np.array([len(u) for u in units], float), overlaps([units[i] for i in a], [units[i] for i in b])
        for i, j in zip(*np.nonzero(both >= SIMILARITY * (weight[a][:, None] + weight[b][None, :] - both))):
            if roots[a[i]] != roots[b[j]]:  # one link to each class will do
                found[ids[a[i]], roots[b[j]]] = ids[b[j]]
    kind = tile.schema.field("doc_id").type
    return pa.table([pa.array([x for x, _ in found], kind), pa.array(list(found.values()), kind)], ["a", "b"])


def links_in_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between classes: of each ``top`` class's neighbours, every text outside that class is compared with all.

    Texts are dealt into blocks of bounded weight, and a task compares one
    block with another.  So rows grow with the texts, not with their pairs.
    """
    outside = F.col("root") != F.col("top")
    blocks = lambda weight: F.greatest(F.lit(1), F.ceil(F.sum(weight + TEXT_WEIGHT) / BLOCK_WEIGHT)).cast("int")
    sizes = members.groupBy("top").agg(blocks(F.col("weight")).alias("blocks"), blocks(F.when(outside, F.col("weight"))).alias("asking"))
    held = members.join(sizes, "top")
    own, every = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = [side.withColumn("asks", F.lit(asks)).withColumn("i", i).withColumn("j", j).select("asks", "top", "i", "j", "doc_id", "root")
             for side, asks, i, j in ((held.filter(outside), True, own("asking"), every("blocks")), (held, False, every("asking"), own("blocks")))]
    id_type = members.schema["doc_id"].dataType.simpleString()
    return (sides[0].unionByName(sides[1]).join(texts.select("doc_id", "text"), "doc_id").groupBy("top", "i", "j")
            .applyInArrow(_links_of_tile, f"a {id_type}, b {id_type}"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, one row per row of ``docs``.

    Classes are the connected components of the pairs whose shingles are at
    least ``SIMILARITY`` alike.  Texts with the same words are one class; so
    are all texts without words, NULL among them.  A row without an id has no
    class.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    signed = stored(named.mapInArrow(_signatures, f"doc_id {id_type}, words binary, buckets array<long>"))
    # Copies first: one document stands for all with the same words.
    first = stored(signed.groupBy("words").agg(F.min("doc_id").alias("first")))
    members = (signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("buckets").alias("bucket")).distinct())
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"))
    texts = written(named.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "near_duplicates")
    able = stored(shared_weight(texts).filter(F.col("shared") >= SIMILARITY * F.col("weight")))
    placed = stored(members.join(able, "doc_id"))
    # Members of a bucket meet the one that is most like all others, so a group of copies is one class after that.
    leaders = placed.groupBy("bucket").agg(F.max(F.struct("common", "doc_id", "weight", "shared")).alias("leader"))
    most = F.least("shared", "leader.shared")
    pairs = (placed.join(leaders, "bucket").filter("doc_id <> leader.doc_id")
             .filter(most >= SIMILARITY * (F.col("weight") + F.col("leader.weight") - most))
             .select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct())
    text_a, text_b = (texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")) for name in "ab")
    links = stored(pairs.join(text_a, "a").join(text_b, "b").filter(_alike("text_a", "text_b")).select("a", "b"))
    roots = components(links)
    placed = (placed.select("bucket", "doc_id", "weight", "common").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    undone = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                                           F.max(F.struct("common", "root")).alias("top"))
              .filter("low < high AND n > 2").select("bucket", F.col("top.root").alias("top")))
    apart = stored(placed.join(undone, "bucket").select("top", "doc_id", "root", "weight").distinct())
    more = stored(links_in_tiles(apart, texts))
    if more.count():
        roots = components(links.unionByName(more))
    of_words = signed.groupBy("doc_id").agg(F.min("words").alias("words"))
    return (docs.select("doc_id").join(of_words, "doc_id", "left").join(first, "words", "left")
            .join(roots, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.coalesce("root", "first").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, same columns, with one of each class: that of the smallest id.  Rows without an id stay.

    Of rows that repeat an id with the same words, one stays.  Rows that share
    an id but not their words are different texts, and share one verdict.
    """
    classes = near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(classes, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id"))
    if not repeated.count():
        return kept
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    once = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id", F.sha2(words.cast("binary"), 256).alias("words"))
            .agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("kept row")).select("`kept row`.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
