"""Mine hard negatives: vectors of another label that score almost as high as an anchor's true matches.

Scores are exact inner products of whole numbers, found by table lookup.  An
anchor's components are cut into groups of eight, and the sums of all 256
subsets of a group are worked out once.  A candidate is held as bit planes,
one byte per plane and group, and each byte picks the sum of the components
where its bits are set.  The sums of a plane are added, shifted by the plane's
place and added up; the highest plane counts negative.

Candidates are dealt into shards of bounded size and anchors into blocks; each
pair of them is one task's work.  It hands on only the best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored

GROUP = 8
SHARD_ROWS = 16_384
BLOCK_ROWS = 4096
# Anchors whose tables fit a core's cache together.
ANCHORS_AT_ONCE = 64
# Scores and a place within a shard share 63 bits.
LARGEST_SCORE = 2**48
LAST = np.iinfo(np.int64).max


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers as bytes by (vector, bit plane, group of eight components), in two's complement."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % GROUP)))
    bits = vectors[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(packed, axis=-1, bitorder="little").astype(np.int64)
    place = 1 << np.arange(packed.shape[1], dtype=np.int64)
    place[-1] *= -1
    return np.einsum("npd,p->nd", bits, place)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By (group, subset, anchor): the sum of the anchor's components in a subset of a group."""
    groups = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 2**GROUP, len(anchors)), anchors.dtype)
    for i in range(GROUP):
        sums[:, 2**i:2**(i + 1)] = sums[:, :2**i] + groups[:, i, None]
    return sums


def scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products by (candidate, anchor) from the anchors' subset sums and the candidates' bytes."""
    total = None
    for plane in reversed(range(packed.shape[1])):
        found = sums[0][packed[:, plane, 0]]
        for group in range(1, len(sums)):
            found += sums[group][packed[:, plane, group]]
        total = -found if total is None else 2 * total + found
    return total


def _packed(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """``vec_id``, ``label``, ``length`` and ``planes``, one row per id; how many rows there are, and the largest possible score."""
    whole = (vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
             .filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)"))
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    rows, most, length = whole.agg(F.count(F.lit(1)), F.max(largest), F.max(F.size("vector"))).first()
    most = most or 0
    if most * most * (length or 0) >= LARGEST_SCORE:
        raise OverflowError(f"inner products must stay below {LARGEST_SCORE}; scale the vectors down")
    planes = most.bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, values = batch.column("length").to_numpy(), batch.column("vector").flatten().to_numpy()
            starts, found = np.cumsum(lengths) - lengths, np.empty(len(lengths), object)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                for row, planed in zip(at, pack_planes(values[starts[at][:, None] + np.arange(length)], planes)):
                    found[row] = planed.tobytes()
            yield pa.record_batch([*(batch.column(c) for c in ("vec_id", "label", "length")), pa.array(found, pa.binary())],
                                  ["vec_id", "label", "length", "planes"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    packed = (whole.withColumn("length", F.size("vector")).mapInArrow(pack, f"vec_id {id_type}, label long, length int, planes binary")
              .groupBy("vec_id").agg(F.min(F.struct("label", "length", "planes")).alias("row")).select("vec_id", "row.*"))
    return stored(packed), rows, most * most * (length or 0)


class Tile:
    """A shard of candidates, by id, and a block of anchors."""

    def __init__(self, table: pa.Table, largest: int):
        length = table.column("length")[0].as_py()
        groups = ceil(length / GROUP)
        table = table.sort_by("vec_id")
        asks = table.column("asks").to_numpy()
        bytes_ = np.frombuffer(b"".join(table.column("planes").to_pylist()), np.uint8).reshape(len(table), -1, groups)
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.ids, self.labels, self.packed = ids[~asks], labels[~asks], bytes_[~asks]
        self.anchor_ids, self.anchor_labels = ids[asks], labels[asks]
        self.anchors = unpack_planes(bytes_[asks]).astype(np.int32 if 2 * largest < 2**31 else np.int64)
        self.bands = table.column("bands").filter(pa.array(asks)).to_pylist() if "bands" in table.column_names else None

    def ordered(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """By anchor, one number per candidate that orders by falling score, then by id."""
        found = scores(subset_sums(self.anchors[anchors]), self.packed[candidates]).T.astype(np.int64)
        return np.arange(len(candidates)) - found * max(1, len(candidates))

    def matches(self, k: int) -> Iterator[tuple]:
        """Each anchor's best candidates of its own label."""
        for label in np.unique(self.anchor_labels):
            asking, own = np.flatnonzero(self.anchor_labels == label), np.flatnonzero(self.labels == label)
            for at in range(0, len(asking) if len(own) else 0, ANCHORS_AT_ONCE):
                some = asking[at:at + ANCHORS_AT_ONCE]
                keys = self.ordered(some, own)
                keys[self.anchor_ids[some][:, None] == self.ids[own][None, :]] = LAST
                best = np.sort(np.partition(keys, min(k, len(own)) - 1, axis=1)[:, :k], axis=1)
                for anchor, row in zip(some, best):
                    row = row[row != LAST]
                    for score, vec_id in zip(-(row // len(own)), self.ids[own[row % len(own)]]):
                        yield self.anchor_ids[anchor], vec_id, score

    def negatives(self, k: int, low: int, high: int) -> Iterator[tuple]:
        """For each match of an anchor, the best candidates of other labels within its band of scores."""
        n = len(self.ids)
        for at in range(0, len(self.anchor_ids) if n else 0, ANCHORS_AT_ONCE):
            some = np.arange(at, min(at + ANCHORS_AT_ONCE, len(self.anchor_ids)))
            keys = self.ordered(some, np.arange(n))
            keys[self.anchor_labels[some][:, None] == self.labels[None, :]] = LAST
            keys.sort(axis=1)
            for anchor, row in zip(some, keys):
                for band in self.bands[anchor]:
                    positive = band["score"]
                    start = np.searchsorted(row, -(high * positive // 100) * n)
                    best = row[start:start + k]
                    best = best[best < (1 - -(-low * positive // 100)) * n]
                    for score, vec_id in zip(-(best // n), self.ids[best % n]):
                        yield self.anchor_ids[anchor], band["vec_id"], positive, vec_id, score


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every anchor and each of its best matches, the hardest negatives.

    ``vectors`` has ``vec_id`` and ``label``, whole numbers, and ``vector``, an
    array of whole numbers; ``anchors`` is a condition on the first two.  An
    anchor's positives are the best other vectors of its label.  Negatives have
    another label and a score between ``low`` and ``high`` percent of the
    positive's, so a positive with a negative score has none.  Ties go to the
    smaller id, and only vectors of the same length are compared.  Rows with a
    NULL, or without components, take no part; of rows that share an id, one
    does: that of the smallest label, then the shortest vector.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    packed, rows, largest = _packed(vectors)
    asking = packed.filter(anchors)
    shards, blocks = max(1, ceil(rows / shard_rows)), max(1, ceil(asking.count() / block_rows))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = packed.withColumn("asks", F.lit(False)).withColumn("shard", part(shards)).withColumn("block", every(blocks))
    tiles = lambda asked: (held.unionByName(asked.withColumn("asks", F.lit(True)).withColumn("block", part(blocks)).withColumn("shard", every(shards)),
                                            allowMissingColumns=True).groupBy("shard", "block", "length"))

    def result(found: Iterator[tuple], names: list[str]) -> pa.Table:
        columns = list(zip(*found)) or [[] for _ in names]
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    def match(table: pa.Table) -> pa.Table:
        return result(Tile(table, largest).matches(positives), ["anchor_id", "vec_id", "score"])

    def contrast(table: pa.Table) -> pa.Table:
        return result(Tile(table, largest).negatives(negatives, low, high), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def best(found: DataFrame, k: int, by: list[str], score: str, vec_id: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), vec_id))).filter(F.col("rank") <= k)

    matches = best(tiles(asking).applyInArrow(match, "anchor_id long, vec_id long, score long"), positives, ["anchor_id"], "score", "vec_id")
    bands = matches.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("bands"))
    asked = stored(asking.join(bands, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    found = tiles(asked).applyInArrow(contrast, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (best(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
