"""Exact top-k search by inner product: tiles of queries and shards, then a tree of merges.

Vectors are dealt into shards of bounded size and every query visits every
shard.  A task holds one shard's matrix, multiplies blocks of queries with it
and keeps each query's best k of the tile.  The short lists are then merged,
a few shards at a time, until one list per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 256
MERGED_LISTS = 8


def tile_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, as 64-bit integers."""
    largest = [int(np.abs(m).max(initial=0)) for m in (queries, vectors)]
    bound = largest[0] * largest[1] * queries.shape[1]
    if bound < 2**53:  # every partial sum is exact in floating point, whose products are much faster
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    if bound < 2**63:
        return queries @ vectors.T
    raise OverflowError("inner products of these vectors do not fit 64-bit integers")


def best_of_tile(scores: np.ndarray, own: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Per query the columns of its k best scores, ties to the lower column; True in ``own`` bars a column."""
    n = scores.shape[1]
    k = min(k, n)
    if int(np.abs(scores).max(initial=0)) < 2**61 // n:
        key = scores * n - np.arange(n)  # one number orders by score, then by column
        key[own] = np.iinfo(np.int64).min
        picked = np.argpartition(key, n - k, axis=1)[:, n - k:]
        yield from (p[~own[row, p]] for row, p in enumerate(picked))
    else:
        for row, barred in zip(scores, own):
            order = np.lexsort((np.arange(n), -row))
            yield order[~barred[order]][:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's k best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers.  Ties go
    to the smaller id, a query never finds its own id, and only vectors of the
    query's length are compared.  Rows without an id or vector, or with a NULL
    component, take no part.
    """
    whole = lambda df: df.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).filter(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    vectors, queries = whole(vectors), whole(queries)
    shards = max(1, ceil(vectors.count() / shard_rows))
    placed = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                            F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.lit(True).alias("asks"), "vec_id", "vector")
    rows = (placed.unionByName(asked).withColumn("length", F.size("vector"))
            .repartition("shard", "length").sortWithinPartitions("shard", "length", "asks", "vec_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, matrix, parts = None, np.zeros(0, np.int64), None, []
        for batch in batches:
            shard, asks, vec_id, length = (batch.column(name).to_numpy(zero_copy_only=False)
                                           for name in ("shard", "asks", "vec_id", "length"))
            values = batch.column("vector").flatten().to_numpy()
            starts = np.append(0, np.cumsum(length))
            change = (np.diff(shard) != 0) | (np.diff(length) != 0) | (np.diff(asks.astype(int)) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1), len(shard)]
            for a, b in zip(cuts, cuts[1:]):
                if (shard[a], length[a]) != tile:
                    tile, parts, matrix = (shard[a], length[a]), [], None
                block = values[starts[a]:starts[b]].reshape(b - a, length[a])
                if not asks[a]:
                    parts.append((vec_id[a:b], block))
                    continue
                if not parts:
                    continue
                if matrix is None:
                    ids, matrix = (np.concatenate(x) for x in zip(*parts))
                for i in range(a, b, QUERY_ROWS):
                    asking = vec_id[i:min(b, i + QUERY_ROWS)]
                    scores = tile_scores(block[i - a:i - a + len(asking)], matrix)
                    best = list(best_of_tile(scores, asking[:, None] == ids[None, :], k))
                    sizes = [len(p) for p in best]
                    row, column = np.repeat(np.arange(len(best)), sizes), np.concatenate(best)
                    found = pa.StructArray.from_arrays([pa.array(-scores[row, column]), pa.array(ids[column])], ["down", "vec_id"])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), found)
                    yield pa.record_batch([pa.array(asking), pa.array(np.full(len(best), tile[0], np.int32)), lists],
                                          ["query_id", "shard", "best"])

    lists = rows.mapInArrow(search, "query_id long, shard int, best array<struct<down: long, vec_id: long>>")
    while True:
        shards = ceil(shards / MERGED_LISTS)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / MERGED_LISTS).cast("int").alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        if shards == 1:
            break
    return (lists.select("query_id", F.posexplode("best").alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"),
                    (-F.col("found.down")).alias("score")))
