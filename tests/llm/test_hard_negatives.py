"""Hard negatives against plain products and sorting.  All vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from lakewatch.llm.hard_negatives import mine_hard_negatives, pack_planes, scores, subset_sums, unpack_planes

SCHEMA = "vec_id long, label int, vector array<int>, shard int"  # one column named like an internal one


def brute_force(rows: dict[int, tuple[int, list[int]]], anchors: list[int], k: int, n: int) -> set[tuple]:
    found = set()
    for a in anchors:
        label, vector = rows[a]
        score = {i: int(np.dot(vector, v)) for i, (_, v) in rows.items() if i != a and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:k]:
            fits = [i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:n], 1)}
    return found


def test_bytes_of_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(-300, 300, (50, 13)), rng.integers(-300, 300, (7, 13))
    packed = pack_planes(vectors, 10)
    assert (unpack_planes(packed)[:, :13] == vectors).all()
    assert (scores(subset_sums(np.pad(anchors, ((0, 0), (0, 3)))), packed) == vectors @ anchors.T).all()


def test_negatives_equal_a_search_of_everything(spark):
    rng = np.random.default_rng(3)
    rows = {int(i): (int(rng.integers(3)), rng.integers(-4, 9, 5 if i % 9 else 11).tolist()) for i in rng.choice(10_000, 400, replace=False)}
    rows |= {20_000 + i: (i % 2, [0, 0, 0, 0, 0]) for i in range(4)}  # scores of 0
    odd = [(20_100, None, [1] * 5, 0), (20_200, 1, None, 0), (20_300, 1, [1, None, 1, 1, 1], 0), (20_400, 1, [], 0), (None, 1, [1] * 5, 0)]
    table = spark.createDataFrame([(i, *row, 0) for i, row in rows.items()] * 2 + odd, SCHEMA)  # every row twice
    anchors = [i for i in rows if i % 5 == 0]
    found = [tuple(r) for r in mine_hard_negatives(table, "vec_id % 5 = 0", 3, 4, shard_rows=90, block_rows=30).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, anchors, 3, 4)


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").count() == 0
    one = spark.createDataFrame([(1, 1, [1, 2], 0)], SCHEMA)
    assert mine_hard_negatives(one, "vec_id % 5 = 0").count() == 0
    assert mine_hard_negatives(one, "vec_id = 1").count() == 0
