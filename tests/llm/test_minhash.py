"""Near-duplicate classes against a comparison of all pairs.  All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lakewatch.llm import components, minhash
from lakewatch.llm.minhash import drop_near_duplicates, near_duplicate_classes

SCHEMA = "doc_id long, text string, class_id string, bucket int"  # two columns named like internal ones


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    runs = {}
    for i, text in texts.items():
        words = (text or "").split()
        runs[i] = Counter(tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))) if words else Counter()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = sum((runs[a] & runs[b]).values())
            if a < b and both >= 0.8 * (sum(runs[a].values()) + sum(runs[b].values()) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def mutated(rng, words, changes):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_weight", [minhash.BLOCK_WEIGHT, 3000])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_weight):
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", block_weight)
    rng = random.Random(7)
    first, second = ([f"w{rng.randrange(5000)}" for _ in range(150)] for _ in range(2))
    texts = {i: mutated(rng, first if i % 3 else second, rng.randrange(9)) for i in range(10, 110)}
    texts |= {200 + i: " ".join(f"v{rng.randrange(5000)}" for _ in range(60)) for i in range(20)}
    texts |= {1: None, 2: "", 3: " \n", 4: "one two", 5: "one\ttwo", 6: "three", 7: "a b " * 400, 8: "a b " * 380}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(texts)


def test_one_of_each_class_stays_with_all_columns(spark):
    rows = [(3, "the same words in a row here", "c", 1), (2, "the same words in a  row here", "b", 2), (9, "others", None, None),
            (None, "the same words in a row here", "d", 4)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "class_id", "bucket"]
    assert {r.doc_id for r in kept.collect()} == {2, 9, None}


def test_a_repeated_row_stays_once(spark):
    rows = [(2, "the same words in a row here", "b", 2)] * 2 + [(2, "the same words  in a row here\n", "b", 2), (3, "the same words in a row here", "c", 1),
            (5, None, "d", 4), (5, None, "d", 4), (7, "one text", "e", 5), (7, "quite another", "e", 5), (None, "x", "f", 6), (None, "x", "f", 6)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "class_id", "bucket"]
    assert Counter(r.doc_id for r in kept.collect()) == {2: 1, 5: 1, 7: 2, None: 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_classes(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_no_link_of_the_documents_table_is_lost(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    firsts = {b" ".join(words): i for i, words in sorted(texts.items(), reverse=True) if words}
    units = [minhash._weight_units(minhash.shingles(words.split())) for words in firsts]
    both, weight = minhash.overlaps(units, units), np.array([len(u) for u in units], float)
    alike = np.argwhere(np.triu(both >= 0.8 * (weight[:, None] + weight[None, :] - both), 1))
    ids, found = list(firsts.values()), {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert len(alike)
    assert all(found[ids[i]] == found[ids[j]] for i, j in alike)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df, keep=components.stored: rounds.append(1) or keep(df))
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2000, 2001 + i) for i in range(300)], "a long, b long")
    found = components.components(links).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1001)} | {(2000 + i, 2000) for i in range(301)}
    assert len(rounds) <= 2 * 20 + 2
