"""Toxicity scores from a linear classifier over character n-grams scaled by log-count ratios.

A text's features are the frequencies of its character n-grams, hashed into a
fixed number of slots; the square root keeps one frequent n-gram from drowning
the rest.  Each slot is scaled by the naive Bayes log-count ratio of the toxic
and the clean class, and a logistic regression with L2 penalty is fitted on
the scaled features.  Ratio and regression weight multiply into one number per
slot, so a model is one fixed array whatever the corpus size, and scoring is a
map over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (4, 6)
SLOT_BITS = 20
# The fit looks at the whole texts of at most this many labelled rows of each class, picked by a hash of the id.
MAX_TOXIC_ROWS, MAX_CLEAN_ROWS = 2000, 3000
# Slots found in fewer training texts, or about as common in both classes, get no weight.
MIN_TEXTS, MIN_RATIO = 3, 0.7
REJECT_FROM = 0.3
_STEP, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram slots of a whole text and their values; white space counts as one blank."""
    words = " ".join((text or "").lower().split())
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    gram, found = codes, []
    for n in range(2, max(ORDERS) + 1):
        if len(gram) < 2:
            break
        gram = gram[:-1] * _STEP + codes[n - 1:]
        if n in ORDERS:
            found.append(((gram * _MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    slots = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
    counts = np.diff(np.append(first, len(slots)))
    return slots[first], np.sqrt(100.0 * counts / len(slots)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram slot, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of the toxic class, 0 to 1."""
        slots, values = features(text)
        margin = float(self.weights[slots] @ values) + self.bias
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -500.0, 500.0))))


def fit_texts(texts: list[str | None], toxic: list[int], class_weight: tuple[float, float] = (1.0, 1.0),
              epochs: int = 80, rate: float = 0.02, penalty: float = 3e-3) -> ToxicityModel:
    """Fit on texts held in memory.

    ``class_weight`` says how many labelled rows a clean and a toxic text stand
    for.  Without texts of both classes every score is the smoothed share.
    """
    size, y = 1 << SLOT_BITS, np.asarray(toxic, np.float64)
    weight = np.where(y > 0, class_weight[1], class_weight[0])
    prior = (weight @ y + 0.5) / (weight.sum() + 1.0)
    bias = float(np.log(prior / (1.0 - prior)))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(size, np.float32), bias if len(y) else -10.0)
    in_toxic, in_clean, n_texts = np.full(size, 0.1), np.full(size, 0.1), np.zeros(size, np.int32)
    for text, label in zip(texts, y):
        slots, values = features(text)
        (in_toxic if label else in_clean)[slots] += values
        n_texts[slots] += 1
    ratio = np.log(in_toxic / in_toxic.sum()) - np.log(in_clean / in_clean.sum())
    used = (n_texts >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO)
    names = np.flatnonzero(used)
    rank = np.cumsum(used, dtype=np.int32) - 1
    doc, slot, value = [], [], []
    for i, text in enumerate(texts):
        slots, values = features(text)
        keep = used[slots]
        doc.append(np.full(int(keep.sum()), i, np.int32))
        slot.append(rank[slots[keep]])
        value.append(values[keep] * ratio[slots[keep]].astype(np.float32))
    doc, slot, value = np.concatenate(doc), np.concatenate(slot), np.concatenate(value)
    # Full-batch Adam: the problem is convex and its size is bounded by the training rows.
    w = np.zeros(len(names) + 1)  # the last weight is the bias
    w[-1] = bias
    m, v, share = np.zeros_like(w), np.zeros_like(w), weight / weight.sum()
    for step in range(1, epochs + 1):
        margin = np.bincount(doc, weights=w[slot] * value, minlength=len(y)) + w[-1]
        gap = (1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))) - y) * share
        slope = np.append(np.bincount(slot, weights=gap[doc] * value, minlength=len(names)), gap.sum())
        slope[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[names] = w[:-1] * ratio[names]
    return ToxicityModel(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic 0/1) covers; other columns are never read.

    Rows without an id or a label are left out.  Only a bounded pick of rows
    reaches the driver: ``MAX_TOXIC_ROWS`` and ``MAX_CLEAN_ROWS``.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = (known.filter("toxic = 1").orderBy(*order).limit(MAX_TOXIC_ROWS)
              .union(known.filter("toxic = 0").orderBy(*order).limit(MAX_CLEAN_ROWS)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    found = [sum(r.toxic == c for r in rows) for c in (0, 1)]
    weight = tuple(max(1.0, totals.get(c, 0) / max(1, found[c])) for c in (0, 1))
    return fit_texts([r.text for r in rows], [r.toxic for r in rows], weight)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The model's score of each whole text; NULL and empty texts get a score too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
