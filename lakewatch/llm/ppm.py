"""Score texts with a language model: prediction by partial matching over bytes.

A byte is predicted from the ``ORDER`` bytes before it, blanks between words
included.  If that context never had the byte, the model escapes to a context
one byte shorter, and so on down to none, each time leaving out the bytes that
the longer context would have predicted.  How likely an escape is depends on
the context's counts and is estimated from the corpus, by holding out each
occurrence in turn.

Each of the corpus's main languages has counts of its own, as the first part
of every context.  A document's code names its language before its text, so
its score holds the share of documents in that language as well.

A gram is a context and its next byte, as one number.  Grams are counted in
blocks of documents and added up.  Each order's probabilities follow from the
order below by a join on the gram without its first byte; a context has at
most 256 next bytes, and a gram at most 256 longer ones, so no key is large.
Every distinct gram is scored once, and its score goes back to the blocks that
hold it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.storage import written

# Bytes of context; a gram, its language and the number of its text in a batch fit 63 bits.
ORDER = 5
PART_AT = 8 * ORDER + 8
# Ends a text, and stands before its first byte; words hold no line ends.
END = b"\n"
BLOCK_CHARS = 40_000_000
# Languages with counts of their own, by number of training documents; all others share one more.
OWN_LANGUAGES = 7
TEXTS_AT_ONCE, TEXT_BITS = 128, 7
# Grams that a block gathers before it adds up equal ones.
GRAMS_AT_ONCE = 2_000_000
GRAM, WORD, DOCUMENT = range(3)


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def grams(texts: list[list[bytes]], part: np.ndarray) -> np.ndarray:
    """Every gram of the tokenised texts, words one blank apart, between its part and, in the last ``TEXT_BITS``, the number of its text; sorted."""
    plain = [b" ".join(words[:-1]) + END for words in texts]
    start = END * ORDER
    flat = start + start.join(plain) + bytes(8)
    size = np.array([len(p) for p in plain])
    row = np.repeat(np.arange(len(plain)), size)
    at = row * ORDER
    at += np.arange(len(row))
    key = np.ndarray(len(flat) - 8, ">u8", flat, strides=(1,))[at].astype(np.uint64)  # the eight bytes from each place on
    del at  # a long text has many places, so what follows works in place
    key >>= np.uint64(56 - 8 * ORDER)
    key = key.view(np.int64)
    key |= (part.astype(np.int64) << PART_AT)[row]
    key <<= TEXT_BITS
    key |= row
    key.sort()
    return key


def _add_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts; empties ``found``, to free its memory first."""
    keys, counts = map(np.concatenate, zip(*found))
    found.clear()
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Block, kind and rows of slices that have one of each, with few texts at once."""
    for batch in batches:
        block, kind = (batch.column(c).to_numpy() for c in ("block", "kind"))
        edges = np.flatnonzero((block[1:] != block[:-1]) | (kind[1:] != kind[:-1])) + 1
        for a, b in pairwise([0, *edges.tolist(), len(block)]):
            step = TEXTS_AT_ONCE if b > a and kind[a] == DOCUMENT else max(1, b - a)
            for at in range(a, b, step):
                yield int(block[a]), int(kind[a]), batch.slice(at, min(step, b - at))


def _count_block(block: int, words: Counter, found: list) -> Iterator[pa.RecordBatch]:
    def batch(kind: int, word: pa.Array, gram: pa.Array, n: pa.Array) -> pa.RecordBatch:
        rows = len(word)
        return pa.record_batch([pa.array(np.full(rows, block, np.int32)), pa.array(np.full(rows, kind, np.int32)), word, gram, n],
                               ["block", "kind", "word", "gram", "n"])

    yield batch(WORD, pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64()))
    gram, n = _add_up(found)
    yield batch(GRAM, pa.nulls(len(gram), pa.binary()), pa.array(gram), pa.array(n))


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and grams of each block, with their counts in its training documents; a block's rows follow each other."""
    last, words, found = None, Counter(), []
    for block, _, rows in _runs(batches):
        if block != last:
            if found:
                yield from _count_block(last, words, found)
            last, words, found = block, Counter(), []
        texts = [tokens(t) for t in rows.column("text").to_pylist()]
        trains = rows.column("trains").to_numpy(zero_copy_only=False)
        for text, counted in zip(texts, trains):
            words.update(text if counted else dict.fromkeys(text, 0))
        key = grams(texts, rows.column("part").to_numpy())
        gram = key >> TEXT_BITS
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        found.append((gram[first], np.add.reduceat(trains[key & TEXTS_AT_ONCE - 1].astype(np.int64), first)))
        if len(found) > 1 and sum(len(g) for g, _ in found) > max(GRAMS_AT_ONCE, 1.5 * len(found[0][0])):
            found = [_add_up(found)]
    if found:
        yield from _count_block(last, words, found)


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by order and gram, cut only between contexts."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        order, context = batch.column("order").to_numpy(), batch.column("gram").to_numpy() >> 8
        edges = np.flatnonzero((context[1:] != context[:-1]) | (order[1:] != order[:-1])) + 1
        cut = int(edges[-1]) if len(edges) else 0
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def _context_sums(batch: pa.RecordBatch):
    """A function that adds up a column over each row's context."""
    order, context = batch.column("order").to_numpy(), batch.column("gram").to_numpy() >> 8
    new = np.append(True, (context[1:] != context[:-1]) | (order[1:] != order[:-1]))
    first, place = np.flatnonzero(new), np.cumsum(new) - 1
    return lambda column: np.add.reduceat(column, first)[place]


def _escape_class(order: np.ndarray, total: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Contexts that escape alike: by order, occurrences and distinct next bytes, the larger ones in powers of two."""
    scale = lambda x, most: np.minimum(np.where(x < 4, x, 2 + np.log2(np.maximum(x, 1)).astype(np.int64)), most).astype(np.int64)
    return (order * 24 + scale(total, 23)) * 8 + scale(distinct, 7)


ESCAPE_CLASSES = (ORDER + 1) * 24 * 8


def _count_escapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class of contexts, how often the next byte was known and how often new, each occurrence held out in turn."""
    found = np.zeros((2, ESCAPE_CLASSES))
    for batch in _whole_contexts(batches):
        n = batch.column("n").to_numpy()
        sums = _context_sums(batch)
        total, once = sums(n), n == 1
        left = np.maximum(sums((n > 0).astype(np.int64)) - once, 1)
        of = _escape_class(batch.column("order").to_numpy(), np.maximum(total - 1, 0), left)
        for new in (0, 1):
            rows = (n > 0) & (total > 1) & (once == new)
            found[new] += np.bincount(of[rows], weights=n[rows], minlength=ESCAPE_CLASSES)
    used = np.flatnonzero(found.sum(0))
    yield pa.record_batch([pa.array(used, pa.int32()), *(pa.array(f[used].astype(np.int64)) for f in found)], ["class", "known", "new"])


def _blend(escapes: np.ndarray):
    """Probabilities of one order's grams from their counts and the probabilities after one byte less."""
    def blend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_contexts(batches):
            n, shorter = batch.column("n").to_numpy(), batch.column("shorter").to_numpy()
            sums = _context_sums(batch)
            total, distinct = sums(n), sums((n > 0).astype(np.int64))
            left = np.maximum(1 - sums(np.where(n > 0, shorter, 0.0)), 1e-12)
            escape = np.where(distinct < 256, escapes[_escape_class(batch.column("order").to_numpy(), total, distinct)], 0.0)
            p = np.where(n > 0, n / np.maximum(total, 1) * (1 - escape), escape * shorter / left)
            yield pa.record_batch([batch.column("gram"), pa.array(np.where(total > 0, p, shorter))], ["gram", "p"])

    return blend


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """``gram`` and ``p``, its probability after its context, from ``n``: how often training has it, 0 included."""
    parts = -1 << PART_AT
    mask = F.element_at(F.array(*(F.lit(parts | (1 << 8 * k + 8) - 1).cast("long") for k in range(ORDER + 1))), F.col("order") + 1)
    levels = written(counts.groupBy("gram").agg(F.sum("n").alias("n"))
                     .select(F.explode(F.array(*map(F.lit, range(ORDER + 1)))).alias("order"), "gram", "n")
                     .groupBy("order", F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.sum("n").alias("n")), "language_model", "zstd")
    context = F.shiftright("gram", 8)
    classes = (levels.repartition("order", context).sortWithinPartitions("order", "gram")
               .mapInArrow(_count_escapes, "class int, known long, new long").groupBy("class")
               .agg(F.sum("known").alias("known"), F.sum("new").alias("new")).toArrow())
    escapes = np.full(ESCAPE_CLASSES, 0.5)
    known, new = classes.column("known").to_numpy(), classes.column("new").to_numpy()
    escapes[classes.column("class").to_numpy()] = (new + 0.5) / (known + new + 1.0)
    found = None
    for order in range(ORDER + 1):
        level = levels.filter(F.col("order") == order)
        if found is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            shorter = found.select(F.col("gram").alias("end"), F.col("p").alias("shorter"))
            level = level.join(shorter, F.col("gram").bitwiseAND(F.lit(parts | (1 << 8 * order) - 1).cast("long")) == F.col("end")).drop("end")
        found = level.repartition(context).sortWithinPartitions("gram").mapInArrow(_blend(escapes), "gram long, p double")
    return found


def _sum_documents(prior: np.ndarray, train_tokens: int, distinct: int):
    """Each document's sums; a block's grams and words come before its documents."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, found, scores = None, {}, [], None
        for block, kind, rows in _runs(batches):
            if block != last:
                last, known, found, scores = block, {}, [], None
            if kind == GRAM:
                found.append((rows.column("gram").to_numpy().copy(), rows.column("score").to_numpy().copy()))  # a view would hold all columns
                continue
            if kind == WORD:
                known.update(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()))
                continue
            if scores is None:
                names, scores = map(np.concatenate, zip(*found))
                found, order = [], np.argsort(names)
                names, scores = names[order], scores[order]
            texts = [tokens(t) for t in rows.column("word").to_pylist()]
            part = rows.column("n").to_numpy()
            key = grams(texts, part)
            at, text = np.searchsorted(names, key >> TEXT_BITS), key & TEXTS_AT_ONCE - 1
            score = prior[part] + np.bincount(text, weights=scores[at], minlength=len(texts))
            times = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in texts]
            all_words = np.log10(train_tokens + 0.1 * (distinct + 1))
            base = [float((np.log10(n + 0.1) - all_words).sum()) if train_tokens else 0.0 for n in times]
            yield pa.record_batch([rows.column("doc_id"), rows.column("trains"), pa.array([len(n) for n in times], pa.int64()),
                                   pa.array([int((n > 0).sum()) for n in times], pa.int64()), pa.array(base, pa.float64()), pa.array(score)],
                                  ["doc_id", "trains", "n_tokens", "n_known", "base_score", "score"])

    return total


def score_documents(docs: DataFrame, trains: Column, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every whole text with a model of the documents for which ``trains`` holds.

    Per document: ``doc_id``, ``trains``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    smoothed word frequencies) and ``score``, both log10 probabilities.  A NULL
    text is its end alone.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(chars / block_chars))
    trains = F.coalesce(trains, F.lit(False))
    lang = F.col("lang").cast("string")
    main = [r.lang for r in docs.filter(trains & lang.isNotNull()).groupBy(lang.alias("lang")).count()
            .orderBy(F.desc("count"), "lang").limit(OWN_LANGUAGES).collect()]
    part = F.coalesce(*(F.when(lang == name, i) for i, name in enumerate(main)), F.lit(len(main)))
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), F.lit(DOCUMENT).alias("kind"), "doc_id",
                        part.alias("part"), trains.alias("trains"), F.col("text").cast("binary").alias("text"))
    size = texts.filter("trains").groupBy("part").count().collect()
    prior = np.full(len(main) + 1, 0.5)
    for r in size:
        prior[r["part"]] += r["count"]
    held = written(texts.repartition("block").sortWithinPartitions("block").mapInArrow(
        _count_blocks, "block int, kind int, word binary, gram long, n long"), "language_model", "zstd")
    held_words, held_grams = (held.filter(F.col("kind") == kind) for kind in (WORD, GRAM))
    words = held_words.groupBy("word").agg(F.sum("n").alias("n"))
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    scored = gram_probabilities(held_grams).select("gram", F.log10("p").cast("float").alias("score"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    together = (held_grams.select("block", "kind", "gram").join(scored, "gram")
                .unionByName(held_words.select("block", "kind", "word").join(words, "word"), allowMissingColumns=True)
                .unionByName(texts.withColumnsRenamed({"text": "word", "part": "n"}), allowMissingColumns=True))  # fewer columns make millions of rows smaller
    return (together.repartition("block").sortWithinPartitions("block", "kind")
            .mapInArrow(_sum_documents(np.log10(prior / prior.sum()), train_tokens, distinct),
                        f"doc_id {id_type}, trains boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(train_tokens).cast("long")))
