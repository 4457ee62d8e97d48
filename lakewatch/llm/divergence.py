"""Quality figures of documents, and verdicts how far their histograms diverge from their language's.

Two histograms are compared by Jensen-Shannon distance: the shares of
character classes, and the shares of the language's most common words.  The
references are counted over the whole corpus, per value of the language
column.  Each comparison has a minimum length, below which a document's
histogram is mostly noise and says nothing against it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import stored

COMMON_WORDS = 50
# Shorter texts are not judged by that histogram.  Word shares of a short text scatter, so the limit
# for them is MAX_WORD_DISTANCE + WORD_SCATTER / sqrt(words).
MIN_WORDS, MAX_WORD_DISTANCE, WORD_SCATTER = 50, 0.29, 0.9
MIN_CHARS, MAX_CLASS_DISTANCE = 200, 0.3
# References are sent to every task while there are at most this many languages, and joined by a shuffle beyond.
FEW_LANGUAGES = 2000
TEXTS_AT_ONCE = 512
CLASSES = ("blank", "line end", "lower", "upper", "digit", "stop", "other ASCII", "Latin letter", "other")
_PUNCTUATION = b".,;:!?'\"()-"


def _class_table() -> np.ndarray:
    """The class of each code point below 0x250; all others are ``other``."""
    table = np.full(0x251, CLASSES.index("other"), np.uint8)
    for code in range(0x250):
        c = chr(code)
        table[code] = CLASSES.index(
            "line end" if c == "\n" else "blank" if c.isspace() else "stop" if code < 128 and code in _PUNCTUATION
            else "digit" if "0" <= c <= "9" else "lower" if "a" <= c <= "z" else "upper" if "A" <= c <= "Z"
            else "other ASCII" if code < 128 else "Latin letter" if c.isalpha() else "other")
    return table


_CLASS_OF = _class_table()


def class_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.bincount(_CLASS_OF[np.minimum(codes, 0x250)], minlength=len(CLASSES))


def plain_words(text: str) -> list[bytes]:
    """Words with A-Z lower-cased and sentence punctuation taken off the text."""
    return text.encode("utf-8", "replace").lower().translate(None, _PUNCTUATION).split()


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 to 1; 0 if either is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    gain = lambda x: float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum())
    return max(0.0, (gain(p) + gain(q)) / 2) ** 0.5


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur twice or more in the text, the first included."""
    if len(words) <= size:
        return 0
    codes: dict[bytes, int] = {}
    code = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    run = code
    for i in range(1, size):  # rank each longer run anew, so that numbers stay exact and small
        run = run[:-1] * len(codes) + code[i:]
        order = np.argsort(run, kind="stable")
        rank = np.cumsum(np.append(0, np.diff(run[order]) != 0))
        run = np.empty_like(run)
        run[order] = rank
    again = np.bincount(run)[run] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode("utf-8", "replace").strip()]
    return len(lines) - len(set(lines))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and class counts of a partition; classes are named by their number, the sum of all words by an empty name."""
    words, classes = {}, {}
    for part in _texts(batches):
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            found = plain_words(text or "")
            count = words.setdefault(lang, Counter())
            count.update(found)
            count[b""] += len(found)
            classes[lang] = classes.get(lang, 0) + class_counts(text or "")
    for lang, count in words.items():
        names, sums = list(count), list(count.values())
        n = len(CLASSES)
        yield pa.record_batch([
            pa.array([lang] * (len(names) + n), pa.string()),
            pa.array([None] * len(names) + list(range(n)), pa.int32()),
            pa.array(names + [b""] * n, pa.binary()),
            pa.array(sums + classes[lang].tolist(), pa.int64())], ["lang", "class", "word", "n"])


def language_references(docs: DataFrame) -> DataFrame:
    """Per value of ``lang``, NULL included: its common words, their counts with that of all words, and its class counts."""
    counts = stored(docs.select(F.col("lang").cast("string").alias("lang"), "text")
                    .mapInArrow(_count_by_language, "lang string, class int, word binary, n long")
                    .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (counts.filter("class IS NULL AND word <> X''").withColumn("at", F.row_number().over(by_count))
           .filter(F.col("at") <= COMMON_WORDS))
    rest = counts.filter("class IS NOT NULL OR word = X''").withColumn("at", F.lit(0))
    pick = lambda condition, *what: F.sort_array(F.collect_list(F.when(F.expr(condition), F.struct(*what))))
    return (top.unionByName(rest).groupBy("lang")
            .agg(pick("at > 0", "at", "word", "n").alias("top"), F.max(F.when(F.expr("class IS NULL AND at = 0"), F.col("n"))).alias("all_words"),
                 pick("class IS NOT NULL", "class", "n").alias("classes"))
            .select(F.col("lang").alias("of"), F.struct(F.col("top.word").alias("words"), F.col("top.n").alias("counts"), "all_words",
                                                        F.col("classes.n").alias("classes")).alias("reference")))


def _with_rest(counts: list[int], total: int) -> np.ndarray:
    return np.array([*counts, max(0, total - sum(counts))], np.float64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    white = bytes([0x20, *range(0x09, 0x0E)])
    symbols = b"#*$%&|<>"
    known: dict = {}
    for part in _texts(batches):
        rows = []
        langs, references = part.column("lang").to_pylist(), part.column("reference")
        for i, text in enumerate(part.column("text").to_pylist()):
            text, lang = text or "", langs[i]
            raw = text.encode("utf-8", "replace")
            words = raw.split()
            if lang not in known:
                r = references[i].as_py()
                known[lang] = r["words"], _with_rest(r["counts"], r["all_words"]), np.array(r["classes"], np.float64)
            common, word_reference, class_reference = known[lang]
            plain = plain_words(text)
            count = Counter(plain)
            blanks = len(raw) - len(raw.translate(None, white))
            rows.append((len(words), len(text) - blanks, len(raw) - len(raw.translate(None, symbols)), repeated_lines(text),
                         repeated_words(words), len(plain), len(text),
                         distance(_with_rest([count[w] for w in common], len(plain)), word_reference),
                         distance(class_counts(text).astype(np.float64), class_reference)))
        columns = list(zip(*rows))
        yield pa.record_batch([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:7]), *(pa.array(c, pa.float64()) for c in columns[7:])],
                              ["doc_id", *FIGURES])


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "plain_words", "n_chars", "word_distance", "class_distance")


def quality_figures(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, its two distances, and ``diverges``: the verdict on them.

    NULL texts count as empty.  An empty text is at distance 0 and does not
    diverge, being too short to judge.
    """
    references = stored(language_references(docs))
    if references.count() <= FEW_LANGUAGES:
        references = F.broadcast(references)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} {'double' if name.endswith('distance') else 'long'}" for name in FIGURES)
    judged = (docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
              .join(references, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
              .mapInArrow(_measure, f"doc_id {id_type}, {figures}"))
    words = (F.col("plain_words") >= MIN_WORDS) & (
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_SCATTER / F.sqrt("plain_words"))
    classes = (F.col("n_chars") >= MIN_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    return judged.withColumn("diverges", words | classes)
