"""Corpus operators on small tables, against plain Python.  All texts are made up for the test."""

from __future__ import annotations

import inspect
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakewatch.llm import divergence, line_dedup, mixing, packing, passages, ppm, topk, toxicity

# Extra columns carry names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), 7, "x") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 90))) for _ in range(25)]
    texts += [None, "", " ", "\n\n", "word", f"start {passage} end", f"{passage}\n\n{passage}", "a b " * 60, "long " * 30_000, "é ñ 日本 😀 x  y"]
    return [(i * 3, t) for i, t in enumerate(texts + texts[:4])]


def test_lines_stay_only_in_the_first_document(spark):
    texts = [(1, "Same line here\nown line one\nshort"), (2, " same LINE here \nshort\nother line\nother line"), (5, "other line"), (7, None), (8, ""),
             (9, "same line here"), (None, "same line here")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert {i: r.text for i, r in got.items()} == {
        1: texts[0][1], 2: "short\nother line\nother line", 5: "", 7: None, 8: "", 9: "", None: "same line here"}
    assert got[2].n_chars == len(got[2].text) and got[2].row == "x"


def test_runs_are_compacted_and_know_every_line_once(spark):
    runs = line_dedup.LineRuns(spark, fan_in=2)
    for batch in range(5):
        rows = [(batch * 10 + i, i, i + batch % 2) for i in range(3)]
        runs.add(spark.createDataFrame(rows, "doc_id long, line_hash long, line_hash_2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.line_hash, r.line_hash_2): r.owner for r in runs.owners().collect()} == {
        (i, i + odd): odd * 10 + i for i in range(3) for odd in (0, 1)}


def test_targets_share_the_whole_and_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 500), (None, 40), ("z", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights a 1, b 2, c 3, z 1, NULL 2: b, a, NULL and z fill up and c takes the rest.
    assert got == pytest.approx({"a": 30, "b": 3, "z": 0, None: 120, "c": 551 - 153})


def test_mix_repeats_whole_documents_and_agrees_with_itself(spark, odd_texts):
    docs = table(spark, odd_texts)
    first, second = (sorted(r.doc_id for r in mixing.mix(docs).collect()) for _ in range(2))
    assert first == second and max(Counter(first).values()) <= 4
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_two_million_blanks_have_the_tokenizers_ids():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoder = packing.Encoder(ranks.read())
    n = 2_000_000
    texts = ["a" + " " * n, "\n" * n + "b", "a b" + " \n\t" * (n // 3) + "c  d", "x" + "\u3000 " * 10_000 + " y" + "\t" * 10_001 + "1", " " * 10_000]
    for text in texts:
        assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_ids_are_the_tokenizers_and_lie_gapless(spark, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = odd_texts + [(1, "ends <|endoftext|> here")]
    pieces = packing.pack(table(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for doc_id, text in texts:
        ids = b"".join(bytes(p.ids) for p in sorted(of_doc[doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    padding = 0
    for held in of_sequence.values():
        held.sort(key=lambda p: p.offset)
        total = sum(p.length for p in held)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))] and total <= 2048
        padding += 0 if total & total - 1 == 0 else 2048 - total
    assert padding <= 0.01 * sum(p.length for p in pieces)


@pytest.mark.parametrize("bucket_strings", [passages.BUCKET_STRINGS, 2])
def test_passages_found_elsewhere_go_word_for_word(spark, odd_texts, bucket_strings):
    words = {i: (t or "").encode().split() for i, t in odd_texts}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(table(spark, odd_texts), bucket_strings).collect()}
    for i, w in words.items():
        stays = [True] * len(w)
        for at in range(len(w) - 34):
            if windows[tuple(w[at:at + 35])] > 1:
                stays[at:at + 35] = [False] * 35
        left = b" ".join(x for x, s in zip(w, stays) if s).decode()
        assert (got[i].n_words, got[i].kept) == (len(w), left)


@pytest.mark.parametrize("bucket_strings", [passages.BUCKET_STRINGS, 1])
def test_passages_of_rows_without_an_id_count(spark, bucket_strings):
    passage = " ".join(f"p{i}" for i in range(40))
    docs = table(spark, [(1, f"start {passage} end"), (None, f"other {passage}"), (2, "short")])
    got = {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs, bucket_strings).collect()}
    assert got == {1: "start end", None: f"other {passage}", 2: "short"}


def test_top_k_equals_all_products_with_ties_and_uneven_lengths(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-3, 4) for _ in range(4 + i % 2)] for i in range(60)} | {100: None, 101: [1, None, 2, 3], 102: []}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(df, df.filter("vec_id % 10 = 0"), 5, shard_rows=7).collect()}
    for q in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i < 60 and i != q and len(v) == len(vectors[q]))
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores[:5]]
    assert topk.top_k(df.limit(0), df, 5).count() == 0


def test_classifier_finds_made_up_insults_in_unseen_texts(spark):
    rng = random.Random(1)
    def text(bad):
        words = [f"word{rng.randrange(200)}" for _ in range(60)]
        return " ".join(words[:30] + ["zorgling", "flumpwit"] * bad + words[30:])
    model = toxicity.fit_texts([text(i % 2) for i in range(200)], [i % 2 for i in range(200)])
    assert min(model.score(text(1)) for _ in range(30)) > 0.5 > max(model.score(text(0)) for _ in range(30))
    scores = spark.createDataFrame([(None,), ("",), ("x",)], "t string").select(toxicity.toxicity_score(F.col("t"), model)).collect()
    assert all(0 <= r[0] <= 1 for r in scores)
    assert 0 <= toxicity.fit_texts([], []).score("x") < 0.5


def test_quality_figures_of_odd_texts(spark, odd_texts):
    got = {r.doc_id: r for r in divergence.quality_figures(table(spark, odd_texts + [(1, "x *y*\n x *y*\nx *y*\nx *y* |")])).collect()}
    assert len(got) == len(odd_texts) + 1
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (9, 17, 9, 1, 8)
    empty = next(got[i] for i, t in odd_texts if t is None)
    assert (empty.n_words, empty.n_repeat_words, empty.diverges) == (0, 0, False)


def test_long_words_count_among_the_common_ones(spark):
    references = divergence.language_references(table(spark, [(1, "однако however notwithstanding однако a"), (2, "notwithstanding однако")]))
    assert references.first().reference.words[:2] == ["однако".encode(), b"notwithstanding"]


def test_distance_is_zero_for_one_shape_and_one_for_disjoint_ones():
    p = np.array([1.0, 3.0, 0.0])
    assert divergence.distance(p, 2 * p) == pytest.approx(0, abs=1e-7)
    assert divergence.distance(p, np.array([0.0, 0.0, 5.0])) == pytest.approx(1)


def test_next_bytes_have_probabilities_after_every_context(spark):
    # All 256 next bytes of some contexts, few of them ever counted; the second part has no counts at all.
    seen = {b"the t": {"h": 5, "o": 2}, b"n the": {" ": 3}, b"zzzzz": {}}
    rows = [(part << ppm.PART_AT | int.from_bytes(context + bytes([byte]), "big"), 0 if part else after.get(chr(byte), 0))
            for context, after in seen.items() for byte in range(256) for part in range(2)]
    got = ppm.gram_probabilities(spark.createDataFrame(rows, "gram long, n long")).collect()
    for context in seen:
        for part in range(2):
            p = np.array([r.p for r in got if r.gram >> 8 == part << ppm.PART_AT - 8 | int.from_bytes(context, "big")])
            assert len(p) == 256 and p.min() > 0 and p.sum() == pytest.approx(1)


def test_word_baseline_equals_plain_counting(spark):
    rng = random.Random(9)
    texts = [(i, " \n".join(rng.choices(["Ab", "ab", "c", "É", "é", f"w{i}"], k=rng.randrange(30)))) for i in range(60)] + [(60, None), (61, "\u00a0 x" * 30_000)]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None] for i, text in texts}
    counts = Counter(w for i, of in words.items() if i % 3 for w in of)
    total = sum(counts.values())
    for r in ppm.score_documents(table(spark, texts), F.col("doc_id") % 3 != 0).collect():
        of = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(of), sum(w in counts for w in of), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in of))


def test_model_of_an_empty_table(spark):
    assert ppm.score_documents(table(spark, []), F.col("doc_id") > 5).count() == 0


def test_order_of_words_matters_to_the_model(spark):
    rng = random.Random(4)
    cycle = ["ab", "cd", "ef", "gh", "ij", "kl"]
    texts = [(i, " ".join(cycle * 20)) for i in range(1, 20)] + [(100, " ".join(cycle * 5)), (101, " ".join(rng.sample(cycle * 5, 30)))]
    score = {r.doc_id: r.score for r in ppm.score_documents(table(spark, texts), F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] / 5


def test_model_knows_unseen_words_from_scrambled_ones(spark):
    rng = random.Random(2)
    parts = ["ba", "ke", "lo", "mi", "tu", "sar", "ven"]
    words = [["".join(rng.choices(parts, k=5)) for _ in range(80)] for _ in range(60)]
    scrambled = [["".join(rng.sample(w, len(w))) for w in text] for text in words[:10]]
    texts = [(i, " ".join(t)) for i, t in enumerate(words)] + [(100 + i, " ".join(t)) for i, t in enumerate(scrambled)] + [(99, None)]
    got = ppm.score_documents(table(spark, texts), F.col("doc_id").between(10, 99), block_chars=9000).collect()
    assert len(got) == 71 and all(math.isfinite(r.score) and r.score <= 0 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert all(score[i] > 0.7 * score[100 + i] for i in range(10))  # the same letters cost far more out of order
    assert next(r for r in got if r.doc_id == 99).n_tokens == 1


def test_no_size_setting_changes_scores(spark):
    rng = random.Random(6)
    texts = [(i, " ".join(f"https://{rng.randrange(900)}.example/{rng.randrange(90)}" for _ in range(12))) for i in range(40)]
    scores = lambda **sizes: {r.doc_id: r.score for r in ppm.score_documents(table(spark, texts), F.col("doc_id") > 5, **sizes).collect()}
    settings = [name for name, p in inspect.signature(ppm.score_documents).parameters.items() if isinstance(p.default, int)]
    assert settings and scores(**dict.fromkeys(settings, 400)) == pytest.approx(scores())
