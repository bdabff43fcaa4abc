"""Quality rules, source divergence and whitening against plain-Python versions on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from carelake.llm.quality_rules import clean_documents
from carelake.llm.source_divergence import _exact_parts, source_divergence
from carelake.llm.whitening import refine_eigenvectors, whiten
from carelake.workspace import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

PROSE = "The river rose in the night and by morning the lower field was under water. Nobody had seen it this high before."
MENU = "Home | News | Sport | Weather | About"
DECORATED = "BUY!! NOW!! CHEAP!! WATCHES!! HERE!! TODAY!!"

# invented texts: null, empty, white space, junk lines, repeats, letters beyond ASCII
TEXTS = [
    None,
    "",
    " \n\n\t",
    PROSE,
    f"{MENU}\n{PROSE}\n{PROSE}\n\nAll rights reserved.",
    f"{MENU}\n{DECORATED}\n{MENU.lower()}\n{DECORATED.lower()}\n{PROSE[:45]}.",
    "again and again " * 40,
    "one two three four five six seven eight nine " * 2 + "end.",
    "Éa ñu 漢字 😀 x́ word### word&&& # $ % & | < > *" * 3,
    PROSE * 300,
]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_document_counts_equal_plain_ones(spark):
    rnd = random.Random(4)
    drawn = ["".join(rnd.choice(["a ", "b ", "c\n", "é ", "| ", "A\t"]) for _ in range(rnd.randint(0, 120))) for _ in range(60)]
    texts = TEXTS + drawn
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    found = clean_documents(spark.createDataFrame(rows, "doc_id long, text string, kept string").coalesce(1)).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for text, r in zip(texts, found, strict=True):
        counts = plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r["clean_words"] == len(WORD.findall(r["clean_text"]))
        assert not (r["base_failed"] and r["kept"])


def test_junk_lines_go_and_good_text_stays(spark):
    found = clean_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[3]["kept"] and rows[3]["clean_text"] == PROSE
    assert rows[4]["clean_text"] == f"{PROSE}\n{PROSE}\n"
    assert not rows[5]["kept"] and not rows[5]["base_failed"]
    assert clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_divergence(rows, least):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    docs, uses, groups = Counter(), Counter(), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(lower))
        groups.add((lang, source))
        docs.update({(lang, t) for t in terms})
        uses.update((lang, source, t) for t in terms)
    out = []
    for lang, source in groups:
        kept = [t for (x, t), n in docs.items() if x == lang and n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def parts(own, lang=lang, kept=kept):
            counts = {t: sum(uses[lang, s, t] for s in own) for t in kept}
            total = sum(counts.values()) + 5 * len(kept)
            return {t: 1 + (Fraction(10**9 * (counts[t] + 5), total)).__floor__() for t in kept}

        mine, whole = parts([source]), parts(sources)
        pairs = [(sum(abs(mine[t] - theirs[t]) for t in kept), s) for s in sources if s != source for theirs in [parts([s])]]
        terms = [(mine[t] - whole[t], t) for t in kept if uses[lang, source, t] and mine[t] > whole[t]]
        for part, items, top in (("pair", pairs, None), ("term", terms, 3)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:top]
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_divergence_equals_plain_counts(spark):
    rnd = random.Random(9)
    pool = ["word", "Word,", "word.", "two-part", "part", "é", "ÉA", "naïve", "x1y", "1", "...", "tail", "part-part", "zz"]
    rows = [
        (rnd.choice(["en", "en", "en", None, "fr"]), rnd.choice(["a", "b", "b", "b", None, "é"]), " ".join(rnd.choices(pool, k=rnd.randint(0, 9))))
        for _ in range(150)
    ] + [("xx", "only", "rare"), ("xx", "other", None), ("fr", "void", "")] + [("en", "b", "word " * 3000)] * 2
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, docs int")
    found = source_divergence(table.repartition(5), run_dir(spark, "test_divergence"), least=8, top=3)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == plain_divergence(rows, 8)
    assert source_divergence(table.limit(0), run_dir(spark, "test_divergence")).count() == 0


def test_parts_of_large_counts_are_exact():
    count, whole = np.array([5, 10**15, 123456789012345]), np.array([7, 10**15, 987654321098765])
    assert _exact_parts(count, whole).tolist() == [1 + 10**9 * int(c) // int(w) for c, w in zip(count, whole, strict=True)]


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1, 0.5], [4, 4, 4, 2, 2, 1], [3, 3 - 1e-9, 3 - 2e-9, 1, 1e-9, 0]])
def test_refined_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal beyond double precision
        basis = basis @ (3 * np.eye(6) - basis.T @ basis) / 2
    a = basis * np.array(values, np.longdouble) @ basis.T
    found, x = refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-17
    assert np.abs(a @ x - x * found).max() < 1e-17
    for i in range(6):
        if min(abs(values[i] - v) for j, v in enumerate(values) if j != i) > 0.1:
            assert abs(abs(x[:, i] @ basis[:, i]) - 1) < 1e-16


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 5)) * [5, 3, 3, 1, 0.2] + 40
    vectors[:, 4] = vectors[:, 3]  # one component has no variance
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0.0), (901, [1.0, None, 2.0, 3.0, 4.0], 0.0), (902, [float("nan")] * 5, 0.0), (903, [1.0, 2.0], 0.0), (904, [], 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened double").repartition(3)
    found = whiten(table, 32).collect()
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    assert {r["vec_id"] for r in found} == set(range(300)) and {r["component"] for r in found} == {1, 2, 3, 4}
    sums = [int(s) for s in x.sum(axis=0)]
    whitened = np.zeros((300, 4))
    for r in found:
        whitened[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((300 * int(v) - s) ** 2 for v, s in zip(x[r["vec_id"]], sums, strict=True))
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(4):
        own = (x - x.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(own - whitened[:, k]).max(), np.abs(own + whitened[:, k]).max()) < 1e-8
        assert abs({r["explained"] for r in found if r["component"] == k + 1}.pop() - values[-1 - k] / values.sum()) < 1e-12


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    large = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], schema)).collect()
    assert [abs(round(r["whitened"], 9)) for r in large] == [1, 1]
