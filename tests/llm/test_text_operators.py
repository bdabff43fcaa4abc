"""Text operators against plain-Python versions on small made-up rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelake.llm import ngram_join, token_ids
from carelake.llm.language_id import learn_languages, predict_language
from carelake.llm.license_scan import license_spans
from carelake.llm.mixing import mix_sources
from carelake.llm.ngram_join import similar_texts
from carelake.llm.packing import pack_sequences, plan_sequences, token_pieces
from carelake.llm.text_scoring import score_texts
from carelake.llm.token_files import TokenFile, pack_bits, read_token_files, unpack_bits, write_token_files
from carelake.llm.token_ids import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# invented texts: null, empty, white space of all kinds, long runs, letters beyond ASCII, repeats
TEXTS = [
    None,
    "",
    " \n\t ",
    "One  two three\n\n four five.",
    "It's <|endoftext|> plain text, isn't it?",
    "é à ñ ß 漢字かな 😀 x́",
    "same words again and again " * 900,
    "same words again and again " * 900,
    "x" * 5000,
    "tab\tand\x0bfeed\r\nend ",
]


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def documents(spark):
    rows = [(i * 3, text, f"s{i % 3}" if i % 4 else None, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length string")


def ids_of(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, np.uint64).astype(np.uint32)
    data = pack_bits(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpack_bits(data, bits, 1001) == ids).all()


def test_token_files_hold_every_id(spark, documents, tmp_path):
    manifest = write_token_files(documents, str(tmp_path), tokenizer_path("byte_bpe_50k.json")).persist()
    found = {r["doc_id"]: r for r in read_token_files(manifest).collect()}
    start, everything = 0, []
    for i, text in enumerate(TEXTS):
        ids = ids_of("byte_bpe_50k.json", text)
        row = found[i * 3]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
        everything += ids
    files = [TokenFile(r["file"]) for r in manifest.orderBy("first_doc_id").collect()]
    assert [x for f in files for x in f.read(0, f.ids)] == everything
    assert list(files[0].read(1, 1)) == everything[1:2]


def test_token_files_of_an_empty_table(documents, tmp_path):
    manifest = write_token_files(documents.limit(0), str(tmp_path), tokenizer_path("byte_bpe_50k.json"))
    assert read_token_files(manifest).count() == 0


def test_encoder_forgets_pieces_without_changing_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", 20)
    encoder = token_ids.TokenEncoder(tokenizer_path("word_bpe_49k.json"))
    for i in range(12):
        texts = [f"word{i * j} again, and Again {j}" for j in range(8)] + [None]
        ids, counts = encoder.encode(pa.array(texts), 0)
        wanted = [ids_of("word_bpe_49k.json", t) for t in texts]
        assert ids.tolist() == [i for own in wanted for i in own]
        assert counts.tolist() == [len(own) for own in wanted]
        assert len(encoder.index) < 60


def test_packing_keeps_every_piece_whole(spark, documents):
    pieces = token_pieces(documents, tokenizer_path("word_bpe_49k.json"), 64).drop("ids").persist()
    rows = pack_sequences(pieces, 64).collect()
    for i, text in enumerate(TEXTS):
        ids = ids_of("word_bpe_49k.json", text)
        own = sorted((r for r in rows if r["doc_id"] == i * 3), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (s, len(ids[s : s + 64]), crc(ids[s : s + 64])) for s in range(0, len(ids), 64)
        ]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_two_documents_replace_the_smallest_of_a_sequence():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2  # 6 + 3 leaves a gap that 6 + 2 + 2 closes
    plan = plan_sequences(counts, 10)
    assert sorted((int(n), int(s)) for n, _, s, _, _ in plan) == [(2, 0), (3, 1), (6, 0)]


def test_packing_is_close_to_the_least_number_of_sequences():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1500, 5000), minlength=2049)
    least = math.ceil((counts * np.arange(2049)).sum() / 2048)
    assert plan_sequences(counts, 2048)[:, 2].max() < least * 1.01 + 2


def test_mixing_comes_near_the_targets(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 5 == 0 else f"s{i % 5}", int(n)) for i, n in enumerate(rng.integers(0, 60, 3000))]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(sized, str(tmp_path / "a")).collect()
    again = mix_sources(sized, str(tmp_path / "b")).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == 3000
    total, taken, target = sum(n for *_, n in rows), Counter(), {}
    for r in found:
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    weights = dict(zip(["s1", "s2", "s3", "s4", None], [5, 2, 1, 5, 2], strict=True))
    for source, weight in weights.items():
        assert target[source] == pytest.approx(total * weight / 15)
        assert taken[source] == pytest.approx(target[source], abs=30)


def test_mixing_stops_at_three_copies(spark, tmp_path):
    sized = spark.createDataFrame([(1, "a", 10), (2, "b", 990), (3, "c", 0)], "doc_id long, source string, size long")
    found = {r["doc_id"]: r for r in mix_sources(sized, str(tmp_path)).collect()}
    assert (found[1]["target"], found[1]["taken"], found[3]["taken"]) == (30, 30, 0)
    assert found[2]["target"] == pytest.approx(970)


@pytest.mark.parametrize("seed", range(6))
def test_mixing_fills_the_target_beside_a_very_long_document(spark, tmp_path, seed):
    rows = [(0, "a", 10_000), *[(i, "a", 50) for i in range(1, 201)], *[(1000 + i, "b", 100 + i) for i in range(200)]]
    rows += [(2000, None, 7000), (2001, None, 900), (2002, None, 40)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(sized, str(tmp_path), seed=seed).collect()
    for source, smallest in (("a", 50), ("b", 100), (None, 900)):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= smallest
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_longer_documents_are_likelier_in_a_mix(spark, tmp_path):
    rows = [(i, "ab"[i % 2], 400 if i % 4 > 1 else 100) for i in range(4000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), str(tmp_path), weights=(5, 1)).collect()
    share = {n: np.mean([r["taken"] > 0 for r in found if r["source"] == "b" and r["size"] == n]) for n in (100, 400)}
    assert share[400] == pytest.approx(2 * share[100], rel=0.15)  # as the root of their size


def test_license_phrases_stand_word_for_word(spark):
    texts = [None, "", "The MIT-License, the mit\nLicense; MIT licenses", "cc by cc by-nc 4.0: licensed under CC BY NC", "GNU General Public", "apache license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_spans(rows).collect()}
    assert [found[i]["n_words"] for i in range(6)] == [0, 0, 8, 12, 3, 2]
    base = {i: [(s["label"], s["start"]) for s in r["spans"] if s["base"]] for i, r in found.items()}
    assert base == {0: [], 1: [], 2: [("mit", 1), ("mit", 4)], 3: [("cc-by", 0), ("cc-by", 2), ("cc-by", 9)], 4: [], 5: [("apache", 0)]}
    assert "cc-by-nc" in {s["label"] for s in found[3]["spans"]}


def test_gpl_file_headers_name_their_version(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
        " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = [header.format("", 3), header.format("", 2), header.format("Lesser ", 3)]
    found = license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    labels = [{s["label"] for s in r["spans"]} for r in found]
    assert labels[:2] == [{"gpl", "gpl-3.0"}, {"gpl", "gpl-2.0"}] and not {"gpl-2.0", "gpl-3.0"} & labels[2]


def test_languages_are_told_apart_on_unseen_texts(spark):
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "eit"]}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(documents.where("doc_id < 80"))
    unseen = predict_language(documents.where("doc_id >= 80"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in unseen)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "漢")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in predict_language(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r["lang_pred"] for r in predict_language(odd, learn_languages(documents.limit(0))).collect()} == {"und"}


def test_languages_of_few_long_texts_are_learned(spark):
    names = [f"lang{i:02}" for i in range(30)]
    rows = [(i, f"word{i} " * 200, names[i % 30]) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert learn_languages(documents, sample_bytes=500).languages == names


def shingles(text: str | None) -> frozenset:
    found = lowered(text)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(len(found) - 4, min(len(found), 1))))


def test_similar_texts_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(8)
    texts: list[str | None] = [None, "", "two words", "Two  words", "two word"]
    for _ in range(12):
        first = [f"w{n}" for n in rng.integers(0, 5000, rng.integers(20, 120))]
        texts.append(" ".join(first))
        for edits in (0, 1, 1, 2, 4, 8):
            copy = list(first)
            for at in rng.integers(0, len(copy), edits):
                copy[at] = f"e{rng.integers(0, 5000)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    linked = [{j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(texts))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in similar_texts(documents, str(tmp_path)).collect()}
    assert [(found[i]["n_links"], found[i]["class_id"]) for i in range(len(texts))] == [(len(x), c) for x, c in zip(linked, label, strict=True)]


def test_scores_follow_token_counts_and_a_learned_model(spark, documents, tmp_path):
    rows = documents.selectExpr("doc_id", "text", "doc_id % 2 = 1 AS held_out", "length")
    found = {r["doc_id"]: r for r in score_texts(rows, str(tmp_path)).collect()}
    tokens = {i * 3: [*lowered(t), ""] for i, t in enumerate(TEXTS)}
    counts = Counter(t for i, own in tokens.items() if i % 2 == 0 for t in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own))
        assert row["score"] < 0 and math.isfinite(row["score"])


def test_pairs_meet_in_buckets_that_are_split(spark, tmp_path, monkeypatch):
    """Invented texts that all share half their words, and for each a copy just above the threshold."""
    monkeypatch.setattr(ngram_join, "BUCKET", 20)
    rng = np.random.default_rng(12)
    common = [f"c{i}" for i in range(60)]
    rows = []
    for i in range(250):
        own = [f"w{x}" for x in rng.integers(0, 1 << 40, 72)]
        rows += [(2 * i, " ".join(common + own[:60])), (2 * i + 1, " ".join(common + own[:48] + own[60:]))]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert [(r.n_links, r.class_id) for r in found.orderBy("doc_id").collect()] == [(1, i // 2 * 2) for i in range(500)]
    levels = [p for p in tmp_path.iterdir() if p.name.startswith("paths_")]
    assert len(levels) == ngram_join.SPLITS + 1


def test_more_runs_make_up_for_splits():
    assert ngram_join.needed_runs(0.8, 0.9999) == 7
