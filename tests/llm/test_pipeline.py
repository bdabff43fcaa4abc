"""Pipeline stages on small made-up documents with null and repeated ids, texts and sources."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages, keep_one_of_each_group, mix_to_targets, pack_documents, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(start: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + 60))


@pytest.fixture
def documents(spark):
    texts = [
        (1, prose(0)),
        (2, prose(0)),  # a copy under another id
        (3, prose(1)),  # a near copy
        (4, prose(100)),
        (4, prose(200)),  # another text under a used id
        (None, prose(300)),
        (5, prose(400)),
        (5, prose(400)),  # a repeated row
        (6, None),
        (7, ""),
    ]
    return spark.createDataFrame([(i, t, None, "s" if i else None, None) for i, t in texts], COLUMNS)


def test_documents_stay_when_none_is_labelled(spark, documents):
    odd = spark.createDataFrame([(8, "12 + 3 = 15", None, "s", None), (9, "né", None, "s", None)], COLUMNS)
    kept = keep_known_languages(spark, documents.union(odd), "")
    assert kept.columns == documents.columns
    expected = [r["text"] for r in documents.collect() if r["text"]] + ["né"]
    assert Counter((r["text"], r["lang"]) for r in kept.collect()) == Counter((text, "und") for text in expected)


def test_one_document_of_each_group_stays(spark, documents):
    kept = keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    copies = [key for key in found if key[0] in (1, 2, 3)]
    assert len(copies) == 1
    others = {(4, prose(100)), (4, prose(200)), (None, prose(300)), (5, prose(400)), (6, None), (7, "")}
    assert found == Counter([*copies, *others])


def test_mixing_repeats_rows_without_multiplying_them(spark, documents):
    mixed = mix_to_targets(spark, documents, "")
    assert mixed.columns == documents.columns
    found = Counter(r["text"] for r in mixed.collect())
    assert found[prose(300)] == 2  # two of seven parts of 480 words are nearest to two copies of 60
    assert not found[None] and not found[""]
    assert 6 <= sum(found.values()) <= 9 and found[prose(400)] in (0, 2)


def test_stages_take_empty_tables(spark, documents):
    assert keep_known_languages(spark, documents.limit(0), "").isEmpty()
    assert keep_one_of_each_group(spark, documents.limit(0), "").isEmpty()
    assert mix_to_targets(spark, documents.limit(0), "").isEmpty()


def test_any_column_names_pass_unchanged(spark, documents):
    names = ["score", "lang_pred", "_key", "key", "row", "copies", "_text", "size", "a.b"]
    odd = documents.where("text IS NOT NULL")
    for i, name in enumerate(names):
        odd = odd.withColumn(name, F.lit(i))
    for stage in (keep_known_languages, keep_one_of_each_group, mix_to_targets):
        kept = stage(spark, odd, "")
        assert kept.columns == odd.columns
        rows = kept.collect()
        assert rows and all(list(r)[-len(names) :] == list(range(len(names))) for r in rows)


def test_packing_holds_every_row(spark, documents):
    packed = pack_documents(spark, documents, "").collect()
    assert Counter(r["doc_id"] for r in packed) == Counter(r["doc_id"] for r in documents.collect())
    assert sum(r["length"] == 1 for r in packed) == 2  # the null text and the empty one


def test_all_stages_run_one_after_another(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert packed and {r["doc_id"] for r in packed} <= {1, 2, 3, 4, 5, None}
