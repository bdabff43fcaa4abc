"""Finding licence notices by a positional index of rare words.

Licence phrases and passages are indexed by their words' positions. How many documents hold each
of these words is counted over the corpus; the words held by the fewest are looked up in a text,
every hit gives the places where a passage would have to start, and the passage is verified there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.arrow_text import text_slices, words

#: Bytes that separate words: ASCII other than digits and letters.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Passage:
    """A licence text to look for: ``key`` must stand word for word, the rest may differ a little."""

    label: str
    text: str
    key: str
    base: bool = False


def phrase(label: str, text: str) -> Passage:
    return Passage(label, text, text, base=True)


PHRASES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)



def gpl_header(version: int) -> Passage:
    """The notice that the GPL asks for at the top of each file."""
    key = f"gnu general public license as published by the free software foundation either version {version}"
    return Passage(f"gpl-{version}.0", f"under the terms of the {key} of the license", key)


#: Customary licence notices.
PASSAGES = (
    Passage("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Passage("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    gpl_header(3),
    gpl_header(2),
    Passage("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Passage("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Passage("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Passage("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Passage("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Passage("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Passage("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use copy modify"),
    Passage("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Passage("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

#: Share of a passage's words that must stand in their places.
COVERAGE = 0.6
#: Rarest words of a passage that are looked up.
ANCHORS = 3


def _vocabulary(passages: tuple[Passage, ...]) -> list[str]:
    return sorted({w for p in passages for w in p.text.split()})


def _codes(column: pa.Array, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary, -1 for all others, and the words of each text."""
    found, counts = words(column, BETWEEN)
    known = pa.array([w.encode() for w in vocabulary], pa.binary())
    return pc.fill_null(pc.index_in(found, value_set=known), -1).to_numpy(), counts


def document_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` occurs; one row per word reaches the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in text_slices(batches, "text"):
            codes, counts = _codes(part.column("text"), vocabulary)
            hit = codes >= 0
            text = np.repeat(np.arange(len(counts)), counts)[hit]
            once = np.unique(text * len(vocabulary) + codes[hit])
            total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": vocabulary, "n": total})

    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    return dict.fromkeys(vocabulary, 0) | {w: n for w, n in counted.collect()}


def license_spans(documents: DataFrame, passages: tuple[Passage, ...] = PHRASES + PASSAGES) -> DataFrame:
    """Every place in every text where a licence phrase or passage stands.

    Returns ``doc_id``, ``n_words`` and ``spans``, an array of ``label``, ``base``, ``start`` (its first
    word, from 0), ``length`` in words and ``coverage`` (share of its words in place), ordered by
    passage and start. Null and empty texts have no words and no spans; repeated rows are scanned
    each.
    """
    vocabulary = _vocabulary(passages)
    held = document_frequencies(documents, vocabulary)
    place = {w: i for i, w in enumerate(vocabulary)}
    index = []
    for p in passages:
        text, key = p.text.split(), p.key.split()
        at = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        anchors = sorted(range(at, at + len(key)), key=lambda i: (held[text[i]], i))[: 1 if p.base else ANCHORS]
        index.append((p, np.array([place[w] for w in text]), anchors, slice(at, at + len(key)), 1.0 if p.base else COVERAGE))
    kind = pa.struct([("label", pa.string()), ("base", pa.bool_()), ("start", pa.int64()), ("length", pa.int64()), ("coverage", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            codes, counts = _codes(part.column("text"), vocabulary)
            ends = np.cumsum(counts)
            some = np.flatnonzero(codes >= 0)
            have, found = codes[some], []
            for number, (p, text, anchors, key, least) in enumerate(index):
                starts = None
                for i in anchors:  # a start must be named by every looked-up word
                    named = some[have == text[i]] - i
                    starts = named if starts is None else np.intersect1d(starts, named, assume_unique=True)
                row = np.searchsorted(ends, starts + key.start, side="right")
                places = starts[:, None] + np.arange(len(text))
                inside = (places >= (ends - counts)[row][:, None]) & (places < ends[row][:, None])
                match = (codes[np.clip(places, 0, len(codes) - 1)] == text) & inside
                good = match[:, key].all(axis=1) & (match.mean(axis=1) >= least)
                for r, s, c in zip(row[good], starts[good], match[good].mean(axis=1), strict=True):
                    first = max(int(s - ends[r] + counts[r]), 0)
                    found.append((int(r), number, {"label": p.label, "base": p.base, "start": first, "length": len(text), "coverage": float(c)}))
            found.sort(key=lambda x: (x[0], x[1], x[2]["start"]))
            per_text = np.bincount([r for r, *_ in found], minlength=len(counts)) if found else np.zeros(len(counts), int)
            spans = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), pa.array([s for *_, s in found], kind))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), spans], ["doc_id", "n_words", "spans"])

    schema = "doc_id long, n_words long, spans array<struct<label: string, base: boolean, start: long, length: long, coverage: double>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan all documents for licence notices: counts, first and last place, labels and a score."""
    spans = license_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    labels = "array_join(sort_array(array_distinct(transform({}, s -> s.label))), ',')"
    return spans.withColumn("_base", F.expr("filter(spans, s -> s.base)")).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.expr("array_min(transform(_base, s -> s.start))").alias("first_word"),
        F.expr("array_max(transform(_base, s -> s.start))").alias("last_word"),
        F.expr(labels.format("_base")).alias("base_labels"),
        F.expr(labels.format("spans")).alias("labels"),
        F.expr("coalesce(array_max(transform(spans, s -> s.coverage)), 0D)").alias("score"),
    )
