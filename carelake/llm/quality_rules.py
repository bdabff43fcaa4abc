"""Line-first cleaning: drop the lines that are no prose, then the documents that lose too much.

Every line is judged on its own by three rules: its punctuation, navigation and boilerplate. What
fails is removed, so a good article under a menu keeps its text. A document is rejected when too
little of it is left, or when the whole text is very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.arrow_text import AS_IS, WHITE, flat_text, sums, text_slices, words

#: One word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: A mark that ends a sentence or a clause before a colon, followed by closing quotes and white space.
SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*(\s|$)"""

#: A word that ends in two or more marks or in a symbol, as shouted or decorated text has them.
DECORATED = r"([!?]{2,}|[#*$%&|<>~^=_+]+[.,]?)(\s|$)"

#: What menus and link lists put between their entries.
SEPARATOR = r"(^|\s)([|»«›‹·•→>/]|::)(\s|$)"

#: Phrases of notices, forms and page furniture.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|copyright (©|\(c\)|\d{4})|privacy policy|terms of (use|service)|cookie policy|"
    r"(use|uses|accept) (of )?cookies|enable javascript|click here|read more|sign (in|up)|log in|subscribe (now|to our)|"
    r"share (this|on)|follow us|powered by|back to top|skip to (main )?content|lorem ipsum|"
    r"(licensed|released) under the|is licensed under|licensed under cc)\b"
)

#: Characters counted as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Words of a window that counts as repeated where it stands twice in a text.
WINDOW = 8


def prose_lines(lines: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Which lines pass all rules. Lines without a word pass: they only separate paragraphs.

    * Punctuation: a line of prose holds the end of a sentence, and at most a third of its words
      are decorated with doubled marks or symbols.
    * Navigation: at most every fourth word is a separator.
    * Boilerplate: a line of up to 30 words holds none of the known phrases.
    """
    decorated, separators = (pc.count_substring_regex(lines, p).to_numpy() for p in (DECORATED, SEPARATOR))
    ended, known = (pc.match_substring_regex(lines, p).to_numpy(zero_copy_only=False) for p in (SENTENCE_END, BOILERPLATE))
    prose = ended & (3 * decorated <= n_words) & (4 * separators <= n_words) & ~(known & (n_words <= 30))
    return prose | (n_words == 0)


def repeated_words(codes: np.ndarray, texts: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Which words lie in a run of ``size`` words that stands at least twice in their text.

    ``codes`` numbers equal words alike and ``texts`` tells whose they are. Runs get equal numbers
    exactly where they are equal: runs of double length are pairs of runs. ``size`` is a power of 2.
    """
    inside = np.zeros(len(codes), bool)
    if len(codes) < size:
        return inside
    run = texts * (codes.max() + 1) + codes
    length = 1
    while True:
        _, run, times = np.unique(run, return_inverse=True, return_counts=True)
        if length == size:
            break
        run = run[:-length] * np.int64(len(times)) + run[length:]
        length *= 2
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(times[run] > 1)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def _measure(texts: pa.Array, least_kept: float) -> dict[str, pa.Array]:
    data, offsets = flat_text(texts)
    in_word = ~WHITE[data]
    sizes = np.diff(offsets)
    found, n_words = words(texts, case=AS_IS)
    owner = np.repeat(np.arange(len(texts)), n_words)
    codes = found.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated = sums(repeated_words(codes, owner), n_words).astype(np.int64)

    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, n_lines = split.flatten(), split.value_lengths().to_numpy().astype(np.int64)
    line_words = pc.count_substring_regex(lines, WORD).to_numpy().astype(np.int64)
    line_owner = np.repeat(np.arange(len(texts)), n_lines)
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    worded = np.flatnonzero(line_words)
    distinct = np.unique(line_owner[worded] * len(lines) + line_codes[worded]) // max(len(lines), 1)
    duplicates = np.bincount(line_owner[worded], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))

    good = prose_lines(lines, line_words)
    ends = np.append(0, np.cumsum(sums(good, n_lines))).astype(np.int32)
    clean = pc.binary_join(pa.ListArray.from_arrays(ends, lines.filter(pa.array(good))), "\n")
    clean_words = sums(line_words * good, n_lines).astype(np.int64)

    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    out = {
        "clean_text": clean,
        "n_words": n_words,
        "word_chars": sums(in_word & (data & 0xC0 != 0x80), sizes),
        "n_symbols": sums(SYMBOLS[data], sizes),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated,
        "clean_words": clean_words,
        "base_failed": failed,
        "kept": ~failed & (clean_words >= least_kept * n_words),
    }
    return {k: v if isinstance(v, pa.Array) else pa.array(v if v.dtype == bool else v.astype(np.int64)) for k, v in out.items()}


def clean_documents(documents: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Clean each text line by line and decide whether its document is kept.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and each row is judged on
    its own, so nulls and repeated ids need no care. A null text counts as empty. Returns per row:

    * ``clean_text``: the lines that pass all rules, and ``clean_words``, their words;
    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
      a word that equal an earlier line) and ``n_repeat_words`` (words in repeated windows);
    * ``base_failed``: under 20 words, or over 30 % of them in repeated windows;
    * ``kept``: not failed, and at least the share ``least_kept`` of the words is left.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            columns = {"doc_id": batch.column("doc_id")} | _measure(batch.column("text"), least_kept)
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, clean_text string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, clean_words long, base_failed boolean, kept boolean"
    )
    return rows.mapInArrow(measure, schema)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean all documents and give each its counts and verdict."""
    judged = clean_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return judged.withColumn("clean_chars", F.length("clean_text")).drop("clean_text")
