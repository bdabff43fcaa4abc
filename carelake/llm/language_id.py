"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts of the bytes that followed. A text is
scored by the exact number of bits its words would take under each tree: the longest known context
predicts the next byte, and an unseen byte costs an escape to the next shorter context. Contexts
do not cross word boundaries, so each distinct word is scored once. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from carelake.llm.arrow_text import byte_grams, sums, text_slices, words

#: Longest context in bytes.
ORDER = 4
#: Text bytes per language that the trees are learned from.
SAMPLE_BYTES = 1_500_000
#: Steps in which a sample grows to twice its size.
STEPS = 16
UNKNOWN = "und"


@dataclass
class _Level:
    """Contexts of one length: bits of each seen continuation and of leaving the context."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


def _rows(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModel:
    """Frozen context trees of several languages."""

    def __init__(self, samples: dict[str, tuple[list[bytes], list[int]]]):
        """``samples``: each language's distinct words and how often each occurs."""
        self.languages = sorted(samples)
        self.levels = []
        coded = []
        for name in self.languages:
            gram, counts = byte_grams(pa.array(samples[name][0], pa.binary()), ORDER)
            coded.append((gram, np.repeat(np.array(samples[name][1], np.float64), counts)))
        for order in range(ORDER + 1) if coded else ():
            mask = (1 << 8 * (order + 1)) - 1
            grams = np.unique(np.concatenate([np.unique(g & mask) for g, _ in coded]))
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            level = _Level(grams, np.full((len(grams), len(coded)), np.nan, np.float32), contexts, np.zeros((len(contexts), len(coded)), np.float32))
            for i, (gram, n) in enumerate(coded):
                seen = np.bincount(np.searchsorted(grams, gram & mask), n, len(grams))
                total = np.bincount(of, seen, len(contexts))
                kinds = np.bincount(of, seen > 0, len(contexts))
                with np.errstate(divide="ignore", invalid="ignore"):
                    level.bits[:, i] = np.where(seen > 0, np.log2((total + kinds)[of]) - np.log2(seen), np.nan)
                    level.escape[:, i] = np.where(kinds > 0, np.log2(total + kinds) - np.log2(kinds), 0)
            self.levels.append(level)

    def _gram_bits(self, gram: np.ndarray) -> np.ndarray:
        out = np.full((len(gram), len(self.languages)), np.nan, np.float32)
        left = np.zeros_like(out)
        for order in range(ORDER, -1, -1):
            level, part = self.levels[order], gram & ((1 << 8 * (order + 1)) - 1)
            at, known = _rows(level.grams, part)
            open_ = np.isnan(out)
            out = np.where(open_ & known[:, None], left + level.bits[at], out)
            at, known = _rows(level.contexts, part >> 8)
            left += np.where(known[:, None], level.escape[at], 0)
        return np.where(np.isnan(out), left + 8, out)  # a byte never seen: all 256 alike

    def word_bits(self, distinct: pa.Array) -> np.ndarray:
        """Code length in bits of each word under each language."""
        gram, counts = byte_grams(distinct, ORDER)
        coded = pa.array(gram).dictionary_encode()
        return sums(self._gram_bits(coded.dictionary.to_numpy())[coded.indices.to_numpy()], counts)


def _lowered(distinct: pa.Array) -> pa.Array:
    return pc.utf8_lower(distinct.cast(pa.string())).cast(pa.binary())


def _place(key: str) -> Column:
    """Where a row stands in the order that samples are taken in."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def learn_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Learn context trees from rows of ``doc_id``, ``text`` and ``lang``.

    Each language is learned from whole documents in order of a hash of ``doc_id``, taken until they
    hold ``sample_bytes``: at least one document, and all of a smaller language. Rows whose text or
    language is null are left out.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang", _place("doc_id").alias("_place"))
    # steps of the hash grow with it, so that a language of any size has few and each holds a small part of the sample
    step = F.floor(F.log2(F.col("_place") + 1.0) * STEPS).alias("_step")
    sizes = rows.groupBy("lang", step).agg(F.max("_place").alias("last"), F.sum(F.octet_length("text")).alias("size"))
    last: dict[str, int] = {}
    taken: dict[str, int] = {}
    for lang, _, place, size in sorted(sizes.collect()):
        if taken.get(lang, -1) < sample_bytes:
            last[lang], taken[lang] = place, taken.get(lang, 0) + size
    within = F.when(F.lit(False), F.lit(0))
    for lang, place in last.items():
        within = within.when(F.col("lang") == lang, F.lit(place))
    sample = rows.where(F.col("_place") <= within)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            langs = part.column("lang").dictionary_encode()
            found, counts = words(part.column("text"))
            owner = np.repeat(langs.indices.to_numpy(), counts)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                tally = pc.value_counts(_lowered(found.filter(pa.array(owner == i))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(tally), pa.string()), tally.field(0), tally.field(1)], ["lang", "word", "n"]
                )

    tally = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    samples: dict[str, tuple[list[bytes], list[int]]] = {}
    table = tally.toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    for lang in pc.unique(table["lang"]).to_pylist():
        own = table.filter(pc.equal(table["lang"], lang))
        samples[lang] = own["word"].to_pylist(), own["n"].to_pylist()
    return LanguageModel(samples)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``text``; only the text is looked at.

    The score is the probability of the language among the learned ones, all equally likely
    beforehand. Texts that are null or hold no letter, and all texts of a model without languages,
    are ``und`` with score 0. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the learning sample
    names = [*documents.columns]
    text_name = "text" if "text" in names else next(c for c in names if c.lower() == "text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, text_name):
            text = part.column(text_name)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                found, counts = words(text)
                coded = found.dictionary_encode()
                bits = sums(model.word_bits(_lowered(coded.dictionary))[coded.indices.to_numpy()], counts)
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                guess = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            else:
                guess, score = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
            columns = [*part.columns, pa.array(guess, pa.string()), pa.array(np.where(letters, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    schema = StructType([*documents.schema.fields, *added])
    return documents.mapInArrow(predict, schema)


def crc_fold(key: Column, folds: int) -> Column:
    """The fold, from 0, that a key falls into by the CRC-32 of its text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def identified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, learning from four folds of five."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(crc_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return predict_language(rows, model).drop("text")
