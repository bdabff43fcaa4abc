"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Sets of n-grams are embedded into short signatures of minimum hash values, the tokens. Each run
sends every text down a path of sampled tokens: texts sharing the first token meet in a bucket,
large buckets are split on further sampled tokens, and small ones are compared by brute force.
Runs are repeated until a pair at the threshold is missed less often than wanted. What may be
similar is then compared by its whole sets of n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.arrow_text import hash_words, mixed, ranges, text_slices, words
from carelake.llm.links import LINK_SCHEMA, block_units, connected, consecutive, link_rows, linked_classes
from carelake.workspace import run_dir

#: Tokens of a signature.
TOKENS = 64
#: Texts in a bucket above which it is split, children per split, and splits of one path.
BUCKET, CHILDREN, SPLITS = 1000, 2, 3
#: Share of a split bucket that one child may hold; what stays together more is alike and not split again.
TOGETHER = 0.6
#: Texts per block where whole sets are compared.
BLOCK = 256

_random = np.random.default_rng(20)
PLACES = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
MINIMA = _random.integers(1, 1 << 63, (TOKENS, 2), np.uint64) | np.uint64(1)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and each text's word count."""
    found, counts = words(column)
    return hash_words(found), counts


def ngram_hashes(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams in order, and how many it has.

    A text of fewer words has one n-gram, all its words; one without words has none.
    """
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = ranges(np.cumsum(counts) - counts, grams)
    short = np.repeat(np.where(counts < n, counts, n), grams)
    total = np.zeros(len(at), np.uint64)
    for i in range(n):
        total += np.where(i < short, padded[at + i], np.uint64(0)) * PLACES[i]
    return mixed(total), grams


def text_signatures(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``id`` (a hash of the text's words in order) and ``tokens``; no row for texts without words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, counts = word_hashes(part.column("text"))
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            starts = (np.cumsum(counts) - counts)[some]
            place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(starts, counts[some]).astype(np.uint64)
            ids = mixed(np.add.reduceat(mixed(hashes + place * PLACES[-1]), starts))
            grams, per_text = ngram_hashes(hashes, counts, n)
            starts = (np.cumsum(per_text) - per_text)[some]
            tokens = np.empty((len(some), TOKENS), np.int32)
            for i, (a, b) in enumerate(MINIMA):
                tokens[:, i] = np.minimum.reduceat(((grams * a + b) >> np.uint64(32)).astype(np.uint32), starts).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * TOKENS, pa.int32()), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(some)), pa.array(ids.view(np.int64)), lists], ["doc_id", "id", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, id long, tokens array<int>")


def needed_runs(least: float, recall: float) -> int:
    """How many runs a pair of similarity ``least`` needs to meet with a chance of ``recall``.

    Counts on every bucket being split as often as allowed: a pair then meets again if both texts agree
    in the token of at least one child.
    """
    meets = 1.0
    for _ in range(SPLITS):
        meets = 1 - (1 - least * meets) ** CHILDREN
    return math.ceil(math.log(1 - recall) / math.log(1 - least * meets))


def chosen_paths(texts: DataFrame, runs: int, folder: str) -> DataFrame:
    """The buckets (``path``) in which each text (``id``, ``tokens``) meets others, with its tokens.

    Every run starts from a token of its own. Buckets of over ``BUCKET`` texts are split: each text
    follows ``CHILDREN`` tokens that the bucket samples. A bucket that a split hardly made smaller, or
    that was split ``SPLITS`` times, is left as it is. Each level's buckets are stored under ``folder``, so
    that the next one starts from a table and not from all earlier steps.
    """
    first = [F.xxhash64(F.lit(run), F.element_at("tokens", 1 + run * (TOKENS // runs))) for run in range(runs)]
    paths = texts.select("id", F.explode(F.array(*first)).alias("path"), F.lit(None).cast("long").alias("above"))
    done: list[DataFrame] = []
    for level in range(SPLITS + 1):
        paths.write.parquet(f"{folder}/paths_{level}")
        paths = texts.sparkSession.read.schema(paths.schema).parquet(f"{folder}/paths_{level}")
        if level and paths.isEmpty():
            break
        sizes = paths.groupBy("path").count().where("count > 1")
        met = paths.join(sizes, "path")
        ends = (F.col("count") <= BUCKET) | F.coalesce(F.col("count") > TOGETHER * F.col("above"), F.lit(False))
        small = met.where(ends | F.lit(level == SPLITS))
        done.append(small.select("id", "path"))
        if level < SPLITS:
            large = met.where(~ends).join(texts.select("id", "tokens"), "id")
            sampled = F.xxhash64("path", F.lit(level))  # children follow different tokens
            picks = [F.pmod(F.pmod(sampled, F.lit(TOKENS)) + i * (TOKENS // CHILDREN), F.lit(TOKENS)).cast("int") + 1 for i in range(CHILDREN)]
            children = [F.xxhash64("path", p, F.element_at("tokens", p)) for p in picks]
            paths = large.select("id", F.explode(F.array(*children)).alias("path"), F.col("count").alias("above"))
    return reduce(DataFrame.unionByName, done).join(texts.select("id", "tokens"), "id")


def _alike(paths: DataFrame, least: float) -> DataFrame:
    """Edges between texts of a bucket that agree in enough tokens to be similar."""
    # four standard deviations below what a pair at the threshold agrees in on average
    enough = math.floor(TOKENS * least - 4 * math.sqrt(TOKENS * least * (1 - least)))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in consecutive(batches):
            ids, side = unit["id"].to_numpy(), unit["_side"].to_numpy()
            tokens = unit["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
            pairs = []
            for start in range(0, len(ids), 32):
                same = (tokens[start : start + 32, None] == tokens).sum(axis=2, dtype=np.int16) >= enough
                if side.any():
                    same &= side[start : start + 32, None] != side
                one, two = np.nonzero(same)
                later = two > one + start
                pairs.append((one[later] + start, two[later]))
            found = link_rows(ids, np.ones(len(ids)), *map(np.concatenate, zip(*pairs, strict=True)))
            if found:
                yield found

    return block_units(paths, "path", BUCKET).mapInArrow(compare, LINK_SCHEMA)


def _similar(column: pa.ChunkedArray, n: int, least: float) -> np.ndarray:
    """Which texts have a Jaccard similarity of at least ``least``, from their whole sets of n-grams."""
    hashes, counts = word_hashes(column)
    grams, per_text = ngram_hashes(hashes, counts, n)
    row = np.repeat(np.arange(len(counts)), per_text)
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    new = np.append(True, grams[1:] != grams[:-1])
    first = new | np.append(True, row[1:] != row[:-1])
    number, row = (np.cumsum(new) - 1)[first], row[first]
    sizes = np.bincount(row, minlength=len(counts))
    shared = np.bincount(number)[number] > 1
    row, number = row[shared], np.unique(number[shared], return_inverse=True)[1]
    both = np.zeros((len(counts), len(counts)), np.float32)
    for start in range(0, number.max(initial=-1) + 1, 4096):
        low, high = np.searchsorted(number, (start, start + 4096))
        holds = np.zeros((len(counts), 4096), np.float32)
        holds[row[low:high], number[low:high] - start] = 1
        both += holds @ holds.T
    return both >= least * (sizes[:, None] + sizes - both) - 1e-6


def similar_texts(documents: DataFrame, folder: str, n: int = 5, least: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Link texts whose sets of lower-cased word n-grams have a Jaccard similarity of ``least`` or more.

    ``documents`` has ``doc_id``, which identifies a document, and ``text``. Returns ``doc_id``, ``n_links``
    (other documents linked directly, copies included), ``class_id`` (smallest ``doc_id`` reachable by
    links) and ``kept`` (one document of each class). Texts that are null or hold no word link with
    nothing. Texts of equal words are compared once. ``recall`` is the wanted chance that a pair at the
    threshold meets. Intermediate tables are written under ``folder``.
    """
    spark = documents.sparkSession
    text_signatures(documents, n).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    texts = signed.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    groups = connected(_alike(chosen_paths(texts, needed_runs(least, recall), folder), least)).withColumnRenamed("root", "group")
    chosen = groups.join(texts.drop("tokens"), "id")
    whole = documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["id"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in consecutive(batches):
            side = unit["_side"].to_numpy()
            close = _similar(unit["text"], n, least)
            if side.any():
                close &= side[:, None] != side
            found = link_rows(unit["id"].to_numpy(), unit["copies"].to_numpy(), *np.nonzero(np.triu(close, 1)))
            if found:
                yield found

    block_units(whole, "group", BLOCK).mapInArrow(compare, LINK_SCHEMA).write.parquet(f"{folder}/links")
    classes = linked_classes(texts.drop("tokens"), spark.read.parquet(f"{folder}/links"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    first = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = signed.select("doc_id", "id").join(classes.select("id", "n_links", "root").join(first, "root"), "id")
    rows = documents.select("doc_id").join(found.select("doc_id", "n_links", "class_id").distinct(), "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return rows.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))


def joined_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join all documents whose five-word n-grams have a Jaccard similarity of 0.8 or more."""
    return similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), run_dir(spark, "ngram_join"))
