"""How far the word use of each source departs from that of its language and of other sources.

Texts are counted in two steps. White space splits them into chunks, which are only counted; then
every distinct chunk of the whole corpus is split into terms once, and its terms are joined back to
the counts. As a document can hold a term in several chunks (``word``, ``word,``), the documents of each
chunk are kept, within slices of bounded size, until its terms are known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.arrow_text import ranges, text_slices, words
from carelake.workspace import run_dir

#: A term is a run of ASCII letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Text bytes per slice of documents.
SLICE = 20 << 20

#: Parts into which the whole of a source's word use is divided.
WHOLE = 1_000_000_000

#: Added to every count.
SMOOTH = 5

_SLICES = (
    "slice long, langs array<string>, sources array<string>, lang_of array<int>, source_of array<int>, "
    "chunks array<string>, n_docs array<int>, docs binary, times binary"
)
_USES = pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())]))
_FOUND = "lang string, term string, docs long, uses array<struct<source: string, n: bigint>>"


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers compressed, with equal places of their bytes side by side."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel().astype(np.int64)


def _count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice: its distinct chunks, and for each the documents that hold it and how often.

    Documents are numbered within the slice; ``lang_of`` and ``source_of`` tell where each belongs.
    """
    first = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(text_slices(batches, "text", SLICE)):
        found, counts = words(batch.column("text"))
        if not len(found):
            continue
        coded = found.dictionary_encode()
        doc = np.repeat(np.arange(len(counts)), counts)
        pair, times = np.unique(coded.indices.to_numpy() * np.int64(len(counts)) + doc, return_counts=True)
        chunk, doc = np.divmod(pair, len(counts))
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        row = [lang.dictionary, source.dictionary, lang.indices, source.indices, coded.dictionary.cast(pa.string())]
        row.append(pa.array(np.bincount(chunk).astype(np.int32)))
        columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in row]
        columns += [pa.array([_pack(np.diff(doc, prepend=0))]), pa.array([_pack(times)])]
        names = ["slice", "langs", "sources", "lang_of", "source_of", "chunks", "n_docs", "docs", "times"]
        yield pa.RecordBatch.from_arrays([pa.array([first + i]), *columns], names)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)).astype(np.int32)


def _count_terms(part: pa.Table, terms: pa.Table) -> pa.Table:
    """Per language and term of a slice: how many documents hold it, and its uses per source.

    ``terms`` has the terms of the slice's chunks: ``place`` of the chunk, ``term`` and ``times``.
    """
    if not len(terms):
        return pa.table([pa.array([], t) for t in (pa.string(), pa.string(), pa.int64(), _USES)], ["lang", "term", "docs", "uses"])
    langs, sources, lang_of, source_of, n_docs = (
        part[c].combine_chunks().flatten() for c in ("langs", "sources", "lang_of", "source_of", "n_docs")
    )
    n_docs, place = n_docs.to_numpy().astype(np.int64), terms["place"].to_numpy()
    docs, times = (_unpack(part[c][0].as_py(), n_docs.sum()) for c in ("docs", "times"))
    at = ranges((np.cumsum(n_docs) - n_docs)[place], n_docs[place])
    row = np.repeat(np.arange(len(place)), n_docs[place])
    doc = np.cumsum(docs)[at]
    uses = times[at] * terms["times"].to_numpy().astype(np.int64)[row]
    coded = terms["term"].combine_chunks().dictionary_encode()
    # language and term as one number
    key = lang_of.to_numpy()[doc].astype(np.int64) * len(coded.dictionary) + coded.indices.to_numpy()[row]
    holds = np.unique(key * len(lang_of) + doc) // len(lang_of)
    use, where = np.unique(key * len(sources) + source_of.to_numpy()[doc], return_inverse=True)
    by_source = pa.StructArray.from_arrays(
        [sources.take(pa.array(use % len(sources))), pa.array(np.bincount(where, uses).astype(np.int64))], ["source", "n"]
    )
    at = _runs(holds)
    lang, term = np.divmod(holds[at[:-1]], len(coded.dictionary))
    columns = [langs.take(pa.array(lang)), coded.dictionary.take(pa.array(term)), pa.array(np.diff(at).astype(np.int64))]
    lists = pa.ListArray.from_arrays(pa.array(_runs(use // len(sources))), by_source)
    return pa.table([*columns, lists], ["lang", "term", "docs", "uses"])


def term_counts(texts: DataFrame, folder: str, least: int) -> DataFrame:
    """Terms in at least ``least`` documents of their language, with their uses per source.

    ``texts`` has ``lang``, ``source`` and ``text``, none of them null. Returns ``lang``, ``term``,
    ``docs`` and ``uses`` (array of ``source`` and ``n``). Only chunks travel as strings; the documents
    that hold them stay packed by slice and meet the terms there.
    """
    spark = texts.sparkSession
    texts.mapInArrow(_count_chunks, _SLICES).write.option("compression", "zstd").parquet(f"{folder}/slices")
    chunks = spark.read.parquet(f"{folder}/slices").select("slice", F.posexplode(F.arrays_zip("chunks", "n_docs")).alias("place", "c"))
    chunks = chunks.select("slice", "place", F.col("c.chunks").alias("chunk"), F.col("c.n_docs").alias("n_docs"))
    distinct = chunks.groupBy("chunk").agg(F.sum("n_docs").alias("at_most"))
    split = distinct.select("chunk", "at_most", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)).alias("terms"))
    terms = split.select("chunk", "at_most", "terms", F.explode(F.array_distinct("terms")).alias("term"))
    terms = terms.select("chunk", "at_most", "term", F.expr("size(filter(terms, t -> t = term))").alias("times"))
    terms.write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    # a term cannot be in more documents than its chunks are in altogether
    frequent = terms.groupBy("term").agg(F.sum("at_most").alias("at_most")).where(F.col("at_most") >= least)
    terms.drop("at_most").join(frequent.select("term"), "term", "left_semi").write.parquet(f"{folder}/frequent")
    back = chunks.drop("n_docs").join(spark.read.parquet(f"{folder}/frequent"), "chunk").drop("chunk")
    slices = spark.read.parquet(f"{folder}/slices").drop("chunks")
    found = slices.groupBy("slice").cogroup(back.groupBy("slice")).applyInArrow(_count_terms, _FOUND)
    # a term's rows stay side by side, where they compress well and meet for both sums
    found = found.repartition("lang", "term")
    # the number of documents counts as the use of no source, so that one sum serves both
    both = found.select("lang", "term", F.inline(F.expr("array_append(uses, struct(cast(null AS string) AS source, docs AS n))")))
    summed = both.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    whole = summed.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("docs"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("uses"),
    )
    return whole.where(F.col("docs") >= least)


def _parts(count: str, total: str, kept: str) -> F.Column:
    """The share of ``count`` in ``total``, smoothed, in whole parts; decimals hold any product."""
    return F.expr(f"1 + (cast({WHOLE} AS decimal(10)) * cast({count} + {SMOOTH} AS decimal(20))) div cast({total} + {SMOOTH} * {kept} AS decimal(20))")


def _exact_parts(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """As ``_parts``, by long division in base 1000, so that no product overflows."""
    parts, rest = np.divmod(count, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + digit
    return parts + 1


def _distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and pair of sources, the differences summed over the terms of this task."""
    held: dict[str, np.ndarray] = {}

    def release() -> Iterator[pa.RecordBatch]:
        for lang, total in held.items():
            for one, row in enumerate(total):
                places = np.arange(len(row), dtype=np.int32)
                columns = [pa.array([lang] * len(row)), pa.array(np.full_like(places, one)), pa.array(places), pa.array(row)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])
        held.clear()

    for whole in batches:
        for start in range(0, whole.num_rows, 1024):
            batch = whole.slice(start, 1024)
            for lang in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pa.array(np.array(batch.column("lang").to_pylist()) == lang))
                totals = np.array(rows.column("totals")[0].as_py())
                lists = rows.column("uses")
                uses, place = lists.flatten(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                count = np.full((len(rows), len(totals)), SMOOTH, np.int64)
                count[place, uses.field("place").to_numpy()] += uses.field("n").to_numpy()
                parts = _exact_parts(count, totals)
                if lang not in held:
                    if sum(t.size for t in held.values()) > 1 << 22:
                        yield from release()
                    held[lang] = np.zeros((len(totals), len(totals)), np.int64)
                for one in range(len(totals)):
                    held[lang][one] += np.abs(parts - parts[:, one : one + 1]).sum(axis=0)
    yield from release()


def source_divergence(documents: DataFrame, folder: str, least: int = 30, top: int = 50) -> DataFrame:
    """Compare the word use of every source with its language and with the other sources there.

    ``documents`` has ``lang``, ``source`` and ``text``; null counts as empty in all three, other
    columns are ignored and repeated rows count as often as they stand there. Compared are the terms
    in at least ``least`` documents of a language. Returns for every ``lang`` and ``source``:

    * ``part`` ``pair``: every other source (``item``) with the summed difference of all terms; 0
      where a language keeps no term;
    * ``part`` ``term``: the ``top`` terms (``item``) that the source uses more than its language.

    ``value`` is in billionths of a text, and ``rank`` counts from 1, ties in order of ``item``.
    Intermediate tables are written under ``folder``. An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term_counts(texts, folder, least).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    uses = kept.select("lang", "term", F.inline("uses"))

    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
    groups = groups.select("lang", "source", place.alias("place"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "n_terms")])
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = kept.select("lang", "term", F.expr("aggregate(uses, 0L, (a, u) -> a + u.n)").alias("lang_n"), F.inline("uses"))
    compared = in_lang.join(groups, ["lang", "source"]).join(langs, "lang")
    value = _parts("n", "total", "n_terms") - _parts("lang_n", "lang_total", "n_terms")
    terms = compared.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    spread = groups.groupBy("lang").agg(
        F.expr(f"transform(array_sort(collect_list(struct(place, total + {SMOOTH} * n_terms AS whole))), g -> g.whole)").alias("totals")
    )
    placed = uses.join(groups, ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("uses"))
    distances = placed.join(spread, "lang").select("lang", "uses", "totals").mapInArrow(
        _distances, "lang string, one int, other int, value long"
    )
    distances = distances.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    one = groups.select("lang", "source", F.col("place").alias("one"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = one.join(other, "lang").where("one <> other").join(distances, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(terms)


def compared_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the word use of all sources of the documents."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"), run_dir(spark, "source_divergence"))
