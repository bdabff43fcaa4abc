"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, each indexed by value. A code that differs from a query in few bits
differs in very few in at least one segment, so segment values near the query's lead to all close
codes. The segments' search radii grow step by step until the k-th distance found is one up to
which nothing can have been missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.arrow_text import ranges

#: ``n`` codes are cut into sqrt(n) / ``SPREAD`` blocks, so that neither the blocks, each of which
#: searches all queries, nor the codes in a block grow as fast as the table.
SPREAD = 16
#: Queries searched at a time.
STEP = 128


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """Binary codes of ``embedding``: one bit per component, set where it is above 0.

    Returns ``vec_id``, ``bits`` (the code's length) and ``code``, an array of 64-bit words, the last
    filled with zeros. Vectors that are null, empty or hold a null or non-finite number have no
    code and are left out.
    """
    usable = F.expr("coalesce(size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)")
    code = (
        "transform(sequence(0, (size(embedding) - 1) div 64), w -> aggregate("
        "slice(embedding, w * 64 + 1, 64), 0L, (a, x) -> shiftleft(a, 1) | if(x > 0, 1L, 0L)))"
    )
    return embeddings.where(usable).select("vec_id", F.size("embedding").alias("bits"), F.expr(code).alias("code"))


class SegmentIndex:
    """Codes of one length, found by the value of any of their segments."""

    def __init__(self, codes: np.ndarray, bits: int):
        """``codes`` has one row of 64-bit words per code. Segments hold about log2(codes) bits."""
        self.codes, self.segments = codes, []
        for word in range(codes.shape[1]):
            width = min(64, bits - 64 * word)
            parts = max(1, -(-width // 20), round(width / max(1.0, math.log2(len(codes)))))
            edges = [width * i // parts for i in range(parts + 1)]
            for low, high in zip(edges, edges[1:], strict=False):
                if high > low:
                    values = self._values(codes, word, low, high - low)
                    starts = np.append(0, np.cumsum(np.bincount(values, minlength=1 << (high - low))))
                    self.segments.append((word, low, high - low, np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _values(codes: np.ndarray, word: int, low: int, width: int) -> np.ndarray:
        return (codes[:, word] >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every code no farther from a query than its k-th nearest: query, code, distance."""
        k, n = min(k, len(self.codes)), len(self.codes)
        open_, seen, found = np.arange(len(queries)), np.empty(0, np.int64), []
        for radius in range(max(width for _, _, width, *_ in self.segments) + 1):
            for number, (word, low, width, order, starts) in enumerate(self.segments):
                masks = np.array([sum(1 << b for b in x) for x in combinations(range(width), radius)], np.int64)
                probes = self._values(queries[open_], word, low, width)[:, None] ^ masks
                sizes = (starts[probes + 1] - starts[probes]).ravel()
                rows = order[ranges(starts[probes].ravel(), sizes)]
                seen = np.unique(np.append(seen, np.repeat(np.repeat(open_, len(masks)), sizes) * n + rows))
                query, row = seen // n, seen % n
                distance = np.bitwise_count(queries[query] ^ self.codes[row]).sum(axis=1, dtype=np.int64)
                # a code missed so far differs in over ``radius`` bits in the segments looked up with
                # this radius, and in at least ``radius`` in the others
                covered = len(self.segments) * radius + number
                close = np.bincount(query[distance <= covered], minlength=len(queries))
                done = close[query] >= k
                if done.any():
                    ranked = np.lexsort((distance, query))
                    first = np.searchsorted(query, np.arange(len(queries)))
                    limit = distance[ranked][np.minimum(first + k - 1, len(ranked) - 1)]
                    keep = done & (distance <= limit[query])
                    found.append((query[keep], row[keep], distance[keep]))
                    seen, open_ = seen[~done], open_[close[open_] < k]
                if not len(open_):
                    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
        raise AssertionError("all segment values have been looked up")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other codes of every query by Hamming distance, exactly.

    Both tables have ``vec_id``, ``bits`` and ``code``; codes of different length are not compared.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``distance``; ties go to the smaller ``vec_id``,
    and a query with fewer than ``k`` other codes gets them all. Repeated rows count once. Codes are cut
    into blocks of a partition each. A block is indexed once, all queries pass by it, and the blocks'
    nearest are ranked together.
    """
    sizes = codes.groupBy("bits").agg(F.ceil(F.sqrt(F.count("*")) / SPREAD).alias("_blocks"))  # a row per code length
    shorter = Window.orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_first", F.coalesce(F.sum("_blocks").over(shorter), F.lit(0)))
    blocks = sizes.agg(F.sum("_blocks")).first()[0] or 1

    def dealt(rows: DataFrame, block: Column, asked: bool) -> DataFrame:
        return rows.distinct().join(sizes, "bits").select("vec_id", "bits", "code", F.lit(asked).alias("asked"), block.alias("_block"))

    def numbers(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        code = rows.column("code")
        flat = (code.combine_chunks() if isinstance(code, pa.ChunkedArray) else code).flatten()
        return rows.column("vec_id").to_numpy(), flat.to_numpy().view(np.uint64).reshape(rows.num_rows, -1)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, index = [], None, None
        for batch in batches:  # the block's codes come first
            first = int(np.searchsorted(batch.column("asked").to_numpy(zero_copy_only=False), True))
            if first:
                held.append(batch.slice(0, first))
            if first == batch.num_rows or not held:
                continue
            if index is None:
                ids, codes_ = numbers(pa.Table.from_batches(held))
                index = SegmentIndex(codes_, batch.column("bits")[0].as_py())
            asked, words = numbers(batch.slice(first))
            for start in range(0, len(asked), STEP):
                query, row, distance = index.nearest(words[start : start + STEP], k + 1)
                query, near = asked[start + query], ids[row]
                order = np.lexsort((near, distance, query))
                order = order[query[order] != near[order]]
                first = np.searchsorted(query[order], query[order])
                order = order[np.arange(len(order)) - first < k]
                yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (query, near, distance)], ["query_id", "vec_id", "distance"])

    own = F.col("_first") + F.pmod(F.xxhash64("vec_id"), F.col("_blocks"))
    units = dealt(codes, own, False).unionByName(dealt(queries, F.explode(F.expr("sequence(_first, _first + _blocks - 1)")), True))
    units = units.repartitionById(blocks, F.col("_block").cast("int")).sortWithinPartitions("asked")
    found = units.mapInArrow(search, "query_id long, vec_id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "distance").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every fiftieth id, searched over all rows."""
    codes = sign_codes(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return nearest_codes(codes, codes.where(F.col("vec_id") % 50 == 0))
