"""Packing documents into training sequences of a fixed number of tokens.

Documents of one length are interchangeable, so the plan is made on the number of documents of
each length, which is never longer than the sequence length however large the corpus is. Spark
then gives every document its number among those of its length, and the plan turns that number
into a sequence and an offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.arrow_text import text_slices
from carelake.llm.token_ids import token_encoder, tokenizer_path
from carelake.workspace import run_dir

#: Groups in which documents of one length are numbered, so that no length needs one task.
SALTS = 256


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode whole texts and cut those over ``capacity`` ids; one row per piece.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``. A null or
    empty text is one piece holding the end id.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer)
        for part in text_slices(batches, "text"):
            ids, counts = encoder.encode(part.column("text"), end_id)
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, counts[row] - piece * capacity)
            ends = np.cumsum(length)
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
            values = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), pa.array(sums, pa.int64()), values],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )


def _pattern(free: np.ndarray, capacity: int) -> dict[int, int]:
    """Fill one sequence from the lengths with ``free[length] > 0``; ``{length: times used}``.

    Starts from the longest, adds the longest that fits until none does, then replaces the
    shortest by two others as long as they fill its place and the gap more tightly.
    """
    free = free.copy()
    used: dict[int, int] = {}

    def take(length: int, times: int = 1) -> None:
        free[length] -= times
        used[length] = used.get(length, 0) + times
        if not used[length]:
            del used[length]

    longest = int(np.flatnonzero(free)[-1])
    take(longest)
    gap = capacity - longest
    while gap and len(fits := np.flatnonzero(free[: gap + 1])):
        length = int(fits[-1])
        times = min(int(free[length]), gap // length)
        take(length, times)
        gap -= times * length
    while gap and len(used) > 1:
        shortest = min(used)
        room = gap + shortest
        have = np.flatnonzero(free[:room])
        if not len(have):
            break
        partner = have[np.maximum(np.searchsorted(have, room - have, side="right") - 1, 0)]
        valid = (have + partner <= room) & ((have != partner) | (free[have] > 1))
        total = np.where(valid, have + partner, 0)
        best = int(np.argmax(total))
        if total[best] <= shortest:
            break
        take(shortest, -1)
        take(int(have[best]))
        take(int(partner[best]))
        gap = room - int(total[best])
    return used


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Best-two-fit packing of ``counts[length]`` items per length into sequences of ``capacity``.

    Each found filling is used as often as the counts allow, so the number of fillings follows the
    number of lengths, not of items. Returns rows ``(length, first, sequence, times, offset)``:
    the items of that length numbered from ``first`` on go to ``sequence``, ``times`` to each.
    """
    free = counts.astype(np.int64).copy()
    placed = np.zeros_like(free)
    sequence, rows = 0, []
    while free.any():
        used = _pattern(free, capacity)
        repeats = min(int(free[length]) // times for length, times in used.items())
        offset = 0
        for length, times in sorted(used.items(), reverse=True):
            rows.append((length, placed[length], sequence, times, offset))
            placed[length] += repeats * times
            free[length] -= repeats * times
            offset += length * times
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every row of ``pieces`` (``length`` from 1 to ``capacity``) a place in a sequence.

    Adds ``sequence_id`` and ``offset``; sequences have no gaps and start at 0. Rows that are equal
    in ``keys`` are packed as separate items. ``pieces`` is read three times, so pass a stored table.
    """
    lengths = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        lengths[length] = count
    plan = plan_sequences(lengths, capacity)
    shift = 1 << 44
    firsts = plan[:, 0] * shift + plan[:, 1] if len(plan) else np.empty(0, np.int64)

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        _, first, sequence, times, offset = plan[np.searchsorted(firsts, length * shift + number, side="right") - 1].T
        nth = number - first
        places = pa.array(sequence + nth // times), pa.array(offset + nth % times * length)
        return pa.StructArray.from_arrays(places, ["sequence_id", "offset"])

    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    base = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base")
    )
    own = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*keys)) - 1
    numbered = salted.withColumn("_own", own).join(base, ["length", "_salt"])
    # only lengths and numbers are sent to Python, not the pieces' ids
    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("_base") + F.col("_own"))
    numbered = numbered.select(*pieces.columns, placed.alias("_place"))
    return numbered.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible; one row per piece."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = run_dir(spark, "packing")
    pieces = token_pieces(documents, tokenizer_path("word_bpe_49k.json"), 2048).drop("ids")
    pieces.write.parquet(f"{folder}/pieces")
    return pack_sequences(spark.read.parquet(f"{folder}/pieces"), 2048)
