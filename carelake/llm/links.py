"""Similarity links: comparing large groups in blocks, counting links and joining them to classes.

A group of rows to be compared is cut into blocks of bounded size, and each pair of blocks is one
unit of work, so no task holds a whole group. A unit reports per row how many others it links
with and one edge to its class within the unit; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected

LINK_SCHEMA = "id long, n_links long, root long"


def block_units(rows: DataFrame, group: str, size: int, keep: bool = False) -> DataFrame:
    """Deal rows (``id``, ``group``, ...) out to units of at most about twice ``size`` rows.

    Adds ``_unit`` and ``_side``: rows of different sides are to be compared, and all rows of a unit
    whose rows are all on side 0. Groups of one row are left out. Rows of a unit come together and
    in order of ``_unit``. ``keep`` keeps the column ``group``.
    """
    blocks = rows.groupBy(group).count().where("count > 1").select(group, F.ceil(F.col("count") / size).alias("_blocks"))
    dealt = rows.join(blocks, group).withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")))
    dealt = dealt.withColumn("_other", F.explode(F.expr("sequence(0L, _blocks - 1)")))
    unit = F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other"))
    dealt = dealt.withColumn("_unit", unit).withColumn("_side", (F.col("_block") > F.col("_other")).cast("int"))
    return dealt.drop(*([] if keep else [group]), "_blocks", "_block", "_other").repartition("_unit").sortWithinPartitions("_unit")


def consecutive(batches: Iterable[pa.RecordBatch], key: str = "_unit") -> Iterator[pa.Table]:
    """Runs of rows with an equal key, whole even where they span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges, edges[1:], strict=False):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def link_rows(ids: np.ndarray, copies: np.ndarray, one: np.ndarray, two: np.ndarray) -> pa.RecordBatch | None:
    """What a unit reports for its linked pairs ``(one, two)`` of row numbers, each pair given once.

    ``copies`` is how many equal rows each row stands for; links count with it.
    """
    if not len(one):
        return None
    n = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, one, before[two])
        np.minimum.at(root, two, before[one])
        if (root == before).all():
            break
    rows = np.flatnonzero(n)
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(n[rows].astype(np.int64)), pa.array(root[rows])], ["id", "n_links", "root"])


def linked_classes(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``root`` to rows (``id``, ``copies``) from what the units reported.

    ``n_links`` counts all other rows linked with one, its own copies included; ``root`` is the
    smallest id that is connected.
    """
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    rows = distinct.join(counts, "id", "left").join(connected(links), "id", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return rows.withColumn("n_links", n_links).withColumn("root", F.coalesce("root", "id"))
