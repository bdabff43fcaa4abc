"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Every vector is at home in the cell of its nearest centre and visits the cells that are nearly as
near. Within a cell, matrix products compare the vectors at home with each other and with the
visitors, so a similar pair is found if either vector visits the other's home. The number of cells
follows the root of the number of vectors, and a vector visits few of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.links import LINK_SCHEMA, block_units, consecutive, link_rows, linked_classes
from carelake.workspace import run_dir

#: Vectors per block of a cell, and rows of a matrix product.
BLOCK = 8192
ROWS = 1024
#: Sampled vectors per centre.
SAMPLE = 64
#: How far vectors go visiting, in standard deviations of where a similar vector may lie.
FAR = 1.25


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit centres for the unit vectors in ``sample``, starting from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        total = np.zeros_like(centres)
        np.add.at(total, (sample @ centres.T).argmax(axis=1), sample)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), centres)
    return centres


def distinct_centres(centres: np.ndarray, least: float) -> np.ndarray:
    """Leave out centres as close to an earlier one as the vectors to be linked.

    A dense group then stays in one cell instead of being spread over more cells than are visited.
    """
    kept: list[int] = []
    for i, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < least:
            kept.append(i)
    return centres[kept]


def _cells(vectors: DataFrame, centres: np.ndarray, least: float, exact: bool) -> DataFrame:
    """Each vector once per cell that it takes part in, with its home (``own``) and all of these cells.

    If ``x`` is nearest to centre ``a`` and ``y`` to ``b``, ``y`` lies beyond the plane between them. From
    ``x`` it can be reached only if the sine of the angle between ``x`` and the plane, which is
    ``x (a - b) / |a - b|``, is small enough; that is the ``exact`` rule. Of the directions in which
    ``y`` may lie from ``x``, hardly any leads straight to the plane: along one direction out of ``d`` they
    spread by ``1 / sqrt(d)``, and it is enough to go ``FAR`` times as far.
    """
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = math.sqrt(max(1 - least * least, 0)) + 1e-9
    if not exact:
        reach *= min(1, FAR / (least * math.sqrt(centres.shape[1])))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                near = _matrix(batch.column("embedding")) @ centres.T
                own = near.argmax(axis=1)
                row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[own])
                ends = np.searchsorted(row, np.arange(len(own) + 1)).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
                out = batch.append_column("own", pa.array(own.astype(np.int32))).append_column("cells", cells).take(pa.array(row))
                yield out.append_column("cell", pa.array(cell.astype(np.int32)))

    return vectors.mapInArrow(assign, "id long, embedding array<double>, copies long, own int, cells array<int>, cell int")


def similar_vectors(embeddings: DataFrame, folder: str, least: float = 0.9, exact: bool = False) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    On vectors in all directions, over 99 % of the pairs just above a cosine of 0.9 are found, and
    practically all that are more similar; each vector takes part in 4 cells of 10,000 vectors' and in
    8 of 400,000 vectors' cells. With ``exact`` no pair is missed, but then nearly all pairs are
    compared unless the vectors form clear groups.

    ``embeddings`` has ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` (one vector of
    each component). Vectors that are null, empty or zero or hold a null or non-finite number link
    with nothing, and vectors of different length do not link. Equal vectors are compared once.
    Intermediate tables are written under ``folder``. The centres are fitted to a sample of
    ``SAMPLE`` vectors each.
    """
    spark = embeddings.sparkSession
    wide = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr(
        "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"
    )
    distinct = wide.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct.select("id", "embedding", "copies").write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    links = spark.createDataFrame([], LINK_SCHEMA)
    for length, count in distinct.groupBy(F.size("embedding")).count().collect():
        vectors = distinct.where(F.size("embedding") == length)
        k = math.ceil(math.sqrt(count) / 3)
        share = min(1.0, SAMPLE * k / count)
        drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("id", "embedding").toArrow()
        drawn = drawn if len(drawn) else vectors.select("id", "embedding").limit(1).toArrow()
        centres = distinct_centres(spherical_kmeans(_matrix(drawn.sort_by("id")["embedding"]), k), least)
        links = links.unionByName(_link_cells(_cells(vectors, centres, least, exact), least))
    links.write.parquet(f"{folder}/links")
    classes = linked_classes(distinct.drop("embedding"), spark.read.parquet(f"{folder}/links"))
    found = distinct.select("id", "embedding").join(classes, "id").drop("id", "copies")
    rows = wide.withColumn("_key", F.when(usable, F.col("embedding"))).join(found.withColumnRenamed("embedding", "_key"), "_key", "left")
    component = F.coalesce("root", "vec_id")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _link_cells(cells: DataFrame, least: float) -> DataFrame:
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in consecutive(batches):
            side, own, cell = (unit[c].to_numpy() for c in ("_side", "own", "cell"))
            rows = _matrix(unit["embedding"])
            at_home = np.flatnonzero(own == cell)
            pairs = [np.empty((2, 0), np.int64)]
            for start in range(0, len(at_home), ROWS):
                some = at_home[start : start + ROWS]
                one, two = np.nonzero(rows[some] @ rows.T >= least)
                one = some[one]
                # two at home meet twice here, and a visitor may be host to the other in its own cell
                once = np.where(own[two] == cell[0], one < two, own[two] > cell[0])
                again = np.flatnonzero(own[two] < cell[0])
                once[again] = ~_contains(unit["cells"], one[again], own[two[again]])
                if side.any():
                    once &= side[one] != side[two]
                pairs.append(np.stack([one[once], two[once]]))
            found = link_rows(unit["id"].to_numpy(), unit["copies"].to_numpy(), *np.concatenate(pairs, axis=1))
            if found:
                yield found

    return block_units(cells, "cell", BLOCK, keep=True).mapInArrow(link, LINK_SCHEMA)


def _contains(lists: pa.ChunkedArray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the list in each of ``rows`` holds the value beside it."""
    lists = lists.combine_chunks()
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    flat = np.repeat(np.arange(len(lists)), np.diff(ends)) << 32 | lists.flatten().to_numpy().astype(np.int64)
    wanted = rows << 32 | values.astype(np.int64)  # rows and their values are both in ascending order
    place = np.minimum(np.searchsorted(flat, wanted), len(flat) - 1)
    return flat[place] == wanted


def deduplicated_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find near-duplicate embeddings at a cosine of 0.9 and keep one of each group."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), run_dir(spark, "embedding_dedup"))
