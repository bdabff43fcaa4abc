"""Whitening of embeddings: principal components scaled to unit variance.

The covariance is summed over all vectors in parallel; only its square matrix, whose size follows
the vectors' length and not their number, reaches the driver. Its eigenvectors are found in single
precision and then corrected by a few matrix products in higher precision, which at least doubles
the correct digits each time. Where eigenvalues lie too close for that, their common subspace is
solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are rounded down to parts of this size and moved by ``SHIFT``.
PARTS = 64
SHIFT = 1_000_000

#: Entries beyond this size count as this size, so that whole numbers stay exact.
LARGEST = float(1 << 40)

#: Vectors handled at a time.
ROWS = 4096


def refine_eigenvectors(a: np.ndarray, x: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of symmetric ``a``, from approximate eigenvectors ``x``.

    Each round computes how far ``x`` is from orthogonal (``r``) and from diagonalising ``a`` (``s``) and
    takes the correction that removes both to first order. It divides by the distance of two
    eigenvalues; pairs too close for that are told apart by solving ``a`` within the space that
    their vectors span, shifted by their mean so that small distances show. Rounds end when the
    error falls no more. Works in the widest float of the machine.
    """
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    size = np.sqrt((a * a).sum())
    best, found = np.inf, (np.diag(a).copy(), unit)
    for _ in range(rounds):
        r = unit - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = np.sqrt(((s - np.diag(values)) ** 2).sum())
        error = off / size + np.sqrt((r * r).sum()) if size else 0.0
        if not error < best / 2:
            break
        best, found = error, (values, x)
        gap = values - values[:, None]
        near = gap * gap <= 4 * size * size * error  # else the correction's own error, its square, is below the present one
        x = x + x @ np.where(near, r / 2, (s + values * r) / np.where(near, 1, gap))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        apart = np.flatnonzero(~near[order[:-1], order[1:]]) + 1
        for cluster in np.split(np.arange(len(a)), apart):
            if len(cluster) > 1:
                basis = x[:, cluster]
                inner = basis.T @ (a @ basis - values[cluster].mean() * basis)
                scale = np.abs(inner).max() or 1
                turn = np.linalg.eigh((inner / scale).astype(np.float64))[1].astype(np.longdouble)
                x[:, cluster] = basis @ (1.5 * turn - turn @ turn.T @ turn / 2)  # orthogonal beyond double precision
    values, x = found
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order], x / np.sqrt((x * x).sum(axis=0))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """The vectors in whole parts, without the shift."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.floor(PARTS * np.clip(rows, -LARGEST, LARGEST))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _summed(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``part`` computes for a block of them."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            found = part(block.column("embedding"))
            total = found if total is None else total + found
        if total is not None:
            one, two = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(total.ravel())], ["one", "two", "value"])

    cells = vectors.select("embedding").mapInArrow(add, "one long, two long, value double").groupBy("one", "two")
    found = cells.agg(F.sum("value").alias("value")).toArrow()
    one, two, value = (found[c].to_numpy() for c in ("one", "two", "value"))
    total = np.zeros((one.max() + 1, two.max() + 1))
    total[one, two] = value
    return total


def _deviation(shifted: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Per row the exact sum over dimensions of ``(n * x - sum) ** 2``."""
    x = shifted.astype(np.int64)
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if most < 1 << 62:
        apart = n * x - np.array(sums)
        if x.shape[1] * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63:
            return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = x.astype(object) * n - np.array(sums, dtype=object)
    return pa.array([int(v) if v < 10**38 else None for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Project all vectors on their leading principal components, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored and repeated rows count
    each. Left out are vectors that are null or hold a null or non-finite entry, and those whose
    length is not the commonest (of equally common ones the greatest). Entries are first turned into
    whole numbers. Returns one row per vector and component with ``n`` (vectors fitted), ``deviation``
    (decimal; null beyond 38 digits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened vectors' measured covariance is from the
    identity at most). Components without variance are left out, so equal vectors give no rows.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    width = F.size("embedding")
    common = vectors.where(width > 0).groupBy(width.alias("width")).count().agg(F.max(F.struct("count", "width"))).first()[0]
    if common is None:
        return spark.createDataFrame([], schema)
    n, dims = common
    vectors = vectors.where(width == dims)

    totals = _summed(vectors, lambda column: _whole(column, dims).sum(axis=0, keepdims=True))[0]
    middle = np.round(totals / n)
    rest = (totals - n * middle).astype(np.longdouble) / n

    def products(column: pa.Array) -> np.ndarray:
        centred = _whole(column, dims) - middle
        return centred.T @ centred

    # centred whole numbers have exact products; what their rounded mean leaves is taken off here
    covariance = _summed(vectors, products).astype(np.longdouble) / n - np.outer(rest, rest)
    scale = np.trace(covariance)
    if not scale > 0:
        return spark.createDataFrame([], schema)
    values, axes = refine_eigenvectors(covariance / scale, np.linalg.eigh((covariance / scale).astype(np.float32))[1])
    used = min(components, int((values > dims * 1e-15 * values[0]).sum()))
    explained = (values[:used] / values.sum()).astype(np.float64)
    project = (axes[:, :used] / np.sqrt(values[:used] * scale)).astype(np.float64)
    rest = rest.astype(np.float64)

    def whitened(column: pa.Array) -> np.ndarray:
        return (_whole(column, dims) - middle - rest) @ project

    measured = _summed(vectors, lambda column: whitened(column).T @ whitened(column)) / n
    error = float(np.abs(measured - np.eye(used)).max())
    sums = [int(t) + n * SHIFT for t in totals]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            column = block.column("embedding")
            row = pa.array(np.repeat(np.arange(len(column)), used))
            columns = [
                block.column("vec_id").take(row),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(column))),
                pa.array(np.full(len(row), n)),
                _deviation(_whole(column, dims) + SHIFT, n, sums).take(row),
                pa.array(whitened(column).ravel()),
                pa.array(np.tile(explained, len(column))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whiten all embeddings to at most 32 components."""
    whitened = whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
