"""Pair counts of items recorded together, without emitting every pair of a group.

For baskets (e.g. encounters) holding items (e.g. questions), the co-occurrence count of items
``a < b`` is entry ``(a, b)`` of the Gram matrix ``Xᵀ X`` of the basket-by-item 0/1 matrix
``X``. It is computed the way a distributed Gramian is: each task multiplies its own block of
baskets (dense numpy, in chunks) and emits only its non-zero cells, and one aggregation sums
the cells over tasks. Work per task is bounded by its rows and the item vocabulary, never by
the square of a group's size, and the shuffle carries at most one row per pair and task.

Basket-item pairs are de-duplicated first with a map-side combine on both keys, so a basket
that holds a large share of all rows is reduced to its distinct items before it is routed to
a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 8192  # rows (so at most as many baskets) per product; counts stay exact in float32
_ITEM_BLOCK = 2048  # items per dense block, so a block holds at most 8192 x 2048 floats (64 MiB)


def _dense(basket_codes: np.ndarray, item_codes: np.ndarray, n_baskets: int, lo: int, hi: int) -> np.ndarray:
    """0/1 matrix of the chunk's baskets against items ``lo..hi-1`` (local codes)."""
    keep = (item_codes >= lo) & (item_codes < hi)
    block = np.zeros((n_baskets, hi - lo), dtype=np.float32)
    block[basket_codes[keep], item_codes[keep] - lo] = 1.0
    return block


def _chunk_cells(basket: np.ndarray, item: np.ndarray) -> pd.DataFrame | None:
    """Upper-triangle non-zero cells of ``Xᵀ X`` for one chunk of whole baskets.

    The product is taken block by block over the chunk's item vocabulary, so memory stays
    bounded however many distinct items the chunk holds.
    """
    item_codes, items = pd.factorize(item, sort=True)
    basket_codes, _ = pd.factorize(basket)
    n_baskets, k = int(basket_codes.max()) + 1, len(items)
    frames = []
    for lo_i in range(0, k, _ITEM_BLOCK):
        hi_i = min(k, lo_i + _ITEM_BLOCK)
        xi = _dense(basket_codes, item_codes, n_baskets, lo_i, hi_i)
        for lo_j in range(lo_i, k, _ITEM_BLOCK):
            hi_j = min(k, lo_j + _ITEM_BLOCK)
            xj = xi if lo_j == lo_i else _dense(basket_codes, item_codes, n_baskets, lo_j, hi_j)
            gram = (xi.T @ xj).astype(np.int64)
            a_idx, b_idx = np.nonzero(np.triu(gram, k=1) if lo_j == lo_i else gram)
            if len(a_idx):
                frames.append(
                    pd.DataFrame(
                        {
                            "item_a": items[a_idx + lo_i].astype(np.int64),
                            "item_b": items[b_idx + lo_j].astype(np.int64),
                            "n": gram[a_idx, b_idx],
                        }
                    )
                )
    return pd.concat(frames, ignore_index=True) if frames else None


def _gram_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream a partition sorted by basket; multiply chunks of complete baskets.

    The rows of the last basket of a batch are carried into the next one, so a basket is never
    split between two products.
    """
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if not len(batch):
            continue
        last = batch["basket"].iloc[-1]
        complete = batch[batch["basket"] != last]
        if len(complete) >= _CHUNK:
            out = _chunk_cells(complete["basket"].to_numpy(), complete["item"].to_numpy())
            if out is not None:
                yield out
            carry = batch[batch["basket"] == last]
        else:
            carry = batch
    if carry is not None and len(carry):
        out = _chunk_cells(carry["basket"].to_numpy(), carry["item"].to_numpy())
        if out is not None:
            yield out


def pair_counts(df: DataFrame, basket: str, item: str, num_partitions: int | None = None) -> DataFrame:
    """``(item_a, item_b, n_baskets)`` for every pair of distinct items sharing a basket.

    ``item_a < item_b``; repeats of an item in a basket count once. Items must be integers.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct_pairs = (
        df.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(F.col(basket).cast("long").alias("basket"), F.col(item).cast("long").alias("item"))
        .distinct()
    )
    by_basket = distinct_pairs.repartition(n, "basket").sortWithinPartitions("basket")
    cells = by_basket.mapInPandas(_gram_cells, "item_a long, item_b long, n long")
    return cells.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_baskets"))
