"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one task; a shared test
patient or a clinic's default patient can then hold a third of the table on a single core.
These scans split each key's sequence into buckets of time (a day by default) and work in
two levels:

1. within a ``(key, bucket)``: a window over the rows of one key and one day;
2. across buckets: one summary row per ``(key, bucket)`` (row count, sums, last value),
   scanned per key with a window. Its size per key is bounded by the number of days in the
   key's history, not by its row count.

The summary is then joined back on ``(key, bucket)`` to carry values and offsets into each
bucket. Results equal those of the plain per-key window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "_bucket"


def sequence_scan(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    lag_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    fill_cols: Sequence[str] = (),
    number: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ordered-sequence columns per ``key``.

    * ``prev_<c>`` for ``c`` in ``lag_cols``: ``c`` of the previous row (NULL for the first);
    * ``cum_<c>`` for ``c`` in ``sum_cols``: running sum of ``c`` up to and including the row;
    * ``last_<c>`` for ``c`` in ``fill_cols``: last non-NULL ``c`` up to and including the row;
    * ``number``: 1-based position of the row, when a name is given.

    ``order`` must be a total order within a key (add a unique id as the last column) and
    ``bucket`` must not decrease along it (e.g. the date of the leading timestamp). With
    ``descending`` the scan runs backwards: every order column and the bucket are reversed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    scan_order = [o.desc() for o in order_cols] if descending else order_cols
    # A NULL key is one sequence of its own, as in PARTITION BY. Each key is split into a
    # non-NULL stand-in and a NULL flag, so every partitioning column is non-NULL: the join back
    # stays a plain equi-join on the window's own partitioning, in one pass over the input.
    types = {f.name: f.dataType for f in df.schema.fields}
    ordered = df.withColumn(_B, F.coalesce(bucket, F.lit(-(2**31))))  # NULL times sort first
    part = []
    for i, k in enumerate(keys):
        ordered = ordered.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), _stand_in(types[k])))
        part += [f"_kn{i}", f"_kv{i}"]
    # the key itself is rebuilt from its stand-in after the join, so the window's input carries
    # the same columns on both branches and the summary can reuse the window's shuffle
    ordered = ordered.drop(*keys)
    group = list(part)
    part = part + [_B]
    w_in = Window.partitionBy(*part).orderBy(*scan_order)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    inner = ordered.withColumn("_rn", F.row_number().over(w_in))
    for c in lag_cols:
        inner = inner.withColumn(f"_lag_{c}", F.lag(F.col(c)).over(w_in))
    for c in sum_cols:
        inner = inner.withColumn(f"_sum_{c}", F.sum(F.col(c)).over(w_run))
    for c in fill_cols:
        inner = inner.withColumn(f"_fill_{c}", F.last(F.col(c), ignorenulls=True).over(w_run))

    # The summary reads the window's outputs (row number, running values), so it shares the
    # window's shuffle and sort instead of shuffling the input again; "last in the bucket" is the
    # row with the greatest row number.
    aggs = [F.max("_rn").alias("_n")]
    aggs += [F.max_by(F.col(c), F.col("_rn")).alias(f"_blast_{c}") for c in lag_cols]
    aggs += [F.max_by(F.col(f"_sum_{c}"), F.col("_rn")).alias(f"_btot_{c}") for c in sum_cols]
    aggs += [F.max_by(F.col(f"_fill_{c}"), F.col("_rn")).alias(f"_bfill_{c}") for c in fill_cols]
    summary = inner.groupBy(*part).agg(*aggs)
    w_b = Window.partitionBy(*group).orderBy(F.col(_B).desc() if descending else F.col(_B))
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_offset"),
        *[F.lag(f"_blast_{c}").over(w_b).alias(f"_carry_{c}") for c in lag_cols],
        *[F.coalesce(F.sum(f"_btot_{c}").over(w_before), F.lit(0)).alias(f"_csum_{c}") for c in sum_cols],
        *[F.last(f"_bfill_{c}", ignorenulls=True).over(w_before).alias(f"_cfill_{c}") for c in fill_cols],
    )
    out = inner.join(carried, part, "inner")
    if number:
        out = out.withColumn(number, (F.col("_offset") + F.col("_rn")).cast("int"))
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_csum_{c}") + F.coalesce(F.col(f"_sum_{c}"), F.lit(0)))
    for c in fill_cols:
        out = out.withColumn(f"last_{c}", F.coalesce(F.col(f"_fill_{c}"), F.col(f"_cfill_{c}")))
    for i, k in enumerate(keys):
        out = out.withColumn(k, F.when(F.col(f"_kn{i}"), F.lit(None).cast(types[k])).otherwise(F.col(f"_kv{i}")))
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helpers)


def _stand_in(data_type: T.DataType) -> Column:
    """A non-NULL value of ``data_type`` to stand in for NULL keys (told apart by a flag)."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.lit("1970-01-01").cast(data_type)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(data_type)
    raise TypeError(f"unsupported sequence key type {data_type.simpleString()}")


def day_bucket(ts: Column | str) -> Column:
    """Days since the epoch of a timestamp: a non-decreasing bucket along time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(t))
