"""Database sources and sinks over JDBC, read and written in parallel.

A table (or the result of a SELECT run inside the database) is read as ``num_partitions``
ranges of a numeric key. Spark only splits the ``[lower, upper]`` interval into strides; it
never filters rows by the bounds (the first and last range are open), so rows with keys
outside the bounds, or NULL keys, are still read exactly once. Badly chosen bounds only skew
the ranges, so when none are given they are discovered with a ``min``/``max`` query that the
database answers from its index.

Credentials and URLs are always passed in by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.sinks import arrays_as_json


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to connect: URL, driver class and connection properties."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "preferTimestampNTZ": "true", **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class ScanSpec:
    """A partitioned read: the key to split on, how many ranges, rows per fetch."""

    partition_column: str
    num_partitions: int = 300
    fetchsize: int = 5000
    lower_bound: int | None = None
    upper_bound: int | None = None


def _relation(table_or_query: str, is_query: bool) -> str:
    return f"({table_or_query}) carelake_q" if is_query else table_or_query


def discover_bounds(spark: SparkSession, source: JdbcSource, relation: str, column: str) -> tuple[int, int] | None:
    """``(min, max)`` of ``column`` over ``relation``, computed inside the database.

    ``None`` when the relation is empty or the column is all NULL.
    """
    probe = (
        spark.read.format("jdbc")
        .options(**source.options())
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}")
        .load()
        .first()
    )
    if probe is None or probe[0] is None or probe[1] is None:
        return None
    return int(probe[0]), int(probe[1])


def _partitioned_read(spark: SparkSession, source: JdbcSource, relation: str, spec: ScanSpec) -> DataFrame:
    reader = spark.read.format("jdbc").options(**source.options()).option("dbtable", relation)
    reader = reader.option("fetchsize", spec.fetchsize)
    lo, hi = spec.lower_bound, spec.upper_bound
    if lo is None or hi is None:
        bounds = discover_bounds(spark, source, relation, spec.partition_column)
        if bounds is None:
            return reader.load()  # empty relation: a single unpartitioned read
        lo, hi = bounds
    n = max(1, min(int(spec.num_partitions), int(hi) - int(lo) + 1))
    return (
        reader.option("partitionColumn", spec.partition_column)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + (1 if n > 1 and hi == lo else 0))
        .option("numPartitions", n)
        .load()
    )


def jdbc_table_scan(spark: SparkSession, source: JdbcSource, table: str, spec: ScanSpec) -> DataFrame:
    """Read a table in parallel key ranges; bounds are discovered when not configured."""
    return _partitioned_read(spark, source, _relation(table, False), spec)


def jdbc_query_scan(spark: SparkSession, source: JdbcSource, query: str, spec: ScanSpec) -> DataFrame:
    """Run ``query`` inside the database and read its result in parallel key ranges.

    The query becomes a derived table (``dbtable = (query) alias``) because the ``query``
    option cannot be combined with ``partitionColumn``.
    """
    return _partitioned_read(spark, source, _relation(query, True), spec)


def jdbc_append(df: DataFrame, source: JdbcSource, table: str, num_partitions: int = 300, batchsize: int = 5000) -> None:
    """Append ``df`` to a database table with at most ``num_partitions`` writers.

    Array columns are stored as JSON text, since most databases have no array type. Each
    partition commits on its own, so the target table should carry a unique key if a retried
    task must not duplicate rows.
    """
    (
        arrays_as_json(df)
        .write.format("jdbc")
        .options(**source.options())
        .option("dbtable", table)
        .option("numPartitions", num_partitions)
        .option("batchsize", batchsize)
        .mode("append")
        .save()
    )


def flat_obs_scan(spark: SparkSession, source: JdbcSource, table: str, spec: ScanSpec | None = None) -> DataFrame:
    """Read the packed-encounter table in ``encounter_id`` ranges (300 ranges, 5000 per fetch)."""
    return jdbc_table_scan(spark, source, table, spec or ScanSpec("encounter_id"))
