"""A keyed current-state table kept as immutable Parquet snapshots.

``merge`` combines the current snapshot with a batch, keeps each key's greatest version and
writes the result as a new snapshot; a small commit log, appended only after the snapshot is
fully written, names the snapshot readers see. A failed merge therefore leaves the previous
state readable, and merging the same rows again, or batches in any order, gives the same
content, because "latest version per key" is associative, commutative and idempotent.

Each merge rewrites the whole state. Where a table format with ``MERGE`` (Delta Lake, Apache
Iceberg) is installed, it should replace this class; neither ships with plain Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.packed_tables import latest_versions
from carelake.sources.sinks import read_if_present

_LOG_SCHEMA = T.StructType([T.StructField("snapshot", T.LongType()), T.StructField("folder", T.StringType())])


class CurrentStateTable:
    """Current state of a keyed table, one row per ``key`` with its greatest ``version``."""

    def __init__(self, root: str, key: str, version: str):
        self.root = root.rstrip("/")
        self.key = key
        self.version = version

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def current_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        """Number and folder of the snapshot that readers see."""
        log = read_if_present(spark, self._log, _LOG_SCHEMA)
        return None if log is None else log.agg(F.max(F.struct("snapshot", "folder"))).first()[0]

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        current = self.current_snapshot(spark)
        if current is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(f"{self.root}/{current[1]}")

    def merge(self, spark: SparkSession, batch: DataFrame) -> int:
        """Merge ``batch`` into the state; returns the new snapshot number.

        Every attempt writes a folder of its own, so one that stopped halfway is no obstacle.
        """
        current = self.current_snapshot(spark)
        combined = batch if current is None else self.read(spark, batch.schema).select(*batch.columns).unionByName(batch)
        merged = latest_versions(combined, key=self.key, version=self.version)
        new = 0 if current is None else current[0] + 1
        folder = f"snapshot-{new}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        spark.createDataFrame([(new, folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        return new
