"""Sinks: Parquet tables in shared storage and JDBC appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path``.

    Parquet output is committed per job: a task lost mid-write is retried and only committed
    files become visible, so a write survives executor loss without duplicates.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_parquet_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by ``write_parquet`` back with the schema of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_partition(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read one partition folder written by an append; empty when the append wrote no rows.

    A partitioned append that has no rows creates no partition folder.
    """
    found = read_if_present(spark, path, like.schema)
    return spark.createDataFrame([], like.schema) if found is None else found.select(*like.columns)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet table; ``None`` if nothing is stored there. All other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return None


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Render array and struct columns as JSON text, for sinks that store no arrays."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
