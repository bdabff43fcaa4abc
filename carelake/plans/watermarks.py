"""A stored high-water mark: the greatest entry time an incremental job has already read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.sinks import read_if_present

_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType()), T.StructField("load_id", T.StringType())])


class HighWaterMark:
    """Marks are appended to a small Parquet log, each with the load that reached it.

    The current mark is the greatest one. A load without a mark was stopped before it finished.
    """

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession, default: dt.datetime) -> dt.datetime:
        marks = read_if_present(spark, self.path, _SCHEMA)
        value = None if marks is None else marks.agg(F.max("mark")).first()[0]
        return default if value is None else value

    def loads(self, spark: SparkSession) -> DataFrame:
        """``load_id`` of every finished load."""
        marks = read_if_present(spark, self.path, _SCHEMA)
        return (spark.createDataFrame([], _SCHEMA) if marks is None else marks).select("load_id").distinct()

    def write(self, spark: SparkSession, mark: dt.datetime, load_id: str) -> None:
        spark.createDataFrame([(mark, load_id)], _SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
