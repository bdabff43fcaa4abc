"""The oncology report loaded from a folder of packed-encounter files, as a stream.

Decoding is row-wise, so the stream keeps no state: each micro-batch is filtered to the
oncology cohort, decoded and appended to a Parquet report folder. The checkpoint records which
files were loaded, so a rerun (``availableNow``) loads only files that arrived since, and the
file sink's commit log keeps a retried micro-batch from appearing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.sources.tables import FLAT_OBS
from carelake.streaming.obs_streams import StreamPaths, _run


def stream_report_load(
    spark: SparkSession,
    paths: StreamPaths,
    definition: ReportDefinition,
    types: Sequence[int] = obs_ops.ONCOLOGY_TYPES,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Decode arriving packed encounters of the cohort and append them to the report folder."""
    flat = spark.readStream.schema(FLAT_OBS).parquet(paths.source)
    report = packed_tables.oncology_report(obs_ops.cohort_by_encounter_type(flat, types), definition)
    writer = (
        report.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now, processing_time)


def report_rows(spark: SparkSession, output: str, like: DataFrame) -> DataFrame:
    """Read the report folder written by ``stream_report_load`` with the report's schema."""
    return spark.read.schema(like.schema).parquet(output).select(*like.columns)
