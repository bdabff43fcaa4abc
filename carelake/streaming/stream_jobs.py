"""Streaming jobs run to completion over the observation table as the feed.

Each run processes everything available (``availableNow``) and returns the output table as a
DataFrame. Output and checkpoint are kept in ``target``, where the next run continues; without one,
a run gets a fresh folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.sources.tables import read_table, table_glob
from carelake.streaming import obs_streams
from carelake.streaming.appointment_book import current_appointments, stream_appointments
from carelake.streaming.report_stream import report_rows, stream_report_load
from carelake.streaming.obs_streams import StreamPaths
from carelake.workspace import job_dir


def _paths(spark: SparkSession, base_dir: str, job: str, target: str | None, table: str = "obs") -> StreamPaths:
    root = job_dir(spark, job, target)
    return StreamPaths(source=table_glob(base_dir, table), output=f"{root}/output", checkpoint=f"{root}/_checkpoint")


def stream_obs_daily_counts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per-day, per-clinic distinct observation counts, kept by a stateful stream."""
    paths = _paths(spark, base_dir, "stream_obs_daily_counts", target)
    obs_streams.stream_daily_counts(spark, paths)
    return obs_streams.current_daily_counts(spark, paths.output)


def stream_dedupe_observations(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The observation feed with re-sent copies removed, delivered by a stream."""
    paths = _paths(spark, base_dir, "stream_dedupe_observations", target)
    obs_streams.stream_dedupe(spark, paths)
    return obs_streams.dedupe_rows(spark, paths.output)


def stream_observation_extract(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The observation extract produced continuously from the feed."""
    paths = _paths(spark, base_dir, "stream_observation_extract", target)
    obs_streams.stream_extract(spark, paths, read_table(spark, base_dir, "encounters"))
    return obs_streams.extract_rows(spark, paths.output)


def stream_oncology_report(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The oncology report loaded by a checkpointed stream over the packed-encounter files."""
    definition = ReportDefinition.from_codebook(read_table(spark, base_dir, "codebook"))
    paths = _paths(spark, base_dir, "stream_oncology_report", target, table="flat_obs")
    stream_report_load(spark, paths, definition)
    like = packed_tables.oncology_report(
        obs_ops.cohort_by_encounter_type(read_table(spark, base_dir, "flat_obs")), definition
    )
    return report_rows(spark, paths.output, like)


def stream_appointment_book(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Each patient's current return date and whether they were seen since, kept by a stream."""
    paths = _paths(spark, base_dir, "stream_appointment_book", target)
    stream_appointments(spark, paths)
    return current_appointments(spark, paths.output)
