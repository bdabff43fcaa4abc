"""Report loads: a plain batch append and a repeatable incremental load.

The batch load appends whatever it decodes, so running it twice loads rows twice. The
incremental load first removes encounters the report table already holds (a left anti join
on ``encounter_id``), so a rerun, or a retry after a failure, appends nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.sources import sinks


def append_report(report: DataFrame, target: str) -> str:
    """Append decoded report rows to a Parquet report table."""
    return sinks.write_parquet(report, target, mode="append")


def _existing_keys(spark: SparkSession, target: str) -> DataFrame | None:
    return sinks.read_if_present(spark, target, T.StructType([T.StructField("encounter_id", T.LongType())]))


def incremental_report_load(
    spark: SparkSession,
    flat: DataFrame,
    definition: ReportDefinition,
    target: str,
    loaded_keys: DataFrame | None = None,
    types=obs_ops.ONCOLOGY_TYPES,
) -> DataFrame:
    """Append the report of oncology encounters not yet loaded; returns the appended rows.

    Keys already loaded are those in ``loaded_keys`` (e.g. a key table kept by an earlier
    system) plus those in the report table at ``target``. Each new encounter is loaded in its
    latest version. A run appends its rows once, as its own ``load_id`` partition; the keys it
    compares against were listed before the write started, so the new files are never read by
    the same job.
    """
    latest = obs_ops.cohort_by_encounter_type(packed_tables.latest_versions(flat), types)
    known = [k.select("encounter_id") for k in (loaded_keys, _existing_keys(spark, target)) if k is not None]
    new = latest
    for k in known:
        new = new.join(k.where(F.col("encounter_id").isNotNull()).distinct(), "encounter_id", "left_anti")
    report = packed_tables.oncology_report(new, definition)
    load_id = uuid.uuid4().hex
    sinks.write_parquet(report.withColumn("load_id", F.lit(load_id)), target, mode="append", partition_by=["load_id"])
    return sinks.read_partition(spark, f"{target}/load_id={load_id}", report)
