"""Observation extract jobs: enrich observations with their encounter, cohorts and checks.

Copies of an observation (re-sent rows sharing an ``obs_id``) are identical. Where a job
counts or lists observations once, it either de-duplicates on ``obs_id`` (one shuffle on the
key, combined map-side) or counts distinct ``obs_id`` inside its own grouping.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import observations as obs_ops
from carelake.plans.common import ONCOLOGY_TYPES, table
from carelake.plans.watermarks import HighWaterMark
from carelake.sources import sinks
from carelake.sources.query_scan import query_scan
from carelake.workspace import job_dir, run_dir

TREATMENT_EXTRACT_IDS = (42, 43)  # encounter ids kept by the general-oncology treatment extract
DEFAULT_MARK = dt.datetime(2024, 7, 1)


def observation_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation with its encounter's patient, time and visit; written to a table."""
    extract = obs_ops.observation_extract(table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"))
    target = f"{run_dir(spark, 'observation_extract')}/extract"
    sinks.write_parquet(extract, target)
    return sinks.read_parquet_like(spark, target, extract)


def general_oncology_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract for encounter ids 42 and 43; the filter reaches both scans."""
    return obs_ops.extract_for_encounter_ids(
        table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"), TREATMENT_EXTRACT_IDS
    )


def type_cohort_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract for observations of oncology-form encounters (types 38, 39)."""
    return obs_ops.extract_for_encounter_types(
        table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"), ONCOLOGY_TYPES
    )


def lung_cancer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unfiltered extract behind the lung-cancer treatment view (no diagnosis filter)."""
    return obs_ops.observation_extract(table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"))


def incremental_observation_extract(spark: SparkSession, base_dir: str, default_mark: dt.datetime = DEFAULT_MARK, target: str | None = None) -> DataFrame:
    """Extract observations entered after the high-water mark stored in ``target``, then advance it.

    Each run appends its rows to the extract table as its own ``load_id`` partition, written
    once; the new mark is the greatest entry time in that partition and is stored, with the
    partition's name, only after the append has committed. A failed run is repeated from the old
    mark, and ``extracted_rows`` leaves out what it may have written. Returns this run's rows.
    """
    root = job_dir(spark, "incremental_observation_extract", target)
    return incremental_extract(spark, table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"), root, default_mark)


def incremental_extract(spark: SparkSession, obs: DataFrame, encounters: DataFrame, root: str, default_mark: dt.datetime) -> DataFrame:
    """One incremental run against the extract table and mark kept under ``root``."""
    mark = HighWaterMark(f"{root}/_mark")
    w = mark.read(spark, default_mark)
    new = obs.where(F.col("date_created") > F.lit(w))
    extract = obs_ops.observation_extract(new, encounters, extra=("date_created",))
    load_id = uuid.uuid4().hex
    target = f"{root}/extract"
    sinks.write_parquet(extract.withColumn("load_id", F.lit(load_id)), target, mode="append", partition_by=["load_id"])
    batch = sinks.read_partition(spark, f"{target}/load_id={load_id}", extract)
    new_mark = batch.agg(F.max("date_created")).first()[0]
    if new_mark is not None:
        mark.write(spark, new_mark, load_id)
    return batch


def extracted_rows(spark: SparkSession, root: str) -> DataFrame:
    """The extract table kept under ``root``: the rows of all finished incremental runs."""
    finished = HighWaterMark(f"{root}/_mark").loads(spark)
    return spark.read.parquet(f"{root}/extract").join(finished, "load_id", "left_semi").drop("load_id")


def source_query_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the oncology-encounter selection in the source and read it in key ranges."""
    return query_scan(
        spark,
        {"encounters": table(spark, base_dir, "encounters")},
        "SELECT encounter_id, patient_id, encounter_datetime FROM encounters WHERE encounter_type IN (38, 39)",
        "encounter_id",
    )


def dedupe_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per observation id, written to a de-duplicated table."""
    deduped = obs_ops.dedupe_observations(table(spark, base_dir, "obs"))
    target = f"{run_dir(spark, 'dedupe_observations')}/obs"
    sinks.write_parquet(deduped, target)
    return sinks.read_parquet_like(spark, target, deduped)


def observation_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check each observation's value against its concept's datatype; quarantine failures.

    One pass writes passing rows to the table ``result=clean`` and failing rows, with their problem,
    to ``result=quarantine``; returns the failures.
    """
    obs = obs_ops.dedupe_observations(table(spark, base_dir, "obs"))
    concepts = table(spark, base_dir, "concepts").select("concept_id", "datatype")
    checked = obs.join(concepts, "concept_id", "left")
    value_cols = {"Coded": "value_coded", "Numeric": "value_numeric", "Date": "value_datetime", "Text": "value_text"}
    dtype = F.col("datatype")
    req_present = F.when(dtype == "N/A", F.lit(True))
    extra = F.when(dtype == "N/A", _or([F.col(c).isNotNull() for c in value_cols.values()]))
    for kind, c in value_cols.items():
        req_present = req_present.when(dtype == kind, F.col(c).isNotNull())
        extra = extra.when(dtype == kind, _or([F.col(o).isNotNull() for k, o in value_cols.items() if k != kind]))
    problem = (
        F.when(dtype.isNull(), F.lit("unknown_concept"))
        .when(~F.coalesce(req_present, F.lit(False)), F.lit("missing_value"))
        .when(F.coalesce(extra, F.lit(False)), F.lit("extra_value"))
    )
    labelled = checked.withColumn("problem", problem)
    result = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    root = run_dir(spark, "observation_validation")
    sinks.write_parquet(labelled.withColumn("result", result), root, partition_by=["result"])
    failures = labelled.select("obs_id", "concept_id", "datatype", "problem")
    return sinks.read_partition(spark, f"{root}/result=quarantine", failures)


def _or(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def orphan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations that cannot be tied to an encounter, with the reason.

    One left join against the distinct encounter ids classifies every observation in a single
    scan; only the orphans are then de-duplicated on ``obs_id``.
    """
    obs = table(spark, base_dir, "obs").select("obs_id", "encounter_id", "person_id", "concept_id")
    enc_ids = (
        table(spark, base_dir, "encounters")
        .where(F.col("encounter_id").isNotNull())
        .select(F.col("encounter_id").alias("_known_id"))
        .distinct()
    )
    tied = obs.join(enc_ids, obs["encounter_id"] == enc_ids["_known_id"], "left")
    reason = F.when(F.col("encounter_id").isNull(), F.lit("no_encounter_id")).when(
        F.col("_known_id").isNull(), F.lit("unknown_encounter")
    )
    orphans = tied.select("obs_id", "encounter_id", "person_id", "concept_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return orphans.dropDuplicates(["obs_id"])


def encounters_without_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters at which nothing was recorded."""
    enc = table(spark, base_dir, "encounters").select("encounter_id", "patient_id", "encounter_type", "encounter_datetime")
    obs_ids = table(spark, base_dir, "obs").select("encounter_id").where(F.col("encounter_id").isNotNull())
    return enc.join(obs_ids, "encounter_id", "left_anti")


def obs_location_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations recorded at a different clinic than their encounter (NULL-safe)."""
    obs = table(spark, base_dir, "obs").where(F.col("encounter_id").isNotNull()).select(
        "obs_id", "encounter_id", F.col("location_id").alias("obs_location_id")
    )
    enc = table(spark, base_dir, "encounters").select("encounter_id", F.col("location_id").alias("encounter_location_id"))
    joined = obs.join(enc, "encounter_id").where(~F.col("obs_location_id").eqNullSafe(F.col("encounter_location_id")))
    return joined.select("obs_id", "encounter_id", "obs_location_id", "encounter_location_id").dropDuplicates(["obs_id"])
