"""The single steps of the report job and the observation extract, each runnable on its own.

The encounter report is: read packed encounters, keep the oncology forms, decode, drop the raw
string, append. The observation extract is: read observations and encounters, left-join on
``encounter_id``, project 17 columns, optionally filter. These jobs expose each step under its
own name so a step can be checked or rerun alone; they reuse the operators of the full jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.sql import publish_view, register_sql_functions, run_sql
from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.plans import report_jobs
from carelake.plans.common import ONCOLOGY_TYPES, report_definition, table
from carelake.plans.extract_jobs import TREATMENT_EXTRACT_IDS
from carelake.sources.tables import ENCOUNTERS, OBS_COLUMNS


def cohort_by_encounter_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed encounters of the oncology forms (types 38, 39), all columns, repeats kept."""
    return obs_ops.cohort_by_encounter_type(table(spark, base_dir, "flat_obs"), ONCOLOGY_TYPES)


def cohort_by_encounter_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched observations whose own ``encounter_id`` is 42 or 43 (the treatment extract's filter)."""
    return obs_ops.extract_for_encounter_ids(table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"), TREATMENT_EXTRACT_IDS)


def obs_encounter_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation with all of its encounter's columns (``enc_`` prefix), left join."""
    enc = table(spark, base_dir, "encounters")
    right = enc.where(F.col("encounter_id").isNotNull()).select(*[F.col(f.name).alias(f"enc_{f.name}") for f in ENCOUNTERS.fields])
    obs = table(spark, base_dir, "obs")
    return obs.join(right, obs["encounter_id"] == right["enc_encounter_id"], "left").select(
        *OBS_COLUMNS, *[f"enc_{f.name}" for f in ENCOUNTERS.fields]
    )


def obs_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The join projected to the 17 extract columns (observation's own id and clinic)."""
    return obs_ops.observation_extract(table(spark, base_dir, "obs"), table(spark, base_dir, "encounters"))


def drop_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded report without the raw packed string: 4 keys and 101 columns."""
    flat = obs_ops.cohort_by_encounter_type(table(spark, base_dir, "flat_obs"), ONCOLOGY_TYPES)
    report = packed_tables.oncology_report(flat, report_definition(spark, base_dir), keep_packed=True)
    return report.drop("obs")


def view_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort selected in SQL over a replaceable named view of the packed encounters."""
    publish_view(table(spark, base_dir, "flat_obs"), "flat_obs_view")
    return run_sql(spark, "SELECT * FROM flat_obs_view WHERE encounter_type IN (38, 39)")


def sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of question 1915 through the registered SQL function ``GetValues``."""
    register_sql_functions(spark)
    publish_view(table(spark, base_dir, "flat_obs"), "flat_obs_view")
    return run_sql(spark, "SELECT encounter_id, date_created, GetValues(obs, 1915) AS vals FROM flat_obs_view")


def report_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read, keep the oncology forms, decode, drop the raw string and append: the whole report job."""
    return report_jobs.oncology_report_batch_load(spark, base_dir)
