"""Report jobs: decode the oncology report, load it, and measure and audit its codebook.

The report is one projection of the packed table (no shuffle). Statistics over it keep the
report wide and aggregate once, with one aggregate per report column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables, report_stats
from carelake.plans.common import ONCOLOGY_TYPES, report_definition, table
from carelake.plans import loads
from carelake.sources import sinks
from carelake.workspace import job_dir, stored


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs_ops.cohort_by_encounter_type(table(spark, base_dir, "flat_obs"), ONCOLOGY_TYPES)


def oncology_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded report of every oncology packed row (types 38, 39), repeats kept."""
    return packed_tables.oncology_report(_cohort(spark, base_dir), report_definition(spark, base_dir))


def oncology_report_batch_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Decode the oncology cohort, append it to the report table in ``target`` and return that table."""
    report = oncology_report(spark, base_dir)
    path = f"{job_dir(spark, 'oncology_report_batch_load', target)}/report"
    loads.append_report(report, path)
    return sinks.read_parquet_like(spark, path, report)


def report_incremental_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load only oncology encounters not yet in the report table; safe to run again.

    Already loaded are the keys in ``loaded_encounters`` and in the report table in ``target``; each encounter is loaded once, in its
    latest version. Returns the rows appended by this run.
    """
    flat = table(spark, base_dir, "flat_obs")
    loaded = table(spark, base_dir, "loaded_encounters")
    path = f"{job_dir(spark, 'report_incremental_load', target)}/report"
    return loads.incremental_report_load(spark, flat, report_definition(spark, base_dir), path, loaded)


def codebook_rule_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every coded rule, how many cohort rows it decided (0 when it never wins)."""
    return report_stats.rule_hits(_cohort(spark, base_dir), report_definition(spark, base_dir))


def report_column_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every report column, how many cohort rows it fills."""
    return report_stats.fill_rates(_cohort(spark, base_dir), report_definition(spark, base_dir))


def codebook_shared_concepts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of report columns reading the same question, with their shared answers."""
    cb = table(spark, base_dir, "codebook")
    cols = cb.select("column_pos", "report_column", "concept_id").distinct()
    a, b = cols.alias("a"), cols.alias("b")
    pairs = a.join(b, (F.col("a.concept_id") == F.col("b.concept_id")) & (F.col("a.column_pos") < F.col("b.column_pos")))
    pairs = pairs.select(
        F.col("a.concept_id").alias("concept_id"),
        F.col("a.column_pos").alias("pos_a"), F.col("b.column_pos").alias("pos_b"),
        F.col("a.report_column").alias("column_a"), F.col("b.report_column").alias("column_b"),
    )
    answers = cb.where(F.col("answer_id").isNotNull()).select("column_pos", "concept_id", "answer_id").distinct()
    ra, rb = answers.alias("ra"), answers.alias("rb")
    shared = (
        ra.join(rb, (F.col("ra.concept_id") == F.col("rb.concept_id")) & (F.col("ra.answer_id") == F.col("rb.answer_id"))
                & (F.col("ra.column_pos") < F.col("rb.column_pos")))
        .groupBy(F.col("ra.column_pos").alias("pos_a"), F.col("rb.column_pos").alias("pos_b"))
        .agg(F.count(F.lit(1)).alias("shared_answers"))
    )
    return pairs.join(shared, ["pos_a", "pos_b"], "left").select(
        "concept_id", "column_a", "column_b", F.coalesce("shared_answers", F.lit(0)).cast("int").alias("shared_answers")
    )


def unmapped_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers recorded in the cohort for coded report questions that the codebook lacks.

    Tokens are matched to coded columns by exact concept text, then anti-joined with the
    column's listed answers as text; both lookups are as small as the codebook.
    """
    definition = report_definition(spark, base_dir)
    coded = definition.coded_columns
    cols = spark.createDataFrame(
        [(c.name, c.concept, str(c.concept)) for c in coded], "report_column string, concept_id int, concept_text string"
    )
    listed = spark.createDataFrame(
        [(c.name, str(ans)) for c in coded for _, ans in c.rules if ans is not None], "report_column string, value string"
    )
    toks = packed_tables.unpack_observations(_cohort(spark, base_dir), keys=()).select("concept_text", "value")
    per_column = toks.join(cols, "concept_text").select("report_column", "concept_id", "value")
    unlisted = per_column.join(listed, ["report_column", "value"], "left_anti")
    return unlisted.groupBy("report_column", "concept_id", "value").agg(F.count(F.lit(1)).alias("n_tokens"))


def report_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded answers that changed between an encounter's first and latest packed version.

    Strings are decoded where they are read; only their codes are shuffled.
    """
    definition = report_definition(spark, base_dir)
    flat = table(spark, base_dir, "flat_obs")
    decoded = flat.select("encounter_id", "date_created", report_stats.code_array(definition).alias("codes"))
    versions = (
        decoded.groupBy("encounter_id")
        .agg(
            F.min_by("codes", "date_created").alias("first_codes"),
            F.max_by("codes", "date_created").alias("last_codes"),
            F.min("date_created").alias("_first"),
            F.max("date_created").alias("_last"),
        )
        .where(F.col("_first") < F.col("_last"))
    )
    return report_stats.code_changes(versions, definition)


def report_from_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coded report rebuilt from the observation table, one row per oncology encounter.

    Rows: encounters of type 38 or 39 with at least one observation. Each coded column is the
    smallest code among the encounter's coded observations that match one of its rules.
    """
    definition = report_definition(spark, base_dir)
    enc = obs_ops.cohort_by_encounter_type(table(spark, base_dir, "encounters"), ONCOLOGY_TYPES).select(
        "encounter_id", "patient_id", "encounter_type", "location_id"
    )
    in_cohort = table(spark, base_dir, "obs").join(enc.select("encounter_id"), "encounter_id", "left_semi")
    return enc.join(report_stats.codes_from_observations(in_cohort, definition), "encounter_id")


def report_vs_observations_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coded column: how often the packed extract and the observation table agree.

    Compared are encounters present in both: the latest packed version of an oncology encounter
    and an oncology encounter with observations. The compared keys come from narrow aggregates
    (the latest version's form type, no packed text), so the full latest-version pick, which
    carries the packed strings, runs once; only non-NULL codes travel through the joins.
    """
    definition = report_definition(spark, base_dir)
    flat = table(spark, base_dir, "flat_obs")
    obs = table(spark, base_dir, "obs")
    latest_type = flat.groupBy("encounter_id").agg(F.max_by("encounter_type", "date_created").alias("encounter_type"))
    a_keys = obs_ops.cohort_by_encounter_type(latest_type, ONCOLOGY_TYPES).select("encounter_id")
    b_keys = (
        obs_ops.cohort_by_encounter_type(table(spark, base_dir, "encounters"), ONCOLOGY_TYPES)
        .select("encounter_id")
        .join(obs.select("encounter_id").where(F.col("encounter_id").isNotNull()), "encounter_id", "left_semi")
    )
    compared = stored(a_keys.join(b_keys, "encounter_id", "left_semi"), "reconciliation_keys")
    latest = packed_tables.latest_versions(flat).join(compared, "encounter_id", "left_semi")
    a_long = report_stats.codes_long(latest, definition)
    b_long = report_stats.observation_codes_long(obs, definition)
    return report_stats.sparse_agreement(a_long, b_long, compared, definition)


def _latest_codes(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> DataFrame:
    definition = report_definition(spark, base_dir)
    columns = {name: definition.column(name).expr("obs") for name in names}
    return packed_tables.latest_decoded(table(spark, base_dir, "flat_obs"), columns, ONCOLOGY_TYPES)


def monthly_cancer_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oncology encounters and patients per month and decoded cancer type."""
    latest = _latest_codes(spark, base_dir, ("cancer_type",))
    return latest.groupBy(F.trunc("encounter_datetime", "month").alias("month"), "cancer_type").agg(
        F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("person_id").alias("n_patients")
    )


def patient_latest_cancer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each oncology patient's cancer type, stage and plan from their latest oncology encounter.

    The per-patient pick is an aggregate, which combines map-side, so a patient holding a large
    share of encounters does not land whole on one task.
    """
    names = ("cancer_type", "cancer_stage", "treatment_plan")
    latest = _latest_codes(spark, base_dir, names)
    picked = latest.groupBy("person_id").agg(F.max(F.struct("encounter_datetime", "encounter_id", *names)).alias("r"))
    return picked.select(
        "person_id",
        F.col("r.encounter_id").alias("last_encounter_id"),
        F.col("r.encounter_datetime").alias("last_encounter_datetime"),
        *[F.col(f"r.{n}").alias(n) for n in names],
    )
