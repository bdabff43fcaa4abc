"""Jobs over packed encounters (``flat_obs``): flags, value lists, tokens, format checks.

Each job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns
a DataFrame. All but the aggregating ones are single projections of ``flat_obs`` with no
shuffle, so they scale with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import packed
from carelake.functions.sql import publish_view, register_sql_functions, run_sql
from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.plans.common import ONCOLOGY_TYPES, report_definition, table
from carelake.sources import sinks
from carelake.workspace import job_dir, run_dir

FLAG_CONCEPT, FLAG_ANSWER = 1834, 1068  # current visit type recorded as answer 1068
VALUES_CONCEPT = 1915  # free-text "other cancer" notes
CODED_COLUMN = "cancer_type"
VALUES_COLUMN = "other_cancer"


def has_answer(spark: SparkSession, base_dir: str, concept: int = FLAG_CONCEPT, answer: int = FLAG_ANSWER) -> DataFrame:
    """Per packed row: was ``concept`` recorded with ``answer`` (substring test)?"""
    flat = table(spark, base_dir, "flat_obs")
    return flat.select("encounter_id", "date_created", packed.has_answer("obs", concept, answer).alias("has_answer"))


def has_concept(spark: SparkSession, base_dir: str, concept: int = VALUES_CONCEPT) -> DataFrame:
    """Per packed row: was ``concept`` recorded at all (substring test)?"""
    flat = table(spark, base_dir, "flat_obs")
    return flat.select("encounter_id", "date_created", packed.has_concept("obs", concept).alias("has_concept"))


def decode_coded(spark: SparkSession, base_dir: str, column: str = CODED_COLUMN) -> DataFrame:
    """Per packed row: one coded report column, smallest listed code present wins."""
    col = report_definition(spark, base_dir).column(column)
    flat = table(spark, base_dir, "flat_obs")
    return flat.select("encounter_id", "date_created", col.expr("obs").alias("code"))


def extract_values(spark: SparkSession, base_dir: str, concept: int = VALUES_CONCEPT) -> DataFrame:
    """Per packed row: every value of ``concept`` in string order (empty list when none)."""
    flat = table(spark, base_dir, "flat_obs")
    return flat.select("encounter_id", "date_created", packed.extract_values("obs", concept).alias("vals"))


def decode_values(spark: SparkSession, base_dir: str, column: str = VALUES_COLUMN) -> DataFrame:
    """Per packed row: one free-value report column (NULL when the question has no token)."""
    col = report_definition(spark, base_dir).column(column)
    flat = table(spark, base_dir, "flat_obs")
    return flat.select("encounter_id", "date_created", col.expr("obs").alias("vals"))


def unpack_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every packed row, for all concepts at once."""
    return packed_tables.unpack_observations(table(spark, base_dir, "flat_obs"))


def pack_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One packed string per encounter built from the observation table."""
    return packed_tables.pack_observations(table(spark, base_dir, "obs"))


def get_values_sql_function(spark: SparkSession, base_dir: str, concept: int = VALUES_CONCEPT) -> DataFrame:
    """Query packed rows through SQL with the registered ``GetValues`` function and a view."""
    register_sql_functions(spark)
    publish_view(table(spark, base_dir, "flat_obs"), "flat_obs")
    return run_sql(
        spark, f"SELECT encounter_id, date_created, GetValues(obs, {int(concept)}) AS vals FROM flat_obs"
    )


def cohort_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person and encounter keys of the oncology cohort; duplicates stay."""
    flat = table(spark, base_dir, "flat_obs")
    return obs_ops.cohort_keys(obs_ops.cohort_by_encounter_type(flat, ONCOLOGY_TYPES))


def malformed_packed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows whose packed string breaks the token format; load the rest.

    Writes the malformed rows to a quarantine table and the report of the well-formed
    oncology rows to a report table (both under the shared folder) and returns the quarantine.
    """
    flat = table(spark, base_dir, "flat_obs")
    loadable, malformed = packed_tables.split_well_formed(flat)
    out = run_dir(spark, "malformed_packed_rows")
    sinks.write_parquet(malformed, f"{out}/quarantine")
    report = packed_tables.oncology_report(
        obs_ops.cohort_by_encounter_type(loadable, ONCOLOGY_TYPES), report_definition(spark, base_dir)
    )
    sinks.write_parquet(report, f"{out}/report")
    return sinks.read_parquet_like(spark, f"{out}/quarantine", malformed)


def unknown_concepts_in_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concept texts in packed rows that the concept dictionary does not know.

    Tokens are matched against the dictionary with a left join whose dictionary side is
    broadcast only after its size is checked. A per-row id lets repeated rows count twice.
    """
    flat = table(spark, base_dir, "flat_obs").withColumn("_row", F.monotonically_increasing_id())
    toks = packed_tables.unpack_observations(flat, keys=("_row",))
    concepts = table(spark, base_dir, "concepts").select("concept_id", F.lit(True).alias("_known")).distinct()
    matched = toks.join(concepts, "concept_id", "left")
    unknown = matched.where(F.col("_known").isNull())
    per_row = unknown.groupBy("concept_text", "_row").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("concept_text").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_rows")
    )


def flat_obs_latest_version(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge packed extracts into the current-state table in ``target``: each encounter's latest version."""
    from carelake.operators.versioned import CurrentStateTable

    state = CurrentStateTable(job_dir(spark, "flat_obs_latest_version", target), key="encounter_id", version="date_created")
    flat = table(spark, base_dir, "flat_obs")
    state.merge(spark, flat)
    return state.read(spark, flat.schema).select(*flat.columns)
