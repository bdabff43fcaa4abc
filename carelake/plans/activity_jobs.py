"""Activity and distribution jobs over encounters and observations.

All are aggregations: Spark combines each group map-side before the shuffle, so a key that
holds a large share of rows (a busy clinic, the body-weight question, a shared test patient)
costs one partial row per task, not its whole volume on one task. Distinct counts over
observation copies use ``count(DISTINCT obs_id)`` or a de-duplication on ``obs_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.cooccurrence import pair_counts
from carelake.plans.common import ONCOLOGY_TYPES, table

TOP_K = 5
SEARCH_TERM = "biopsy"
LATE_ENTRY_DAYS = 7
PERCENTILE_ACCURACY = 10_000  # relative rank error 1/10000, well inside 1% of n
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
HOT_SHARE = 0.045  # report questions above 4.5% of rows (between the 4% and 5% limits)


def _is_oncology() -> F.Column:
    return F.col("encounter_type").isin(list(ONCOLOGY_TYPES))


def daily_encounter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters and distinct patients per day, clinic and form type."""
    enc = table(spark, base_dir, "encounters")
    return enc.groupBy(
        F.to_date("encounter_datetime").alias("visit_date"), "location_id", "encounter_type"
    ).agg(F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("patient_id").alias("n_patients"))


def encounter_counts_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly encounter counts with clinic and year subtotals and a grand total.

    ``level`` counts the rolled-up columns, so a subtotal is told apart from a NULL clinic.
    """
    enc = table(spark, base_dir, "encounters").select(
        F.year("encounter_datetime").alias("year"), "location_id", "encounter_type"
    )
    return enc.rollup("year", "location_id", "encounter_type").agg(
        (F.grouping("year") + F.grouping("location_id") + F.grouping("encounter_type")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_encounters"),
    ).select("level", "year", "location_id", "encounter_type", "n_encounters")


def monthly_cohort_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oncology encounters, patients seen and patients new to oncology per month."""
    onc = table(spark, base_dir, "encounters").where(_is_oncology()).select(
        "patient_id", "encounter_datetime", F.trunc("encounter_datetime", "month").alias("month")
    )
    seen = onc.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("patient_id").alias("n_patients")
    )
    first = onc.groupBy("patient_id").agg(F.min("encounter_datetime").alias("first_seen"))
    new = first.groupBy(F.trunc("first_seen", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_new_patients"))
    return seen.join(new, "month", "left").select(
        "month", "n_encounters", "n_patients", F.coalesce("n_new_patients", F.lit(0)).cast("bigint").alias("n_new_patients")
    )


def patient_encounter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient: encounters, oncology encounters, first and last contact."""
    enc = table(spark, base_dir, "encounters")
    return enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.count(F.when(_is_oncology(), 1)).alias("n_oncology"),
        F.min("encounter_datetime").alias("first_encounter"),
        F.max("encounter_datetime").alias("last_encounter"),
    )


def visit_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit: encounters, distinct patients, time span, and whether patients are mixed."""
    enc = table(spark, base_dir, "encounters").where(F.col("visit_id").isNotNull())
    return enc.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.countDistinct("patient_id").alias("n_patients"),
        F.min("encounter_datetime").alias("first_encounter"),
        F.max("encounter_datetime").alias("last_encounter"),
    ).withColumn("mixed", F.col("n_patients") > 1)


def top_concepts_by_location(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most recorded questions per clinic (ties: smaller concept id first).

    Counting happens first; the ranking window then runs over one row per clinic and
    question, which is bounded by the question vocabulary, not by the data volume.
    """
    obs = table(spark, base_dir, "obs").where(F.col("location_id").isNotNull())
    counts = obs.groupBy("location_id", "concept_id").agg(F.countDistinct("obs_id").alias("n_obs"))
    w = Window.partitionBy("location_id").orderBy(F.col("n_obs").desc(), F.col("concept_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("location_id", F.col("rank").cast("int"), "concept_id", "n_obs")


def concept_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many encounters record both questions of each pair."""
    obs = table(spark, base_dir, "obs")
    pairs = pair_counts(obs, "encounter_id", "concept_id")
    return pairs.select(
        F.col("item_a").cast("int").alias("concept_a"),
        F.col("item_b").cast("int").alias("concept_b"),
        F.col("n_baskets").cast("bigint").alias("n_encounters"),
    )


def obs_per_encounter_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per encounter: distinct observations and distinct questions (0 when none)."""
    obs = table(spark, base_dir, "obs").where(F.col("encounter_id").isNotNull())
    per_concept = obs.groupBy("encounter_id", "concept_id").agg(F.countDistinct("obs_id").alias("n"))
    per_enc = per_concept.groupBy("encounter_id").agg(
        F.sum("n").cast("bigint").alias("n_obs"), F.count(F.lit(1)).alias("n_concepts")
    )
    enc = table(spark, base_dir, "encounters").select("encounter_id", "encounter_type")
    return enc.join(per_enc, "encounter_id", "left").select(
        "encounter_id",
        "encounter_type",
        F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        F.coalesce("n_concepts", F.lit(0)).cast("bigint").alias("n_concepts"),
    )


def _distinct_obs(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Observations de-duplicated on ``obs_id``, narrowed to ``cols`` before the shuffle."""
    return table(spark, base_dir, "obs").select("obs_id", *cols).dropDuplicates(["obs_id"])


def answer_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded answers per question with patients, flagged when the codebook lists the pair."""
    obs = table(spark, base_dir, "obs").where(F.col("value_coded").isNotNull()).select(
        "obs_id", "concept_id", "value_coded", "person_id"
    ).dropDuplicates(["obs_id"])
    dist = obs.groupBy("concept_id", "value_coded").agg(
        F.count(F.lit(1)).alias("n_obs"), F.countDistinct("person_id").alias("n_patients")
    )
    listed = (
        table(spark, base_dir, "codebook")
        .where(F.col("answer_id").isNotNull())
        .select("concept_id", F.col("answer_id").alias("value_coded"), F.lit(True).alias("in_codebook"))
        .distinct()
    )
    return dist.join(listed, ["concept_id", "value_coded"], "left").select(
        "concept_id", "value_coded", "n_obs", "n_patients", F.coalesce("in_codebook", F.lit(False)).alias("in_codebook")
    )


def _numeric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    v = F.col("value_numeric")
    return (
        table(spark, base_dir, "obs")
        .where(v.isNotNull() & ~F.isnan(v))
        .select("obs_id", "concept_id", "value_numeric")
        .dropDuplicates(["obs_id"])
    )


def numeric_concept_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of numeric answers per question."""
    return _numeric_values(spark, base_dir).groupBy("concept_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value_numeric").alias("min_value"),
        F.max("value_numeric").alias("max_value"),
        F.avg("value_numeric").alias("mean_value"),
        F.stddev_samp("value_numeric").alias("stddev_value"),
    )


def approx_numeric_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per numeric question, at bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a question holding
    a large share of rows is summarised on every task and merged, never sorted in one place.
    """
    numeric = table(spark, base_dir, "concepts").where(F.col("datatype") == "Numeric").select("concept_id")
    values = _numeric_values(spark, base_dir).join(numeric, "concept_id", "left_semi")
    q = F.percentile_approx("value_numeric", [0.5, 0.9], PERCENTILE_ACCURACY)
    return values.groupBy("concept_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "concept_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_patients_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct patients per clinic (HyperLogLog++, about 1% standard error)."""
    obs = table(spark, base_dir, "obs")
    return obs.groupBy("location_id").agg(F.approx_count_distinct("person_id", DISTINCT_RSD).alias("n_patients"))


def approx_hot_concepts(spark: SparkSession, base_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Questions holding more than ``share`` of all observation rows, with their row counts.

    Per-question counts are combined map-side (one partial row per question and task), so
    the counts are exact at the cost of one small shuffle; the total is the sum of the
    per-question counts.
    """
    obs = table(spark, base_dir, "obs")
    counts = obs.groupBy("concept_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()  # a scalar subquery, evaluated once
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select("concept_id", "est_rows")


def retired_concept_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each retired concept is still used as a question or as an answer."""
    retired = table(spark, base_dir, "concepts").where(F.col("retired")).select("concept_id")
    obs = table(spark, base_dir, "obs")
    small = retired
    as_q = obs.join(small, "concept_id", "left_semi").groupBy("concept_id").agg(
        F.countDistinct("obs_id").alias("n_as_question")
    )
    as_a = (
        obs.join(small.withColumnRenamed("concept_id", "value_coded"), "value_coded", "left_semi")
        .groupBy(F.col("value_coded").alias("concept_id"))
        .agg(F.countDistinct("obs_id").alias("n_as_answer"))
    )
    return retired.join(as_q, "concept_id", "left").join(as_a, "concept_id", "left").select(
        "concept_id",
        F.coalesce("n_as_question", F.lit(0)).cast("bigint").alias("n_as_question"),
        F.coalesce("n_as_answer", F.lit(0)).cast("bigint").alias("n_as_answer"),
    )


def obs_late_arrivals(spark: SparkSession, base_dir: str, lag_days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Per clinic and month: observations, and those entered more than ``lag_days`` late."""
    obs = _distinct_obs(spark, base_dir, "location_id", "obs_datetime", "date_created")
    late = F.col("date_created") > F.col("obs_datetime") + F.make_interval(days=F.lit(lag_days))
    return obs.groupBy("location_id", F.trunc("obs_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.count(F.when(late, 1)).alias("n_late")
    )


def note_term_search(spark: SparkSession, base_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    """Free-text observations mentioning ``term``, ignoring case."""
    obs = table(spark, base_dir, "obs").where(F.lower(F.col("value_text")).contains(term.lower()))
    return obs.select("obs_id", "person_id", "encounter_id", "concept_id").dropDuplicates(["obs_id"])
