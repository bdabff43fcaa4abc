"""Patient timeline jobs: visit order, episodes, weights over time, return-visit adherence.

Every per-patient ordered scan goes through ``operators.sequence.sequence_scan``, which splits
a patient's history by day, so a patient with a very large history never lands on one task.
Point lookups in time (the latest weight at or before an encounter, the next visit after a
scheduled return) are as-of joins expressed as such a scan over the union of both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.sequence import day_bucket, sequence_scan
from carelake.plans.extract_jobs import orphan_observations
from carelake.plans.common import BODY_WEIGHT_CONCEPT, RETURN_DATE_CONCEPT, table

EPISODE_GAP_DAYS = 180
FOLLOW_UP_AS_OF = dt.date(2025, 1, 1)
FOLLOW_UP_GRACE_DAYS = 90


def patient_visit_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's encounters numbered in time order, linked to the previous one."""
    enc = table(spark, base_dir, "encounters").select("encounter_id", "patient_id", "encounter_datetime")
    seq = sequence_scan(
        enc,
        "patient_id",
        ["encounter_datetime", "encounter_id"],
        day_bucket("encounter_datetime"),
        lag_cols=["encounter_id", "encounter_datetime"],
        number="visit_number",
    )
    return seq.select(
        "encounter_id",
        "patient_id",
        "visit_number",
        F.col("prev_encounter_id"),
        F.datediff(F.to_date("encounter_datetime"), F.to_date("prev_encounter_datetime")).cast("int").alias("days_since_prev"),
    )


def care_episodes(spark: SparkSession, base_dir: str, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Split each patient's history into episodes separated by gaps over ``gap_days``."""
    enc = table(spark, base_dir, "encounters").select("encounter_id", "patient_id", "encounter_datetime")
    order = ["encounter_datetime", "encounter_id"]
    bucket = day_bucket("encounter_datetime")
    with_prev = sequence_scan(enc, "patient_id", order, bucket, lag_cols=["encounter_datetime"])
    gap = F.make_interval(days=F.lit(gap_days))
    starts = with_prev.withColumn(
        "_new",
        F.when(
            F.col("prev_encounter_datetime").isNull()
            | (F.col("encounter_datetime") > F.col("prev_encounter_datetime") + gap),
            1,
        ).otherwise(0),
    )
    numbered = sequence_scan(starts, "patient_id", order, bucket, sum_cols=["_new"])
    return numbered.groupBy("patient_id", F.col("cum__new").cast("int").alias("episode_no")).agg(
        F.min("encounter_datetime").alias("start_time"),
        F.max("encounter_datetime").alias("end_time"),
        F.count(F.lit(1)).alias("n_encounters"),
    )


def latest_numeric_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's most recent numeric value of each question (ties: greater obs_id).

    An aggregate pick (``max_by``), combined map-side; copies are identical and need no
    de-duplication to pick the same row.
    """
    v = F.col("value_numeric")
    obs = table(spark, base_dir, "obs").where(v.isNotNull() & ~F.isnan(v))
    picked = obs.groupBy("person_id", "concept_id").agg(
        F.max_by(F.struct("obs_id", "obs_datetime", "value_numeric"), F.struct("obs_datetime", "obs_id")).alias("r")
    )
    return picked.select("person_id", "concept_id", "r.obs_id", "r.obs_datetime", "r.value_numeric")


def _weights(spark: SparkSession, base_dir: str, drop_nan: bool) -> DataFrame:
    v = F.col("value_numeric")
    cond = (F.col("concept_id") == BODY_WEIGHT_CONCEPT) & v.isNotNull()
    if drop_nan:
        cond = cond & ~F.isnan(v)
    return (
        table(spark, base_dir, "obs")
        .where(cond)
        .select("obs_id", "person_id", "obs_datetime", "value_numeric")
        .dropDuplicates(["obs_id"])
    )


def weight_as_of_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every encounter with the patient's latest body weight recorded at or before it.

    An as-of join: encounters and weights are scanned together per patient in time order,
    weights before encounters at equal times, and each encounter takes the last weight seen.
    """
    enc = table(spark, base_dir, "encounters").select(
        "encounter_id", F.col("patient_id").alias("pid"), F.col("encounter_datetime").alias("t"),
        F.lit(1).alias("kind"), F.lit(None).cast("struct<obs_id:bigint,kg:double,at:timestamp_ntz>").alias("w"),
    )
    weights = _weights(spark, base_dir, drop_nan=False).select(
        F.lit(None).cast("bigint").alias("encounter_id"), F.col("person_id").alias("pid"), F.col("obs_datetime").alias("t"),
        F.lit(0).alias("kind"),
        F.struct(F.col("obs_id"), F.col("value_numeric").alias("kg"), F.col("obs_datetime").alias("at")).alias("w"),
    )
    both = enc.unionByName(weights).where(F.col("pid").isNotNull())
    order = ["t", "kind", F.coalesce(F.col("w.obs_id"), F.col("encounter_id"))]
    scanned = sequence_scan(both, "pid", order, day_bucket("t"), fill_cols=["w"])
    matched = scanned.where(F.col("kind") == 1).select(
        "encounter_id",
        F.col("pid").alias("patient_id"),
        F.col("last_w.obs_id").alias("weight_obs_id"),
        F.col("last_w.kg").alias("weight_kg"),
        F.col("last_w.at").alias("weight_datetime"),
    )
    no_patient = table(spark, base_dir, "encounters").where(F.col("patient_id").isNull()).select(
        "encounter_id", "patient_id",
        F.lit(None).cast("bigint").alias("weight_obs_id"), F.lit(None).cast("double").alias("weight_kg"),
        F.lit(None).cast("timestamp_ntz").alias("weight_datetime"),
    )
    return matched.unionByName(no_patient)


def weight_change_between_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every body-weight measurement with the patient's previous weight and the change."""
    weights = _weights(spark, base_dir, drop_nan=True)
    seq = sequence_scan(
        weights, "person_id", ["obs_datetime", "obs_id"], day_bucket("obs_datetime"), lag_cols=["value_numeric"]
    )
    return seq.select(
        "obs_id",
        "person_id",
        "obs_datetime",
        F.col("value_numeric").alias("weight_kg"),
        F.col("prev_value_numeric").alias("prev_weight_kg"),
        (F.col("value_numeric") - F.col("prev_value_numeric")).alias("change_kg"),
    )


def _schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled returns: one per observation id, tied to a known encounter and its patient."""
    obs = (
        table(spark, base_dir, "obs")
        .where((F.col("concept_id") == RETURN_DATE_CONCEPT) & F.col("value_datetime").isNotNull() & F.col("encounter_id").isNotNull())
        .select("obs_id", "encounter_id", "value_datetime")
        .dropDuplicates(["obs_id"])
    )
    enc = table(spark, base_dir, "encounters").select("encounter_id", "patient_id", "encounter_datetime")
    return obs.join(enc, "encounter_id").select(
        "obs_id", "encounter_id", "patient_id", "encounter_datetime",
        F.to_date("value_datetime").alias("scheduled_date"),
    )


def return_to_clinic_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scheduled return against the patient's actual next visit: days early or late.

    A forward as-of lookup: schedules (kind 1) and encounters (kind 0) are scanned per patient
    backwards in time, so at equal times a schedule comes before the visits (only strictly
    later visits count), and each schedule takes the last visit seen: the earliest later one.
    """
    sched = _schedules(spark, base_dir)
    probes = sched.select(
        "obs_id", "encounter_id", "patient_id", "scheduled_date",
        F.col("patient_id").alias("pid"), F.col("encounter_datetime").alias("t"),
        F.lit(1).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("visit"),
    )
    visits = table(spark, base_dir, "encounters").where(F.col("patient_id").isNotNull()).select(
        F.lit(None).cast("bigint").alias("obs_id"), F.col("encounter_id"), F.lit(None).cast("bigint").alias("patient_id"),
        F.lit(None).cast("date").alias("scheduled_date"), F.col("patient_id").alias("pid"),
        F.col("encounter_datetime").alias("t"), F.lit(0).alias("kind"), F.col("encounter_datetime").alias("visit"),
    )
    both = probes.unionByName(visits)
    order = ["t", "kind", F.coalesce(F.col("obs_id"), F.col("encounter_id"))]
    scanned = sequence_scan(both, "pid", order, day_bucket("t"), fill_cols=["visit"], descending=True)
    out = scanned.where(F.col("kind") == 1)
    next_date = F.to_date("last_visit")
    return out.select(
        "obs_id", "encounter_id", "patient_id", "scheduled_date",
        next_date.alias("next_visit_date"),
        F.datediff(next_date, F.col("scheduled_date")).cast("int").alias("days_late"),
    )


def loss_to_follow_up(
    spark: SparkSession, base_dir: str, as_of: dt.date = FOLLOW_UP_AS_OF, grace_days: int = FOLLOW_UP_GRACE_DAYS
) -> DataFrame:
    """Patients who missed their last scheduled return by more than the grace period."""
    last_visit = table(spark, base_dir, "encounters").groupBy("patient_id").agg(
        F.max("encounter_datetime").alias("last_visit")
    )
    last_sched = _schedules(spark, base_dir).groupBy("patient_id").agg(F.max("scheduled_date").alias("last_scheduled"))
    joined = last_visit.join(last_sched, "patient_id")
    as_of_col = F.lit(as_of)
    lost = joined.where(
        (F.date_add(F.col("last_scheduled"), grace_days) < as_of_col)
        & (F.to_date("last_visit") < F.col("last_scheduled"))
    )
    return lost.select(
        "patient_id", "last_visit", "last_scheduled",
        F.datediff(as_of_col, F.col("last_scheduled")).cast("int").alias("days_overdue"),
    )


def orphan_observation_relink(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every observation without an encounter, the patient's encounter nearest in time.

    Encounters are first reduced to one per patient and moment (the smallest id). Two scans over the
    patient's encounters and orphans, one forwards and one backwards in time, give each orphan the
    last encounter at or before it and the first one at or after it; the nearer wins, the earlier one
    on a tie. Only patients with orphans take part.
    """
    times = table(spark, base_dir, "obs").select("obs_id", "obs_datetime").dropDuplicates(["obs_id"])
    orphans = orphan_observations(spark, base_dir).select("obs_id", "person_id").join(times, "obs_id")
    probes = orphans.select(
        F.col("person_id").alias("pid"), F.col("obs_datetime").alias("t"), "obs_id",
        F.lit(None).cast("struct<at:timestamp_ntz,id:bigint>").alias("visit"),
    )
    moments = table(spark, base_dir, "encounters").where(F.col("patient_id").isNotNull()).groupBy(
        F.col("patient_id").alias("pid"), F.col("encounter_datetime").alias("t")
    ).agg(F.min("encounter_id").alias("id"))
    visits = moments.join(orphans.select(F.col("person_id").alias("pid")).distinct(), "pid", "left_semi").select(
        "pid", "t", F.lit(None).cast("bigint").alias("obs_id"), F.struct(F.col("t").alias("at"), "id").alias("visit")
    )
    bucket = day_bucket("t")
    # encounters come before the orphans of their moment in the first scan, and after them in the second
    order = ["t", F.col("obs_id").isNotNull(), F.coalesce("obs_id", "visit.id")]
    before = sequence_scan(probes.unionByName(visits), "pid", order, bucket, fill_cols=["visit"])
    before = before.withColumnRenamed("last_visit", "before")
    both = sequence_scan(before, "pid", order, bucket, fill_cols=["visit"], descending=True).where(F.col("obs_id").isNotNull())
    earlier, later = F.col("before.at"), F.col("last_visit.at")
    nearest = F.when(later.isNull() | (F.col("t") - earlier <= later - F.col("t")), F.col("before")).otherwise(F.col("last_visit"))
    return both.withColumn("nearest", nearest).select(
        "obs_id", F.col("pid").alias("person_id"), F.col("t").alias("obs_datetime"),
        F.col("nearest.id").alias("proposed_encounter_id"), F.col("nearest.at").alias("proposed_datetime"),
    )
