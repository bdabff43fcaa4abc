"""Patient-level oncology jobs: the cancer registry, treatment pathways, retention and delays.

Each reduces its input to a few integers per patient, drug or day with aggregates that combine
before the shuffle, and only then puts anything in order, so a patient or clinic with very many
records never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import packed_tables
from carelake.plans.common import DRUG_CONCEPT, ONCOLOGY_TYPES, ROUTE_CONCEPT, report_definition, table
from carelake.plans.orders_jobs import chemo_drug_orders
from carelake.plans.report_jobs import patient_latest_cancer_profile

SURVIVAL_AS_OF = dt.date(2025, 1, 1)
SURVIVAL_GAP_DAYS = 180


def _earliest_date(values: Column) -> Column:
    """The earliest real date that the first ten characters of any value spell as YYYY-MM-DD."""
    heads = F.filter(F.transform(values, lambda v: F.substring(v, 1, 10)), lambda v: v.rlike(r"^\d{4}-\d{2}-\d{2}$"))
    return F.array_min(F.transform(heads, lambda v: v.try_cast("date")))


def cancer_registry_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hospital cancer registry: one consolidated record per patient and cancer type.

    Each field comes from the case's earliest encounter that has it, so fields may come from
    different encounters. The diagnosis date is the earliest readable one, whatever was typed
    beside it; the last contact is the patient's latest encounter of any type.
    """
    definition = report_definition(spark, base_dir)
    codes = ("method_of_diagnosis", "cancer_stage", "treatment_plan")
    columns = {name: definition.column(name).expr("obs") for name in ("cancer_type", *codes)}
    columns["diagnosis_date"] = _earliest_date(definition.column("diagnosis_date").expr("obs"))
    latest = packed_tables.latest_decoded(table(spark, base_dir, "flat_obs"), columns, ONCOLOGY_TYPES)

    def first_known(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("encounter_datetime", "encounter_id", name)))[name].alias(name)

    cases = latest.where(F.col("cancer_type").isNotNull()).groupBy("person_id", "cancer_type").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.min("encounter_datetime").alias("first_recorded"),
        F.min("diagnosis_date").alias("diagnosis_date"),
        *[first_known(name) for name in codes],
    )
    contacts = table(spark, base_dir, "encounters").groupBy(F.col("patient_id").alias("person_id")).agg(
        F.max("encounter_datetime").alias("last_contact")
    )
    return cases.join(contacts, "person_id", "left")


def treatment_pathways(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which order patients first receive each drug, and how many follow the same order.

    Orders are first reduced to one row per patient and drug, so what is put in order per patient
    is bounded by the number of drugs.
    """
    orders = chemo_drug_orders(spark, base_dir).where(F.col("drug").isNotNull())
    first = orders.groupBy("person_id", "drug").agg(F.min("obs_datetime").alias("first_ordered"))
    steps = F.transform(F.array_sort(F.collect_list(F.struct("first_ordered", "drug"))), lambda s: s["drug"].cast("string"))
    pathways = first.groupBy("person_id").agg(F.array_join(steps, ">").alias("pathway"), F.count(F.lit(1)).cast("int").alias("n_drugs"))
    return pathways.groupBy("pathway", "n_drugs").agg(F.count(F.lit(1)).alias("n_patients"))


def follow_up_survival(
    spark: SparkSession, base_dir: str, as_of: dt.date = SURVIVAL_AS_OF, gap_days: int = SURVIVAL_GAP_DAYS
) -> DataFrame:
    """How long oncology patients stay in care: a Kaplan-Meier retention curve per cancer type.

    A patient is lost when their last encounter lies more than ``gap_days`` before ``as_of``, else
    still under observation on that day. Curves are computed over one row per type and number of
    days, so the ordered part grows with the length of the histories, not with the patients.
    """
    day = F.to_date("encounter_datetime")
    oncology = F.col("encounter_type").isin(*ONCOLOGY_TYPES)
    patients = table(spark, base_dir, "encounters").where(F.col("encounter_datetime") < F.lit(as_of)).groupBy("patient_id").agg(
        F.min(F.when(oncology, day)).alias("first"), F.max(day).alias("last")
    )
    patients = patients.where(F.col("first").isNotNull()).select(
        F.col("patient_id").alias("person_id"),
        F.datediff("last", "first").alias("days"),
        (F.date_add("last", gap_days) < F.lit(as_of)).cast("long").alias("lost"),
    )
    types = patient_latest_cancer_profile(spark, base_dir).select("person_id", "cancer_type")
    per_day = patients.join(types, "person_id", "left").groupBy("cancer_type", "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lost").alias("n_lost")
    )
    still = Window.partitionBy("cancer_type").orderBy(F.col("days").desc())
    lost = per_day.withColumn("n_at_risk", F.sum("n").over(still)).where(F.col("n_lost") > 0)
    until = Window.partitionBy("cancer_type").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lost.select(
        "cancer_type", "days", "n_at_risk", "n_lost",
        F.product(1 - F.col("n_lost") / F.col("n_at_risk")).over(until).alias("retained"),
    )


def treatment_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long patients wait from diagnosis to their first chemotherapy order, per cancer type.

    Waits are counted per number of days before they are put in order, so the median and the 90th
    percentile are exact and the ordered part stays small.
    """
    cases = cancer_registry_cases(spark, base_dir).where(F.col("diagnosis_date").isNotNull())
    days = chemo_drug_orders(spark, base_dir).where(F.col("drug").isNotNull())
    days = days.select(F.col("person_id").alias("_person"), F.to_date("obs_datetime").alias("ordered")).distinct()
    after = (F.col("person_id") == F.col("_person")) & (F.col("ordered") >= F.col("diagnosis_date"))
    starts = cases.select("person_id", "cancer_type", "diagnosis_date").join(days, after, "left")
    starts = starts.groupBy("person_id", "cancer_type", "diagnosis_date").agg(F.min("ordered").alias("start"))
    waits = starts.groupBy("cancer_type", F.datediff("start", "diagnosis_date").alias("wait")).agg(F.count(F.lit(1)).alias("n"))
    by_type = Window.partitionBy("cancer_type")
    treated = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    # untreated cases have no wait and come last
    running = waits.withColumn("_upto", F.sum(treated).over(by_type.orderBy(F.col("wait").asc_nulls_last())))
    running = running.withColumn("_treated", F.sum(treated).over(by_type))

    def at(numerator: int, denominator: int) -> Column:
        return F.min(F.when(denominator * F.col("_upto") >= numerator * F.col("_treated"), F.col("wait")))

    return running.groupBy("cancer_type").agg(
        F.sum("n").alias("n_cases"), F.max("_treated").alias("n_treated"), at(1, 2).alias("median_days"), at(9, 10).alias("p90_days")
    )


def drug_event_signals(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """How often each coded finding follows a chemotherapy drug, against how often it follows others.

    Every order is spread over the ``days`` days after it, so findings meet orders by patient and day
    and a patient with a very long history is spread over its days. Patients are then counted once
    per finding. Those without the drug are all patients with the finding less those with the drug.
    """
    orders = chemo_drug_orders(spark, base_dir).where(F.col("drug").isNotNull())
    exposed = orders.select("person_id", "drug").distinct()
    after = F.explode(F.sequence(F.lit(1), F.lit(days)))
    watched = orders.select("person_id", "drug", F.to_date("obs_datetime").alias("ordered")).distinct()
    watched = watched.select("person_id", "drug", "ordered", after.alias("ahead"))
    watched = watched.groupBy("person_id", F.date_add("ordered", F.col("ahead")).alias("day")).agg(F.collect_set("drug").alias("drugs"))
    findings = table(spark, base_dir, "obs").where(
        F.col("value_coded").isNotNull() & ~F.col("concept_id").isin(DRUG_CONCEPT, ROUTE_CONCEPT)
    )
    findings = findings.select("person_id", F.to_date("obs_datetime").alias("day"), "concept_id", "value_coded").distinct()
    finding = ["concept_id", "value_coded"]
    # per patient and finding: the drugs that it followed
    followed = findings.join(watched, ["person_id", "day"]).groupBy("person_id", *finding).agg(
        F.array_distinct(F.flatten(F.collect_set("drugs"))).alias("drugs")
    )
    with_finding = followed.groupBy(*finding).agg(F.count(F.lit(1)).alias("n_with"))
    per_drug = followed.join(exposed, "person_id").groupBy("drug", *finding).agg(
        F.count_if(F.expr("array_contains(drugs, drug)")).alias("n_exposed_with"), F.count(F.lit(1)).alias("n_exposed_any")
    )
    sizes = exposed.groupBy("drug").agg(F.count(F.lit(1)).alias("n_exposed"))
    persons = exposed.agg(F.countDistinct("person_id").alias("n_persons"))
    rows = per_drug.where("n_exposed_with > 0").join(with_finding, finding).join(sizes.join(persons), "drug")
    rows = rows.withColumn("n_others", F.col("n_persons") - F.col("n_exposed"))
    rows = rows.withColumn("n_others_with", F.col("n_with") - F.col("n_exposed_any"))
    share = F.col("n_exposed_with") / F.col("n_exposed")
    return rows.select(
        "drug", *finding, "n_exposed", "n_exposed_with", "n_others", "n_others_with",
        F.when(F.col("n_others_with") > 0, share / (F.col("n_others_with") / F.col("n_others"))).alias("ratio"),
    )
