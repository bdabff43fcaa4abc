"""Grouped-observation jobs: drug orders rebuilt through group links, and group roots.

A drug order is a set row (concept 40001) whose children point to it through
``value_group_id``: the drug, its dose and its route. Children are attached to their own
order by that link, never by position, with one aggregation keyed by the parent id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.groups import resolve_roots
from carelake.plans.common import DOSE_CONCEPT, DRUG_CONCEPT, DRUG_ORDER_SET, ROUTE_CONCEPT, table


def _first_child(concept: int, value: str) -> F.Column:
    """The value of the child with ``concept`` and the smallest obs_id (NULL when none)."""
    return F.min(F.when(F.col("concept_id") == concept, F.struct(F.col("obs_id"), F.col(value).alias("v"))))["v"]


def chemo_drug_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per drug order with its drug, dose and route from its own child rows."""
    obs = table(spark, base_dir, "obs")
    orders = (
        obs.where(F.col("concept_id") == DRUG_ORDER_SET)
        .select(
            F.col("obs_id").alias("order_obs_id"), "encounter_id", "person_id", "obs_datetime",
            F.col("value_group_id").alias("regimen_obs_id"),
        )
        .dropDuplicates(["order_obs_id"])
    )
    children = (
        obs.where(F.col("value_group_id").isNotNull() & F.col("concept_id").isin(DRUG_CONCEPT, DOSE_CONCEPT, ROUTE_CONCEPT))
        .groupBy(F.col("value_group_id").alias("order_obs_id"))
        .agg(
            _first_child(DRUG_CONCEPT, "value_coded").alias("drug"),
            _first_child(DOSE_CONCEPT, "value_numeric").alias("dose_mg"),
            _first_child(ROUTE_CONCEPT, "value_coded").alias("route"),
        )
    )
    return orders.join(children, "order_obs_id", "left").select(
        "order_obs_id", "encounter_id", "person_id", "obs_datetime", "drug", "dose_mg", "route", "regimen_obs_id"
    )


def drug_dose_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and dose statistics per chemotherapy drug."""
    orders = chemo_drug_orders(spark, base_dir).where(F.col("drug").isNotNull())
    return orders.groupBy("drug").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("dose_mg").alias("n_with_dose"),
        F.min("dose_mg").alias("min_dose"),
        F.max("dose_mg").alias("max_dose"),
        F.avg("dose_mg").alias("avg_dose"),
    )


def obs_group_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each grouped observation: its top-level group, nesting depth, or a broken chain."""
    nodes = table(spark, base_dir, "obs").select("obs_id", "value_group_id").dropDuplicates(["obs_id"])
    roots = resolve_roots(nodes)
    return roots.select("obs_id", F.col("root").alias("root_obs_id"), "depth", "broken")
