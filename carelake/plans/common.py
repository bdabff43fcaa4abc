"""Shared pieces of the jobs: table loading and fixed parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.codebook import ReportDefinition
from carelake.sources.tables import read_table

ONCOLOGY_TYPES = (38, 39)
BODY_WEIGHT_CONCEPT = 20001  # body weight, kg
RETURN_DATE_CONCEPT = 5096  # scheduled return-to-clinic date
DRUG_ORDER_SET = 40001  # group set holding one drug order: drug, dose and route rows
DRUG_CONCEPT = 9918
DOSE_CONCEPT = 1899
ROUTE_CONCEPT = 7463


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_table(spark, base_dir, name)


def report_definition(spark: SparkSession, base_dir: str) -> ReportDefinition:
    """The report definition compiled from the codebook table."""
    return ReportDefinition.from_codebook(read_table(spark, base_dir, "codebook"))
