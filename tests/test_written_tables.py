"""Jobs that write two tables split their input exactly: nothing lost, nothing twice."""

from __future__ import annotations

import glob
import os

from carelake.plans import extract_jobs, packed_jobs
from carelake.sources.tables import read_table
from carelake.workspace import shared_dir
from conftest import data_dir


def _latest_run(spark, job: str) -> str:
    root = shared_dir(spark).removeprefix("file:")
    runs = glob.glob(os.path.join(root, "carelake", job, "*"))
    return max(runs, key=os.path.getmtime)


def test_malformed_rows_and_loaded_report_split_the_cohort(spark):
    base = data_dir("odd")
    quarantine = packed_jobs.malformed_packed_rows(spark, base)
    run = _latest_run(spark, "malformed_packed_rows")
    report = spark.read.parquet(os.path.join(run, "report"))
    flat = read_table(spark, base, "flat_obs")
    cohort = flat.where("encounter_type IN (38, 39)")
    bad_in_cohort = quarantine.where("encounter_type IN (38, 39)").count()
    assert report.count() + bad_in_cohort == cohort.count()
    # together the two tables count the cohort exactly (above), and both hold only cohort rows
    keys = ["encounter_id", "encounter_type", "location_id", "person_id"]
    quarantined_keys = quarantine.where("encounter_type IN (38, 39)").select(*keys).distinct()
    loaded_keys = report.select(*keys).distinct()
    cohort_keys = cohort.select(*keys).distinct()
    # set difference compares NULL keys (the odd tables have NULL clinics) as equal
    assert loaded_keys.subtract(cohort_keys).count() == 0
    assert quarantined_keys.subtract(cohort_keys).count() == 0
    assert len(report.columns) == 105


def test_validation_clean_and_quarantine_cover_every_observation(spark):
    base = data_dir("odd")
    failures = extract_jobs.observation_validation(spark, base)
    run = _latest_run(spark, "observation_validation")
    clean = spark.read.parquet(os.path.join(run, "result=clean"))
    distinct_ids = read_table(spark, base, "obs").select("obs_id").distinct().count()
    assert clean.count() + failures.count() == distinct_ids
    assert clean.select("obs_id").distinct().count() == clean.count()
    assert clean.join(failures, "obs_id", "left_semi").count() == 0
