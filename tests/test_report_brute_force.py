"""The wide report jobs against a plain-Python reading of the same rules, row by row."""

from __future__ import annotations

import pytest

from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.plans import report_jobs
from carelake.plans.common import report_definition
from carelake.sources.tables import read_table
from conftest import data_dir

DATASETS = ("sf0.001", "odd")


def _values(obs, concept):
    if obs is None:
        return None
    if not (obs.startswith("!!") and obs.endswith("!!")):
        return []
    inner = obs[2:-2] if len(obs) >= 4 else ""
    head = f"{concept}="
    return [p[len(head):] for p in inner.split("!! ## !!") if p.startswith(head)]


def _decode(obs, col):
    if col.coded:
        if obs is None:
            return None
        hits = [code for code, ans in col.rules if ans is not None and f"!!{col.concept}={ans}!!" in obs]
        return min(hits) if hits else None
    vals = _values(obs, col.concept)
    return vals if vals else None


@pytest.mark.parametrize("dataset", DATASETS)
def test_oncology_report_equals_python_decode(spark, dataset):
    base = data_dir(dataset)
    definition = ReportDefinition.from_codebook(read_table(spark, base, "codebook"))
    flat = read_table(spark, base, "flat_obs").where("encounter_type IN (38, 39)").collect()
    want = sorted(
        repr((r.person_id, r.encounter_id, r.encounter_type, r.location_id, *[_decode(r.obs, c) for c in definition.columns]))
        for r in flat
    )
    got = sorted(repr(tuple(r)) for r in report_jobs.oncology_report(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_report_from_observations_equals_python(spark, dataset):
    base = data_dir(dataset)
    definition = ReportDefinition.from_codebook(read_table(spark, base, "codebook"))
    encounters = read_table(spark, base, "encounters").collect()
    obs = read_table(spark, base, "obs").select("encounter_id", "concept_id", "value_coded").collect()
    by_enc = {}
    for o in obs:
        if o.encounter_id is not None:
            by_enc.setdefault(o.encounter_id, set()).add((o.concept_id, o.value_coded))
    want = []
    for e in encounters:
        if e.encounter_type not in (38, 39) or e.encounter_id not in by_enc:
            continue
        facts = by_enc[e.encounter_id]
        codes = []
        for c in definition.coded_columns:
            hits = [code for code, ans in c.rules if ans is not None and (c.concept, ans) in facts]
            codes.append(min(hits) if hits else None)
        want.append(repr((e.encounter_id, e.patient_id, e.encounter_type, e.location_id, *codes)))
    got = [repr(tuple(r)) for r in report_jobs.report_from_observations(spark, base).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_legacy_free_values_equal_python_regex(spark, dataset):
    """Legacy mode keeps the earlier extractor: Python's re.findall on '## !!C=(.+?)!! ##',
    rendered as '[a, b]', NULL when the question text does not occur."""
    import re

    base = data_dir(dataset)
    definition = ReportDefinition.from_codebook(read_table(spark, base, "codebook"))
    free = definition.only([c.name for c in definition.columns if not c.coded])
    flat = read_table(spark, base, "flat_obs").where("encounter_type IN (38, 39)")
    got = sorted(repr(tuple(r)) for r in packed_tables.oncology_report(flat, free, legacy=True).collect())

    def legacy(obs, concept):
        if obs is None or f"!!{concept}=" not in obs:
            return None
        return "[" + ", ".join(re.findall("## !!" + str(concept) + "=(.+?)!! ##", obs)) + "]"

    want = sorted(
        repr((r.person_id, r.encounter_id, r.encounter_type, r.location_id, *[legacy(r.obs, c.concept) for c in free.columns]))
        for r in flat.collect()
    )
    assert got == want


def test_free_value_columns_share_one_split(spark):
    base = data_dir("sf0.001")
    definition = report_definition(spark, base)
    free = definition.only([c.name for c in definition.columns if not c.coded])
    report = packed_tables.oncology_report(read_table(spark, base, "flat_obs"), free)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
