"""Approximate answers stay inside their stated bounds; learned jobs beat trivial baselines."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from carelake.plans import activity_jobs, model_jobs
from conftest import data_dir, duck

BASE = "odd"


def test_percentiles_within_rank_bound(spark):
    base = data_dir(BASE)
    got = {r.concept_id: r for r in activity_jobs.approx_numeric_percentiles(spark, base).collect()}
    con = duck(base)
    values = con.sql(
        """SELECT o.concept_id, list(o.value_numeric ORDER BY o.value_numeric) AS v
           FROM (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id) o
           JOIN concepts c ON c.concept_id = o.concept_id AND c.datatype = 'Numeric'
           WHERE o.value_numeric IS NOT NULL AND NOT isnan(o.value_numeric)
           GROUP BY o.concept_id"""
    ).fetchall()
    assert set(got) == {c for c, _ in values}
    for concept, v in values:
        n = len(v)
        r = got[concept]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (concept, q, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (concept, q)


def test_distinct_patients_within_five_percent(spark):
    base = data_dir(BASE)
    got = {r.location_id: r.n_patients for r in activity_jobs.approx_distinct_patients_per_location(spark, base).collect()}
    exact = dict(duck(base).sql("SELECT location_id, count(DISTINCT person_id) FROM obs GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_hot_concepts_bounds(spark):
    base = data_dir(BASE)
    got = {r.concept_id: r.est_rows for r in activity_jobs.approx_hot_concepts(spark, base).collect()}
    con = duck(base)
    n = con.sql("SELECT count(*) FROM obs").fetchall()[0][0]
    exact = dict(con.sql("SELECT concept_id, count(*) FROM obs GROUP BY 1").fetchall())
    for c, k in exact.items():
        if k >= 0.05 * n:
            assert c in got
        if k < 0.04 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.01 * n


def test_cancer_type_imputation_learns_a_planted_signal(spark):
    """Made-up encounters whose sub-type answer and note words reveal the cancer type."""
    rnd = random.Random(4)
    rows = []
    for i in range(900):
        ct = rnd.choice([1, 2, 3, 4])
        toks = [f"type_of_sub={ct}" if rnd.random() < 0.8 else "type_of_sub=9", f"cur_visit_type={rnd.randint(1, 5)}"]
        toks += [f"w:word{ct}" for _ in range(rnd.randint(0, 2))] + [f"w:noise{rnd.randint(0, 30)}"]
        rows.append((i, i, ct if i % 5 else None, toks))
    examples = spark.createDataFrame(rows, "encounter_id long, person_id long, cancer_type int, tokens array<string>")
    fitted = model_jobs.fit_cancer_type_model(examples, evaluate=True)
    assert fitted.held_out_accuracy is not None and fitted.held_out_accuracy > 0.7
    missing = examples.where("cancer_type IS NULL")
    pred = fitted.model.transform(missing).select(fitted.predicted_code(F.col("prediction")).alias("p"))
    assert {r.p for r in pred.collect()} <= {1, 2, 3, 4}


def test_cancer_type_imputation_job(spark):
    base = data_dir("sf0.01")
    examples = model_jobs.cancer_type_examples(spark, base)
    known = {r.cancer_type for r in examples.where("cancer_type IS NOT NULL").select("cancer_type").distinct().collect()}
    out = model_jobs.cancer_type_imputation_model(spark, base)
    assert out.count() == examples.where("cancer_type IS NULL").count()
    assert out.where("predicted_cancer_type IS NULL OR probability < 0 OR probability > 1").count() == 0
    assert {r.predicted_cancer_type for r in out.select("predicted_cancer_type").distinct().collect()} <= known


def test_missed_visit_model_ranks_better_than_chance(spark):
    examples = model_jobs.missed_visit_examples(spark, data_dir("sf0.01")).cache()
    fitted = model_jobs.fit_missed_visit_model(examples, evaluate=True)
    assert fitted.test_auc is not None and fitted.test_auc > 0.55
    scored = model_jobs.missed_visit_risk_model(spark, data_dir("sf0.01"))
    assert scored.where("risk < 0 OR risk > 1 OR risk IS NULL").count() == 0


def test_anomaly_model_flags_injected_errors(spark):
    """Made-up weights: each patient's usual values, plus a few keying and unit errors."""
    rnd = random.Random(9)
    rows, bad = [], set()
    t0 = datetime(2020, 1, 1)
    oid = 0
    for person in range(60):
        usual = rnd.uniform(45, 95)
        for k in range(8):
            oid += 1
            rows.append((oid, person, 20001, usual + rnd.gauss(0, 1.5), t0 + timedelta(days=k)))
    for person, factor in ((1, 100.0), (2, 0.01), (3, 0.0), (4, -1.0), (5, 10.0)):
        oid += 1
        usual = [r[3] for r in rows if r[1] == person][0]
        rows.append((oid, person, 20001, usual * factor, t0 + timedelta(days=30)))
        bad.add(oid)
    values = spark.createDataFrame(rows, "obs_id long, person_id long, concept_id int, value_numeric double, obs_datetime timestamp_ntz")
    values = values.select("obs_id", "person_id", "concept_id", "value_numeric")
    per_q, per_p = model_jobs.numeric_ranges(values)
    flagged = {r.obs_id: r.reason for r in model_jobs.score_numeric_values(values, per_q, per_p).where(F.col("reason").isNotNull()).collect()}
    assert bad <= set(flagged)
    assert len(set(flagged) - bad) <= 0.02 * len(rows)
    assert flagged[bad_id(rows, 1, 100.0)] == "unit_error"


def test_expected_value_follows_a_patients_own_values_gradually(spark):
    """Made-up weights: most patients near 70, and patients with 1 to 12 equal values of 200."""
    usual = [(i, i, 20001, 60.0 + i % 20) for i in range(1000)]
    heavy = [(2000 + 20 * n + k, 1000 + n, 20001, 200.0) for n in range(1, 13) for k in range(n)]
    values = spark.createDataFrame(usual + heavy, "obs_id long, person_id long, concept_id int, value_numeric double")
    scored = model_jobs.score_numeric_values(values, *model_jobs.numeric_ranges(values)).where("value_numeric = 200")
    expected = [r.e for r in scored.groupBy("person_id").agg(F.max("expected_value").alias("e")).orderBy("person_id").collect()]
    steps = [b - a for a, b in zip(expected, expected[1:])]
    assert 60 < expected[0] < 80 and all(s > 0 for s in steps) and max(steps) < 50


def test_placeholder_return_dates_are_no_missed_visits(spark):
    examples = model_jobs.missed_visit_examples(spark, data_dir("sf0.01"))
    early = examples.where("lead_days < 0")
    assert early.count() > 0 and early.where("missed IS NOT NULL").count() == 0


def bad_id(rows, person, factor):
    return max(r[0] for r in rows if r[1] == person)
