"""Operators against brute-force versions on small built tables, and plan shapes.

Tables here are built by the tests, with odd rows on purpose: NULL keys, repeated keys, a
key that holds most rows, cycles and missing parents.
"""

from __future__ import annotations

import contextlib
import io
import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.cooccurrence import pair_counts
from carelake.operators.groups import resolve_roots
from carelake.operators.sequence import day_bucket, sequence_scan
from carelake.operators.versioned import CurrentStateTable
from carelake.plans import extract_jobs, loads
from carelake.plans.common import report_definition
from carelake.sources.tables import read_table
from carelake.workspace import run_dir
from conftest import data_dir


def _events(spark, n=400, seed=1):
    rnd = random.Random(seed)
    t0 = datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 6)  # key 0 holds most rows
        t = t0 + timedelta(hours=rnd.randint(0, 24 * 40))
        v = rnd.choice([None, rnd.randint(-5, 5)])
        rows.append((i, key, t, v))
    return spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v long")


def test_sequence_scan_equals_plain_window(spark):
    df = _events(spark)
    got = sequence_scan(
        df, "k", ["t", "id"], day_bucket("t"), lag_cols=["id", "v"], sum_cols=["v"], fill_cols=["v"], number="n"
    ).select("id", "n", "prev_id", "prev_v", "cum_v", "last_v")
    w = Window.partitionBy("k").orderBy("t", "id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id",
        F.row_number().over(w).alias("n"),
        F.lag("id").over(w).alias("prev_id"),
        F.lag("v").over(w).alias("prev_v"),
        F.coalesce(F.sum("v").over(run), F.lit(0)).alias("cum_v"),
        F.last("v", ignorenulls=True).over(run).alias("last_v"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_sequence_scan_descending(spark):
    df = _events(spark, seed=2)
    got = sequence_scan(df, "k", ["t", "id"], day_bucket("t"), lag_cols=["id"], number="n", descending=True)
    w = Window.partitionBy("k").orderBy(F.col("t").desc(), F.col("id").desc())
    want = df.select("id", F.row_number().over(w).alias("n"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(got.select("id", "n", "prev_id").collect()) == sorted(want.collect())


def test_pair_counts_equals_self_join(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 1, 1, 2, 3, 4, 5]), rnd.choice([None, 10, 11, 12, 13, 14, 15])) for _ in range(500)]
    df = spark.createDataFrame(rows, "basket long, item long")
    got = pair_counts(df, "basket", "item", num_partitions=3).collect()
    d = df.where("basket IS NOT NULL AND item IS NOT NULL").distinct()
    a, b = d.alias("a"), d.alias("b")
    want = (
        a.join(b, (F.col("a.basket") == F.col("b.basket")) & (F.col("a.item") < F.col("b.item")))
        .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .collect()
    )
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def _walk(parents, start):
    seen, cur, depth = {start}, parents[start], 1
    while True:
        if cur not in parents:
            return None, None, True
        if parents[cur] is None:
            return cur, depth, False
        if cur in seen:
            return None, None, True
        seen.add(cur)
        cur, depth = parents[cur], depth + 1


def test_resolve_roots_equals_walk(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1, 7: 99, 8: 7, 9: 10, 10: 9, 11: 9, 12: 12, 13: None, 14: 13}
    for i in range(100, 1100):  # a long chain
        parents[i] = i - 1 if i > 100 else 13
    df = spark.createDataFrame(list(parents.items()), "obs_id long, value_group_id long")
    got = {r.obs_id: (r.root, r.depth, r.broken) for r in resolve_roots(df).collect()}
    want = {k: _walk(parents, k) for k, p in parents.items() if p is not None}
    assert got == want


def test_latest_versions_and_merge(spark):
    rows = [
        (1, datetime(2020, 1, 1), "a"),
        (1, datetime(2020, 2, 1), "b"),
        (1, datetime(2020, 2, 1), "b"),
        (2, datetime(2020, 1, 5), "c"),
        (3, datetime(2019, 1, 5), None),
    ]
    df = spark.createDataFrame(rows, "encounter_id long, date_created timestamp_ntz, obs string")
    latest = sorted(packed_tables.latest_versions(df).collect())
    assert [tuple(r) for r in latest] == [(1, datetime(2020, 2, 1), "b"), (2, datetime(2020, 1, 5), "c"), (3, datetime(2019, 1, 5), None)]
    first, second = df.limit(2), df.subtract(df.limit(2))
    a = CurrentStateTable(run_dir(spark, "test_merge_a"), "encounter_id", "date_created")
    a.merge(spark, second)
    a.merge(spark, first)
    a.merge(spark, first)  # merging the same rows again changes nothing
    b = CurrentStateTable(run_dir(spark, "test_merge_b"), "encounter_id", "date_created")
    b.merge(spark, df)
    assert sorted(a.read(spark).collect()) == sorted(b.read(spark).collect()) == latest


def test_incremental_report_load_is_repeatable(spark):
    base = data_dir("sf0.001")
    flat = read_table(spark, base, "flat_obs")
    definition = report_definition(spark, base)
    target = f"{run_dir(spark, 'test_incremental')}/report"
    loaded = read_table(spark, base, "loaded_encounters")
    first = loads.incremental_report_load(spark, flat, definition, target, loaded).count()
    again = loads.incremental_report_load(spark, flat, definition, target, loaded).count()
    total = spark.read.parquet(target).count()
    assert first > 0 and again == 0 and total == first
    keys = spark.read.parquet(target).select("encounter_id")
    assert keys.distinct().count() == total
    assert keys.join(loaded, "encounter_id", "left_semi").count() == 0


def test_observation_extract_keeps_every_row(spark):
    obs = spark.createDataFrame(
        [(1, 10, 5), (2, None, 6), (3, 99, 7), (4, 10, 8), (4, 10, 8)],
        "obs_id long, encounter_id long, location_id int",
    )
    for c in ["person_id", "value_group_id"]:
        obs = obs.withColumn(c, F.lit(1).cast("long"))
    for c in ["concept_id", "value_coded", "value_coded_name_id", "value_drug"]:
        obs = obs.withColumn(c, F.lit(1))
    for c in ["obs_datetime", "value_datetime"]:
        obs = obs.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    obs = obs.withColumn("value_numeric", F.lit(1.0)).withColumn("value_modifier", F.lit(None).cast("string")).withColumn("value_text", F.lit("t"))
    enc = spark.createDataFrame(
        [(10, 100, 1, None, 7), (10, 101, 2, None, 8), (11, 102, 3, None, 9)],
        "encounter_id long, patient_id long, location_id int, encounter_datetime timestamp_ntz, visit_id long",
    )
    out = obs_ops.observation_extract(obs, enc).collect()
    # encounter 10 is repeated in encounters, so its observations multiply; 2 and 3 keep NULLs
    assert len(out) == 2 * 3 + 2
    assert {r.obs_id: r.location_id for r in out} == {1: 5, 2: 6, 3: 7, 4: 8}
    assert {r.patient_id for r in out if r.obs_id in (2, 3)} == {None}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_projection(spark):
    base = data_dir("sf0.001")
    flat = read_table(spark, base, "flat_obs")
    report = packed_tables.oncology_report(obs_ops.cohort_by_encounter_type(flat), report_definition(spark, base))
    plan = _plan(report)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "PushedFilters: [In(encounter_type, [38,39])" in _formatted(report)


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scans(spark):
    base = data_dir("sf0.001")
    ids = extract_jobs.general_oncology_extract(spark, base)
    text = _formatted(ids)
    assert text.count("PushedFilters: [In(encounter_id, [42,43])") == 2
    types = extract_jobs.type_cohort_extract(spark, base)
    assert "In(encounter_type, [38,39])" in _formatted(types)


def test_incremental_extract_advances_its_mark(spark):
    base = data_dir("sf0.001")
    obs, enc = read_table(spark, base, "obs"), read_table(spark, base, "encounters")
    root = run_dir(spark, "test_incremental_extract")
    start = datetime(2024, 7, 1)
    first = extract_jobs.incremental_extract(spark, obs, enc, root, start)
    assert first.count() == obs.where(F.col("date_created") > F.lit(start)).count() > 0
    again = extract_jobs.incremental_extract(spark, obs, enc, root, start)
    assert again.count() == 0
    assert spark.read.parquet(f"{root}/extract").count() == first.count()


def test_sequence_scan_null_keys_form_their_own_sequence(spark):
    df = _events(spark, seed=7).withColumn("k", F.when(F.col("id") % 9 == 0, None).otherwise(F.col("k")))
    got = sequence_scan(df, "k", ["t", "id"], day_bucket("t"), lag_cols=["id"], sum_cols=["v"], number="n")
    w = Window.partitionBy("k").orderBy("t", "id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id", F.row_number().over(w).alias("n"), F.lag("id").over(w).alias("prev_id"),
        F.coalesce(F.sum("v").over(run), F.lit(0)).alias("cum_v"),
    )
    assert sorted(got.select("id", "n", "prev_id", "cum_v").collect()) == sorted(want.collect())


def test_pair_counts_across_item_blocks(monkeypatch):
    """The per-chunk product gives the same cells when split into many item blocks."""
    import numpy as np

    from carelake.operators import cooccurrence

    monkeypatch.setattr(cooccurrence, "_ITEM_BLOCK", 3)
    rnd = random.Random(8)
    rows = sorted({(rnd.randint(1, 30), rnd.randint(100, 111)) for _ in range(400)})
    basket = np.array([b for b, _ in rows], dtype=np.int64)
    item = np.array([i for _, i in rows], dtype=np.int64)
    out = cooccurrence._chunk_cells(basket, item)
    got = {(int(a), int(b)): int(n) for a, b, n in out.itertuples(index=False)}
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    want = {}
    for items in baskets.values():
        for a in items:
            for c in items:
                if a < c:
                    want[(a, c)] = want.get((a, c), 0) + 1
    assert got == want


FLAT_SCHEMA = "encounter_id long, person_id long, encounter_type int, location_id int, encounter_datetime timestamp_ntz, date_created timestamp_ntz, obs string"


def _flat_rows():
    t = datetime(2021, 5, 1)
    return [
        (1, 10, 38, 1, t, t, "!!1834=1068!!"),
        (1, 10, 38, 1, t, t, "!!1834=1068!!"),  # exact copy, kept
        (2, 11, None, 1, t, t, "!!1834=7850!!"),  # no form type: dropped
        (3, 12, 39, 2, t, t, None),
        (4, 13, 42, 2, t, t, "!!1834=1246!!"),
    ]


def test_cohort_keys_and_report_on_odd_rows(spark):
    definition = report_definition(spark, data_dir("sf0.001"))
    flat = spark.createDataFrame(_flat_rows(), FLAT_SCHEMA)
    cohort = obs_ops.cohort_by_encounter_type(flat)
    assert sorted(tuple(r) for r in obs_ops.cohort_keys(cohort).collect()) == [(10, 1), (10, 1), (12, 3)]
    report = packed_tables.oncology_report(cohort, definition).select("encounter_id", "cur_visit_type", "other_cancer").collect()
    assert sorted(tuple(r) for r in report) == [(1, 1, None), (1, 1, None), (3, None, None)]
    empty = packed_tables.oncology_report(spark.createDataFrame([], FLAT_SCHEMA), definition)
    assert empty.count() == 0 and len(empty.columns) == 105


def test_incremental_report_load_with_overlapping_batches(spark):
    definition = report_definition(spark, data_dir("sf0.001"))
    rows = _flat_rows()
    later = datetime(2021, 6, 1)
    batch_1 = spark.createDataFrame(rows[:2] + rows[3:4], FLAT_SCHEMA)
    batch_2 = spark.createDataFrame(rows[1:] + [(5, 14, 39, 3, later, later, "!!1834=2345!!")], FLAT_SCHEMA)
    target = f"{run_dir(spark, 'test_overlap')}/report"
    a = loads.incremental_report_load(spark, batch_1, definition, target)
    b = loads.incremental_report_load(spark, batch_2, definition, target)
    assert sorted(r.encounter_id for r in a.collect()) == [1, 3]
    assert sorted(r.encounter_id for r in b.collect()) == [5]
    assert sorted(r.encounter_id for r in spark.read.parquet(target).collect()) == [1, 3, 5]


def test_sql_function_job_runs_twice(spark):
    from carelake.plans import packed_jobs

    base = data_dir("sf0.001")
    first = packed_jobs.get_values_sql_function(spark, base).count()
    second = packed_jobs.get_values_sql_function(spark, base).count()
    assert first == second == read_table(spark, base, "flat_obs").count()


def test_extract_splits_the_null_key_partition(spark):
    """Many observations without an encounter: adaptive execution splits their partition."""
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    old = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        n = 60_000
        obs = spark.range(n).select(
            F.col("id").alias("obs_id"),
            F.when(F.col("id") % 10 < 4, None).otherwise(F.col("id") % 5000).alias("encounter_id"),
            (F.col("id") % 7).cast("int").alias("location_id"),
            F.lit(1).cast("long").alias("person_id"),
            F.lit(1).alias("concept_id"),
            F.lit(None).cast("timestamp_ntz").alias("obs_datetime"),
            F.lit(None).cast("long").alias("value_group_id"),
            F.lit(None).cast("int").alias("value_coded"),
            F.lit(None).cast("int").alias("value_coded_name_id"),
            F.lit(None).cast("int").alias("value_drug"),
            F.lit(None).cast("timestamp_ntz").alias("value_datetime"),
            F.lit(None).cast("double").alias("value_numeric"),
            F.lit(None).cast("string").alias("value_modifier"),
            F.repeat(F.lit("x"), 30).alias("value_text"),
        )
        enc = spark.range(5000).select(
            F.col("id").alias("encounter_id"),
            (F.col("id") % 97).alias("patient_id"),
            F.lit(None).cast("timestamp_ntz").alias("encounter_datetime"),
            F.col("id").alias("visit_id"),
        )
        out = obs_ops.observation_extract(obs, enc)
        rows = out.collect()  # the same query whose final plan is inspected below
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            out.explain()
        assert "skew=true" in buf.getvalue()
        assert len(rows) == n
        assert sum(1 for r in rows if r.encounter_id is None and r.patient_id is None) == int(n * 0.4)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
