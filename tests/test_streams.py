"""Streams fed in two arrivals with a stop in between equal the batch results.

The feed folder is built by the test from the small observation table: a random first part,
then the rest together with extra re-sent copies of rows that already arrived.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.sources.tables import OBS_COLUMNS, read_table
from carelake.streaming import obs_streams
from carelake.streaming.obs_streams import StreamPaths
from carelake.streaming.report_stream import report_rows, stream_report_load
from carelake.workspace import run_dir
from conftest import data_dir


@pytest.fixture(scope="module")
def feed(spark):
    obs = read_table(spark, data_dir("sf0.001"), "obs")
    first, rest = obs.randomSplit([0.5, 0.5], seed=11)
    late_copies = first.sample(fraction=0.2, seed=3)
    root = run_dir(spark, "test_streams")
    return {"obs": obs, "first": first, "second": rest.unionByName(late_copies), "root": root}


def _arrive(df, folder, n):
    df.write.mode("append").parquet(folder)


def _run_twice(spark, feed, name, start):
    src = f"{feed['root']}/{name}/feed"
    paths = StreamPaths(source=src, output=f"{feed['root']}/{name}/out", checkpoint=f"{feed['root']}/{name}/ck")
    _arrive(feed["first"], src, 1)
    start(paths)
    _arrive(feed["second"], src, 2)
    start(paths)  # a new query on the same checkpoint continues where the first stopped
    start(paths)  # and a third run with nothing new adds nothing
    return paths


def test_stream_dedupe_restart(spark, feed):
    paths = _run_twice(spark, feed, "dedupe", lambda p: obs_streams.stream_dedupe(spark, p))
    got = obs_streams.dedupe_rows(spark, paths.output)
    want = obs_ops.dedupe_observations(feed["obs"])
    assert got.count() == want.count() == feed["obs"].select("obs_id").distinct().count()
    assert got.select(*OBS_COLUMNS).exceptAll(want).count() == 0


def test_stream_daily_counts_restart(spark, feed):
    paths = _run_twice(spark, feed, "counts", lambda p: obs_streams.stream_daily_counts(spark, p))
    got = obs_streams.current_daily_counts(spark, paths.output)
    want = feed["obs"].groupBy(F.to_date("obs_datetime").alias("obs_date"), "location_id").agg(
        F.countDistinct("obs_id").alias("n_obs")
    )
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_stream_extract_restart(spark, feed):
    enc = read_table(spark, data_dir("sf0.001"), "encounters")
    paths = _run_twice(spark, feed, "extract", lambda p: obs_streams.stream_extract(spark, p, enc))
    got = obs_streams.extract_rows(spark, paths.output)
    arrived = feed["first"].unionByName(feed["second"])
    want = obs_ops.observation_extract(arrived, enc)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_report_load_equals_batch(spark):
    base = data_dir("sf0.001")
    flat = read_table(spark, base, "flat_obs")
    definition = ReportDefinition.from_codebook(read_table(spark, base, "codebook"))
    root = run_dir(spark, "test_stream_report")
    paths = StreamPaths(source=f"{root}/feed", output=f"{root}/out", checkpoint=f"{root}/ck")
    first, rest = flat.randomSplit([0.5, 0.5], seed=5)
    first.write.parquet(paths.source, mode="append")
    stream_report_load(spark, paths, definition)
    rest.write.parquet(paths.source, mode="append")
    stream_report_load(spark, paths, definition)
    stream_report_load(spark, paths, definition)
    want = packed_tables.oncology_report(obs_ops.cohort_by_encounter_type(flat), definition)
    got = report_rows(spark, paths.output, want)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
