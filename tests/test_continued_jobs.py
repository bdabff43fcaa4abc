"""Loads, merges and streams called twice on one target continue where the first call stopped."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from carelake.plans import extract_jobs, packed_jobs, report_jobs
from carelake.plans.watermarks import HighWaterMark
from carelake.streaming import stream_jobs
from conftest import data_dir


@pytest.fixture
def base() -> str:
    return data_dir("sf0.001")


@pytest.mark.parametrize("job", [report_jobs.report_incremental_load, extract_jobs.incremental_observation_extract])
def test_second_load_adds_nothing(spark, base, tmp_path, job):
    assert job(spark, base, target=str(tmp_path)).count() > 0
    assert job(spark, base, target=str(tmp_path)).count() == 0


def test_batch_load_appends_again(spark, base, tmp_path):
    first = report_jobs.oncology_report_batch_load(spark, base, target=str(tmp_path)).count()
    assert report_jobs.oncology_report_batch_load(spark, base, target=str(tmp_path)).count() == 2 * first > 0


@pytest.mark.parametrize(
    "job",
    [
        packed_jobs.flat_obs_latest_version,
        stream_jobs.stream_obs_daily_counts,
        stream_jobs.stream_dedupe_observations,
        stream_jobs.stream_observation_extract,
        stream_jobs.stream_oncology_report,
    ],
)
def test_kept_table_stays_the_same(spark, base, tmp_path, job):
    first = job(spark, base, target=str(tmp_path)).count()
    assert job(spark, base, target=str(tmp_path)).count() == first > 0


def test_extract_stopped_before_its_mark_is_repeated_without_duplicates(spark, base, tmp_path, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(HighWaterMark, "write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            extract_jobs.incremental_observation_extract(spark, base, target=str(tmp_path))
    loaded = extract_jobs.incremental_observation_extract(spark, base, target=str(tmp_path)).count()
    assert extract_jobs.extracted_rows(spark, str(tmp_path)).count() == loaded > 0


def test_unreadable_mark_is_an_error(spark, base, tmp_path):
    (tmp_path / "_mark").mkdir()
    (tmp_path / "_mark" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet") as error:
        extract_jobs.incremental_observation_extract(spark, base, target=str(tmp_path))
    assert not isinstance(error.value, AnalysisException)
