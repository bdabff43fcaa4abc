"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB.

Run on the small scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from carelake.catalog import JOBS
from carelake.plans.reference_sql import reference_sql
from conftest import assert_same_rows, data_dir, duck

SQL = reference_sql()
DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = JOBS[name](spark, base)
    con = duck(base)
    rel = con.sql(SQL[name])
    assert df.columns == rel.columns, f"{name}: columns {df.columns} vs {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall(), f"{name} on {dataset}")
