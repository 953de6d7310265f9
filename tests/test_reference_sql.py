"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from offerchef.plans import customers, freshness, jobs, sharing, stopped_runs
from offerchef.plans.sql import load_all

SQL = load_all()
JOB_NAMES = {"stamp_generated_at": "stamp_generated_at_job"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = os.path.join(data_root, scale)
    job = next(getattr(m, JOB_NAMES.get(name, name)) for m in (jobs, freshness, sharing, customers, stopped_runs) if hasattr(m, JOB_NAMES.get(name, name)))
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), SQL[name])
    assert got == want, diff(got, want)
