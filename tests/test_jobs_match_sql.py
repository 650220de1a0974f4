"""Check that each job with a SQL equivalent matches the SQL result on four kinds of data."""

from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from topicsieve.plans.catalog import JOBS

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_output_matches_sql(result, job, data_dir):
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
