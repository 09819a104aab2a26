"""Every job with a SQL statement of its result returns exactly those rows at scale 0.01."""

import os

import pytest

from armscope.plans import jobs
from tests.sql_compare import SQL_DIR, diff, run_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = run_sql(folder, name)
    problem = diff(got, want)
    assert not problem, problem
    if want:
        assert len(df.columns) == len(want[0])
    return want


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    want = _check(spark, sf001, name)
    assert len(want) > 0, "the statement selects nothing, so the comparison proves little"


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables in TEST_DATA_DIR")
    _check(spark, folder, name)
