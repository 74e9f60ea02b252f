"""Check that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, expected_table, side_by_side
from threatsift.cli import find_jobs
from threatsift.plans import sql

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(sql.list_queries()))


@pytest.fixture(scope="module")
def results(spark, small_site):
    with side_by_side(
        lambda name: JOBS[name](spark, small_site).toArrow(), JOBS_WITH_SQL
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, small_site, name):
    assert_same_rows(results[name].result(), expected_table(name, small_site))
