"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortspark.plans import jobs
from cohortspark.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables_medium, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_medium), tables_medium, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, tables_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_odd), tables_odd, SQL[name])
