"""Tests that each job with a SQL definition returns exactly the same rows as that query."""

import pytest

from cartcast.cli import find_jobs
from cartcast.sql_definitions import list_definition_names
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    run_sql_definition,
    run_jobs,
    session_settings,
)

JOBS = find_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in list_definition_names() if name in JOBS]


@pytest.fixture(scope="module")
def on_sample(spark, sample):
    return run_jobs(spark, sample, JOBS_WITH_SQL_DEFINITION)


@pytest.fixture(scope="module")
def on_lopsided(spark, lopsided):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_jobs(spark, lopsided, JOBS_WITH_SQL_DEFINITION)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_sample_data(on_sample, sample, name):
    assert_tables_equal(on_sample[name].result(), run_sql_definition(sample, name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_skew_and_edge_cases_with_large_data_settings(
    on_lopsided, lopsided, name
):
    expected = run_sql_definition(lopsided, name)
    assert expected.num_rows
    assert_tables_equal(on_lopsided[name].result(), expected)
