"""Tests that every job with a SQL definition returns exactly the same result as its SQL."""

import pytest

from packflow.cli import discover_jobs
from packflow.definitions import get_sql_path
from tests.support import (
    assert_matches_sql,
    checked_against_sql,
    get_selected_jobs,
    write_tables,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_path(job).exists()
}


@pytest.fixture(scope="module")
def on_fleet_tables(request, spark, data_root):
    selected_jobs = get_selected_jobs(request, JOBS_WITH_SQL)
    with checked_against_sql(
        spark, selected_jobs, str(data_root / "sf0.001")
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_awkward_tables(request, slicing_spark, awkward_dir):
    with checked_against_sql(
        slicing_spark, get_selected_jobs(request, JOBS_WITH_SQL), awkward_dir
    ) as checks:
        yield checks


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_fleet_tables(name, on_fleet_tables):
    on_fleet_tables[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_all_groups_treated_as_skewed(
    name, on_awkward_tables
):
    assert on_awkward_tables[name].result() > 0


def test_rollup_returns_grand_total_for_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    job = JOBS_WITH_SQL["production_rollup"]
    assert assert_matches_sql(job, job(spark, data_dir), data_dir) == 1
