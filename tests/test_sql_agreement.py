"""Test that every job with a reference SQL query matches DuckDB on edge-case data."""

import importlib
import importlib.util

import pytest

from furrow.cli import JOBS
from tests.support import assert_tables_equal, run_duckdb_query


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, odd, name):
    assert_tables_equal(
        JOBS[name](spark, odd).toArrow(), run_duckdb_query(odd, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "select_stations_own",
        "stations_in_counties",
        "read_observation_downloads",
        "observation_extract",
        "observation_correlation",
        "season_features_monthly",
        "expanding_row_folds",
        "box_statistics",
        "cv_results_summary",
        "best_candidate",
        "residual_matrix",
    ],
)
def test_job_matches_reference_sql_without_broadcast(spark, odd, as_if_large, name):
    assert_tables_equal(
        JOBS[name](spark, odd).toArrow(), run_duckdb_query(odd, get_reference_sql(name))
    )
