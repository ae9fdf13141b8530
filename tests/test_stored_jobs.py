"""Storing jobs over the project tables: same rows as DuckDB apart from write stamps."""

import os

import pytest

from clicktide.plans import duckdb_sql as Q
from clicktide.plans import jobs
from tests.compare import assert_same, duck

CASES = {
    "replace_summary_days": (jobs.replace_summary_days, Q.REPLACE_SUMMARY_DAYS_UNSTAMPED_SQL),
    "replace_click_days": (jobs.replace_click_days, Q.REPLACE_CLICK_DAYS_UNSTAMPED_SQL),
    "weekly_refresh": (jobs.weekly_refresh, Q.WEEKLY_REFRESH_UNSTAMPED_SQL),
    "weekly_refresh_click_table": (jobs.weekly_refresh_click_table, Q.WEEKLY_REFRESH_CLICK_TABLE_UNSTAMPED_SQL),
    "backfill_all_days": (jobs.backfill_all_days, Q.BACKFILL_ALL_DAYS_UNSTAMPED_SQL),
    "export_results_jdbc": (jobs.export_results_jdbc, Q.WEEKLY_REFRESH_UNSTAMPED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stored_job_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = job(spark, root)
    stamps = [c for c in ("created_at", "updated_at") if c in got.columns]
    assert got.where(" OR ".join(f"{c} IS NULL" for c in stamps)).count() == 0
    assert_same(got.drop(*stamps), duck(root).execute(sql).fetchall(), f"{name}@{folder}")
