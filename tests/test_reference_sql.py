"""Every job that has reference SQL returns exactly the rows DuckDB returns for that SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark
from keelson.plans.catalog import JOBS, JSON_COLUMNS, jobs_with_sql, reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_views(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_reference_sql(spark, data_root, connections, name, folder):
    base = os.path.join(data_root, folder)
    df = JOBS[name](spark, base)
    json_cols = JSON_COLUMNS.get(name, ())
    got = rows_of_spark(df, json_cols)
    expected = rows_of_duckdb(connections[folder], reference_sql(name), df.columns, json_cols)
    assert_same_rows(got, expected)


def test_every_job_has_declared_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("order_page", "gdm_history_share", "employee_order_rank"):
        assert JOBS[name](spark, base).columns
