"""Every job with a SQL statement of its result agrees with that SQL.

The SQL runs on DuckDB over the same Parquet tables, so the two engines
check each other.  Floats are compared to 6 decimals.
"""

from __future__ import annotations

import os

import pytest

from isobar.catalog import CHECK_SQL, JOBS
from tests.compare import diff, duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/weather_raw.parquet"):
        pytest.skip(f"no weather tables in {folder}")
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(CHECK_SQL[name], data_dir)
    assert df.columns == cols
    assert diff(rows, expected) == ""
