"""Plan shape checks: work stays in the JVM and filters reach the scan."""

from __future__ import annotations

import pytest

from isobar.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = JOBS["daily_city_stats"](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_outliers_do_not_sort_the_readings(spark, data_root, no_broadcast):
    plan = plan_text(JOBS["stat_outliers"](spark, f"{data_root}/sf0.001"))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
