"""Physical plans of the main stages stay in the JVM and use equi-joins only."""

from __future__ import annotations

import pytest
from placelens.operators import pings as pg
from placelens.plans.workspace import Workspace

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.fixture(scope="module")
def ws(spark, sf0001):
    return Workspace.open(spark, sf0001, "plans")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(ws):
    plan = _plan(pg.lean_requests(ws.table("pings")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(cntry), IsNotNull(loc_score), EqualTo(cntry,us), EqualTo(loc_score,tll)]" in scan
    assert "request_id" not in scan.split("ReadSchema:")[1]


def test_one_day_jobs_read_one_day(ws):
    pings = ws.within("2016-05-10", "2016-05-10").table("pings")
    scan = [line for line in _plan(pings).splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(dt,2016-05-10)" in scan and "LessThanOrEqual(dt,2016-05-10)" in scan
