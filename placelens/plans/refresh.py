"""Keeping the activity and visit tables up to date as days arrive or are corrected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.calendar import weekcode
from placelens.operators import activity as act
from placelens.operators import pings as pg
from placelens.operators import visits as vis
from placelens.plans.workspace import Workspace
from placelens.sources.sliced_table import SlicedTable

TABLES = {"block_hourly_counts": "dt", "block_daily_rollup": "dt", "block_weekly_rollup": "weekcode", "poi_visits": "dt"}


def open_tables(spark: SparkSession, out: str) -> dict[str, SlicedTable]:
    """The tables that ``refresh_days`` keeps under ``out``, by name."""
    return {name: SlicedTable(spark, f"{out.rstrip('/')}/{name}", [key]) for name, key in TABLES.items()}


def refresh_days(pings: DataFrame, blocks: DataFrame, fences: DataFrame, out: str, days: Sequence[str] | None = None,
                 delivery: str | None = None, country: str = "us") -> dict[str, SlicedTable]:
    """Bring hourly, daily and weekly block counts and store visits up to date with ``pings``.

    ``days`` are the dates whose pings came, changed or were withdrawn; without them all
    days are built.  Only the slices that depend on these days are replaced.  A week is
    rebuilt from the daily table, so the pings of its other days aren't read.  Under
    the same ``delivery``, a run that stopped goes on with the first table it had not finished,
    and one that ended changes nothing.
    """
    tables = open_tables(pings.sparkSession, out)

    def of_days(rows: DataFrame) -> DataFrame:
        return rows if days is None else rows.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))

    def put(name: str, make, touched=of_days) -> None:
        table = tables[name]
        if delivery is None or not table.exists(delivery):
            known = table.slices()
            table.replace(make(), known and touched(known), delivery)

    def of_weeks(rows: DataFrame, week=F.col("weekcode")) -> DataFrame:
        return rows if days is None else rows.where(week.isin([weekcode(F.lit(d).cast("date")) for d in days]))

    put("block_hourly_counts", lambda: act.block_user_hourly(pg.lean_requests(of_days(pings), country), blocks))
    put("block_daily_rollup", lambda: act.block_user_daily(of_days(tables["block_hourly_counts"].read())))
    put("block_weekly_rollup", lambda: act.block_user_weekly(of_weeks(tables["block_daily_rollup"].read(), weekcode(F.col("dt")))), of_weeks)
    put("poi_visits", lambda: vis.poi_visits(pg.trusted_pings(of_days(pings), country), fences))
    return tables


def slice_report(tables: dict[str, SlicedTable]) -> DataFrame:
    """Each table's slices: the run that last replaced them, their rows and their requests."""
    found = []
    for name, table in tables.items():
        key = TABLES[name]
        rows = table.read()
        requests = F.sum("reqcnt") if "reqcnt" in rows.columns else F.count("*")
        sums = rows.groupBy(key).agg(requests.alias("reqcnt"))
        found.append(table.slices().join(sums, key, "left").select(
            F.lit(name).alias("tbl"), F.col(key).cast("string").alias("slice"), F.col("run").cast("int").alias("run"), "rowcnt",
            F.coalesce("reqcnt", F.lit(0)).alias("reqcnt")))
    return reduce(DataFrame.unionByName, found)


def refresh_from_tables(ws: Workspace, pings: DataFrame, days: Sequence[str] | None = None, delivery: str | None = None) -> dict[str, SlicedTable]:
    """``refresh_days`` with the map layers of a workspace, into its folder."""
    return refresh_days(pings, ws.table("block_shapes"), ws.table("fence_shapes"), ws.out, days, delivery)
