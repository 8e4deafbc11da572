"""Tables that follow corrected days, distances of visitors, and gaps in the ad logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from placelens.functions.geometry import distance_km
from placelens.operators import affinity as aff
from placelens.operators.pings import location_audit
from placelens.plans.refresh import TABLES, refresh_from_tables, slice_report
from placelens.plans.response import LOGS, log_gaps
from placelens.plans.workspace import Workspace


def test_corrected_days_give_the_tables_of_corrected_pings(spark, sf0001):
    ws = Workspace.open(spark, sf0001, "corrections")
    pings = ws.table("pings")
    day = F.col("dt").cast("string")
    fixed = pings.where((day != "2016-05-12") & (day != "2016-05-13")).unionByName(pings.where(day == "2016-05-13").distinct())
    refresh_from_tables(ws, pings, delivery="first")
    # Taken in twice.
    once = refresh_from_tables(ws, fixed, ["2016-05-12", "2016-05-13"], "correction")
    before = {tuple(r) for r in slice_report(once).collect()}
    tables = refresh_from_tables(ws, fixed, ["2016-05-12", "2016-05-13"], "correction")
    assert {tuple(r) for r in slice_report(tables).collect()} == before
    whole = refresh_from_tables(Workspace.open(spark, sf0001, "at-once"), fixed)
    for name in TABLES:
        assert tables[name].read().exceptAll(whole[name].read()).isEmpty() and whole[name].read().exceptAll(tables[name].read()).isEmpty(), name
    renewed = {(name, when) for name, when, run, *_ in before if run == 2}
    assert renewed == {(n, d) for n in TABLES if n != "block_weekly_rollup" for d in ("2016-05-12", "2016-05-13")} | {("block_weekly_rollup", "160509160516")}
    assert all((rows, requests) == (0, 0) for _, when, _, rows, requests in before if when == "2016-05-12")


def test_distance_buckets_hold_every_request(spark):
    assert abs(spark.range(1).select(distance_km(*map(F.lit, (0.0, 0.0, 90.0, 0.0)))).first()[0] - 6371 * 3.141592653589793 / 2) < 1e-6
    ring = [[(0.0, 0.0), (0.0, 0.02), (0.02, 0.02), (0.0, 0.0)]]
    fences = spark.createDataFrame([(1, [[(5.0, 5.0), (6.0, 6.0)]]), (1_000_000_001, ring)], "polygon_id long, rings array<array<struct<lon:double,lat:double>>>")
    loyal = spark.createDataFrame([(9, 1, "u"), (9, 1, "v"), (9, 1, None)], "brandid long, poiid long, uid string")
    # A degree of latitude is 111.195 km; the store is at (0.01, 0.01).
    pings = [("u", 0.01, 0.01), ("u", 0.01, 0.01), ("u", 0.01, 0.0215), ("v", 0.01, 0.012), ("v", 0.01, 0.5), ("v", None, 0.5), ("w", 0.01, 0.01), (None, 0.01, 0.01)]
    found = aff.store_distance_profile(loyal, spark.createDataFrame(pings, "uid string, lon double, lat double"), fences).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2, 3), (1, 1, 1, 1), (1, 50, 1, 1)]


def test_log_gaps_name_the_missing_logs(spark):
    found = spark.createDataFrame([(log, "2016-05-09", h) for h in (1, 2) for log in LOGS[:h + 1]], "log string, dt string, hour int")
    assert [tuple(r) for r in log_gaps(found).collect()] == [("2016-05-09", 1, ["ad_requests"])]


def test_jumps_are_judged_by_both_neighbours(spark):
    hour, day = 3_600_000, 24 * 3_600_000
    # Invented pings of one device: it stays at 0, is reported 20 degrees off for an hour, and moves on past midnight.
    rows = [(1, "u", 0, 0.0), (1, "u", hour, 0.0), (2, "u", 2 * hour, 20.0), (2, "u", 2 * hour, 20.0), (1, "u", 3 * hour, 0.0),
            (1, "u", day + hour, 20.0), (3, "u", day + 2 * hour, 0.0), (None, "u", day + 3 * hour, 20.0), (3, "v", 5, 0.0), (3, "v", 5, 50.0), (3, None, 5, 0.0), (3, "v", 6, 99.0)]
    pings = spark.createDataFrame(rows, "pub_id int, uid string, r_timestamp long, latitude double").withColumns(
        {"longitude": F.lit(0.0), "too_freq_uid": F.lit(False)})
    found = {r["pub_id"]: tuple(r)[1:] for r in location_audit(pings).collect()}
    assert found == {1: (4, 3, 0, 0.0), 2: (1, 1, 1, 1.0), 3: (3, 1, 1, 1.0), None: (1, 0, 0, None)}
