"""Visits from pings, brand overlap, merged deliveries, click calibration and weekly targeting."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from placelens.functions.calendar import week_days, weeks_earlier
from placelens.operators import pings as pg
from placelens.operators import response as resp
from placelens.operators import visits as vis
from placelens.plans import activity, targeting
from tests.compare import diff, duck_rows, spark_rows

HALF_HOUR = 30 * 60 * 1000
MIDNIGHT = 20000 * 24 * 60 * 60 * 1000


def test_thirty_minutes_join_and_a_millisecond_more_splits(spark):
    times = [0, HALF_HOUR, 2 * HALF_HOUR + 1, MIDNIGHT - 5, MIDNIGHT + HALF_HOUR - 5, MIDNIGHT + 2 * HALF_HOUR]
    rows = [(7, "u", t, int(t == HALF_HOUR)) for t in [*times, 0]] + [(7, None, 5, 1), (7, "u", None, 1), (8, "U", 5, 0)]
    random.Random(1).shuffle(rows)
    found = vis.visit_sessions(spark.createDataFrame(rows, "poi long, uid string, r_timestamp long, instore int")).collect()
    assert sorted(map(tuple, found)) == [
        (7, "u", 0, HALF_HOUR, HALF_HOUR, 2, 1), (7, "u", 2 * HALF_HOUR + 1, 2 * HALF_HOUR + 1, 0, 1, 0),
        (7, "u", MIDNIGHT - 5, MIDNIGHT + HALF_HOUR - 5, HALF_HOUR, 2, 0), (7, "u", MIDNIGHT + 2 * HALF_HOUR, MIDNIGHT + 2 * HALF_HOUR, 0, 1, 0),
        (8, "U", 5, 5, 0, 1, 0)]


def test_every_device_counts_for_brand_overlap(spark):
    chosen = random.Random(2)
    pairs = {(chosen.randrange(6), f"u{chosen.randrange(40)}") for _ in range(120)}
    rows = [(b, u, k) for b, u in pairs for k in ("instore", "onlot")] + [(None, "u1", "onlot"), (3, None, "onlot")]
    of = defaultdict(set)
    for brand, uid in pairs:
        of[brand].add(uid)
    devices = len({u for _, u in pairs})
    want = {(a, b): (len(of[a] & of[b]), len(of[a]), len(of[b]), len(of[a] & of[b]) * devices / (len(of[a]) * len(of[b])))
            for a in of for b in of if a < b and of[a] & of[b]}
    found = vis.brand_cross_visits(spark.createDataFrame(rows, "brandid long, uid string, fencetype string")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def test_merged_requests_match_duckdb_and_add_up(spark, sf001):
    cols, got = spark_rows(activity.request_cleanup(spark, sf001).drop("latitude", "longitude"))
    want = duck_rows(sf001, activity.REQUEST_CLEANUP_SQL, cols)
    assert got == want, diff(got, want)


def test_the_earliest_usable_delivery_stays(spark):
    day = datetime.date(2016, 5, 9)
    rows = [("a", day, 5, 0.0, 0.0), ("a", day, 7, 1.0, 0.0), ("a", day, 9, 2.0, 2.0), ("b", day, 3, None, 1.0), ("b", day, 2, 0.0, 0.0)]
    found = pg.merge_deliveries(spark.createDataFrame(rows, "request_id string, dt date, hour int, latitude double, longitude double")).collect()
    assert sorted(map(tuple, found)) == [("a", day, 7, 1.0, 0.0, 3, "clean"), ("b", day, 2, 0.0, 0.0, 2, "quarantined")]


def test_deciles_are_exact_with_many_ties_and_few_ranges(spark):
    chosen = random.Random(4)
    rows = [(c, f"r{i}", i % 2, chosen.choice([None, 0.5, round(chosen.random(), 2)])) for c in ("us", "ca") for i in range(300)]
    want = Counter()
    for c, _, clicked, p in rows:
        known = sorted(q for d, _, _, q in rows if d == c and q is not None)
        want[c, None if p is None else -(-10 * sum(q <= p for q in known) // len(known))] += 1
    units = spark.createDataFrame(rows, "country string, request_id string, clicked long, prediction double")
    for ranges in (2, 256):
        assert {(r["country"], r["decile"]): r["imps"] for r in resp.ctr_calibration(units, ranges).collect()} == want


def test_each_week_equals_targeting_with_the_data_so_far(spark, sf001, tmp_path):
    found = targeting.weekly_target_refresh(spark, sf001, out=f"{tmp_path}/kept").cache()
    weeks = sorted(r[0] for r in found.select("weekcode").distinct().collect())
    assert len(weeks) > 2
    for week in (weeks[1], weeks[-1]):
        want = targeting.cumulative_reach(spark, sf001, days=("0001-01-01", week_days(week)[1]), supply_week=week,
                                          snapshot_weeks=(weeks_earlier(week, 7), week))
        columns = ["brandid", "fencetype", "geoblkid", "score", "aggreqpct"]
        got = found.where((F.col("weekcode") == week) & (F.col("status") != "lost")).select(*columns)
        assert spark_rows(got)[1] == spark_rows(want.select(*columns))[1]
    keys = {w: {tuple(r) for r in found.where(F.col("weekcode") == w).select("brandid", "fencetype", "geoblkid", "status").collect()} for w in weeks}
    for earlier, week in zip(weeks, weeks[1:]):
        before = {k[:3] for k in keys[earlier] if k[3] != "lost"}
        assert before == {k[:3] for k in keys[week] if k[3] in ("kept", "lost")}
    again = targeting.weekly_target_refresh(spark, sf001, weeks=[weeks[1]], out=f"{tmp_path}/kept")
    assert spark_rows(again)[1] == spark_rows(found)[1]
