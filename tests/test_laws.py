"""Laws the end-to-end jobs must keep, on the shared tables and the dirty copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from placelens.operators import targeting as tg
from placelens.plans import activity, affinity, chains, targeting, visits
from placelens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace.open(spark, sf001, "laws")


def test_every_reach_block_appears_under_a_store(ws):
    reach = chains.reach(ws)
    pts = chains.poi_target_scores(ws)
    assert reach.count() > 0
    assert reach.join(pts, ["brandid", "geoblkid", "fencetype"], "left_anti").where(
        F.col("brandid").isNotNull()).count() == 0


def test_each_brand_block_once_in_target_feed(ws):
    tf = chains.target_feed(ws)
    pois = ws.table("pois")
    per_block = tf.join(pois.select("poiid", "brandid"), "poiid").groupBy("brandid", "geoblkid").count()
    assert tf.count() > 0 and per_block.where("count > 1").count() == 0


def test_reach_never_falls_and_stays_within_one(ws):
    rows = chains.reach(ws).orderBy("brandid", "fencetype", F.desc("score"), "geoblkid").collect()
    prev = {}
    for r in rows:
        key = (r["brandid"], r["fencetype"])
        assert r["aggreqpct"] <= 1.0 and r["aggreqpct"] >= prev.get(key, 0.0)
        prev[key] = r["aggreqpct"]


def test_rollups_conserve_requests(ws):
    lean = chains.lean(ws)
    kept = lean.where(~F.col("too_freq_uid")).count()
    hourly = chains.hourly(ws).agg(F.sum("reqcnt")).first()[0]
    daily = chains.daily(ws).agg(F.sum("reqcnt")).first()[0]
    weekly = chains.weekly(ws).agg(F.sum("reqcnt")).first()[0]
    snap = chains.snapshot(ws).agg(F.sum("reqcnt")).first()[0]
    assert hourly == daily == weekly == snap <= kept


def test_zero_threshold_selects_nothing_on_real_reach(ws, spark):
    zero = spark.createDataFrame([(b, 0.0) for b in range(0, 1)], "brandid bigint, threshold double")
    scaled = tg.scale_reach(chains.reach(ws))
    thresholds = ws.table("pois").select("brandid").distinct().select("brandid", F.lit(0.0).alias("threshold"))
    assert scaled.where("tscore <= 0").count() == 0
    assert tg.select_targets(scaled, thresholds.unionByName(zero)).count() == 0


def test_history_union_equals_whole_history(spark, sf001):
    union = visits.visitor_history_union(spark, sf001)
    whole = visits.poi_visitors(spark, sf001)
    assert union.exceptAll(whole).count() == 0 and whole.exceptAll(union).count() == 0


def test_lean_backfill_rerun_changes_nothing(spark, sf0001):
    from placelens.operators import pings as pg
    from placelens.sources import slices
    ws1 = Workspace.open(spark, sf0001, "rerun")
    src = ws1.table("pings")
    path = ws1.path("lean")
    first = slices.backfill(src, pg.lean_requests, "2016-05-01", "2016-05-31", path, ["cntry", "dt"], "us")
    before = sorted(map(tuple, first.collect()), key=str)
    # Rebuild part of the range again, as a resumed run would.
    table = slices.backfill(src, pg.lean_requests, "2016-05-10", "2016-05-12", path, ["cntry", "dt"], "us")
    again = sorted(map(tuple, table.collect()), key=str)
    assert before == again and len(before) == src.where("cntry = 'us' AND loc_score = 'tll'").count()


def test_approximate_block_devices_within_bounds(spark, sf001):
    exact = {r["geoblkid"]: (r["uidcnt"], r["reqcnt"]) for r in activity.block_stats(spark, sf001).collect()}
    approx = {r["geoblkid"]: (r["uidcnt"], r["reqcnt"]) for r in activity.block_stats_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for block, (n, req) in exact.items():
        a, areq = approx[block]
        assert areq == req
        assert abs(a - n) <= (2 if n < 40 else 0.05 * n), (block, n, a)


def test_approximate_quartiles_sit_near_their_ranks(spark, sf001):
    scores = {}
    for r in affinity.brand_block_max(spark, sf001).collect():
        scores.setdefault(r["brandid"], []).append(r["score"])
    rows = affinity.brand_quartiles_approx(spark, sf001).collect()
    assert {r["brandid"] for r in rows} == set(scores)
    for r in rows:
        vals = sorted(scores[r["brandid"]])
        n = len(vals)
        for q, v in ((0.25, r["pctl25"]), (0.75, r["pctl75"])):
            assert v in vals
            target = q * (n - 1)
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * n)


def test_align_audiences_counts_add_up(spark, sf001):
    rows = activity.align_audiences(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["returning_uidcnt"] + r["new_uidcnt"] == r["day_uidcnt"]
        assert r["returning_uidcnt"] <= r["hist_uidcnt"]
    lists = {r["geoblkid"]: r["uids"] for r in activity.block_user_lists(spark, sf001).collect()}
    day = {r["geoblkid"]: r["day_uidcnt"] for r in rows if r["day_uidcnt"] > 0}
    assert day == {b: len([u for u in s.split("|") if u]) for b, s in lists.items() if s}


def test_hit_rate_curve_rises_and_stays_in_range(spark, sf001):
    rows = targeting.reach_hit_rate_curve(spark, sf001).orderBy("brandid", "fencetype", "rank").collect()
    assert rows
    prev = {}
    for r in rows:
        key = (r["brandid"], r["fencetype"])
        assert 0 <= r["reached"] <= r["visitors"] and 0.0 <= r["hit_rate"] <= 1.0
        assert r["reached"] >= prev.get(key, 0)
        prev[key] = r["reached"]


def test_tuned_thresholds_select_what_they_claim(spark, sf001):
    ws = Workspace.open(spark, sf001, "tuning-law")
    scaled = tg.scale_reach(chains.reach(ws)).collect()
    from placelens.operators import tuning
    tuned = tuning.tune_thresholds(spark.createDataFrame(scaled), start=0.001, goal=0.05).collect()
    assert tuned
    for t in tuned:
        chosen = [s for s in scaled if s["brandid"] == t["brandid"] and s["fencetype"] == t["fencetype"]
                  and s["tscore"] <= t["threshold"]]
        assert abs(t["threshold"] - 0.001 * 2 ** t["steps"]) < 1e-12
        assert t["blocks"] == len(chosen)
        assert t["reach"] == max(s["aggreqpct"] for s in chosen)
        assert t["goal_met"] == (t["reach"] >= 0.05)
        if t["goal_met"] and t["steps"] > 0:
            smaller = [s for s in chosen if s["tscore"] <= t["threshold"] / 2]
            assert not smaller or max(s["aggreqpct"] for s in smaller) < 0.05


def test_residential_labels_follow_their_rule(spark, sf001):
    from placelens.plans import labels
    rows = labels.residential_block_labels(spark, sf001).collect()
    assert rows and any(r["residential"] for r in rows) and not all(r["residential"] for r in rows)
    for r in rows:
        total = r["night_uidcnt"] + r["day_uidcnt"]
        if total:
            assert abs(r["night_share"] - r["night_uidcnt"] / total) < 1e-12
        assert r["residential"] == (total >= 5 and r["night_share"] is not None and r["night_share"] >= 0.5)
