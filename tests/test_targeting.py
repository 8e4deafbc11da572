"""Reach, eligibility, ownership and trimming on small hand-built inputs."""

from __future__ import annotations

from placelens.operators import targeting as tg
from placelens.operators import trimming as trim


def test_cumulative_reach_and_published_score(spark):
    eligible = spark.createDataFrame([(1, 1, "onlot", .5), (1, 2, "onlot", .25), (1, 3, "onlot", .25),
                                      (1, 4, "onlot", .1)],
                                     "brandid bigint, geoblkid bigint, fencetype string, score double")
    supply = spark.createDataFrame([(1, 5, 100), (2, 5, 300), (3, 5, 50), (9, 5, 550)],
                                   "geoblkid bigint, uidcnt bigint, reqcnt bigint")
    reach = tg.cumulative_reach(eligible, supply)
    got = {r["geoblkid"]: (r["aggreqcnt"], r["aggreqpct"]) for r in reach.collect()}
    assert got == {1: (100, .1), 2: (400, .4), 3: (450, .45)}
    scaled = {r["geoblkid"]: round(r["tscore"], 8) for r in tg.scale_reach(reach).collect()}
    assert scaled == {1: 0.07501, 2: 0.30001, 3: 0.3375}


def test_zero_threshold_selects_nothing(spark):
    # Reach shares are always positive: every ranked block carries requests.
    reach = spark.createDataFrame([(1, "onlot", 1, 1e-12), (1, "onlot", 2, 1e-9)],
                                  "brandid bigint, fencetype string, geoblkid bigint, aggreqpct double")
    scaled = tg.scale_reach(reach)
    assert all(r["tscore"] > 0 for r in scaled.collect())
    zero = spark.createDataFrame([(1, 0.0)], "brandid bigint, threshold double")
    assert tg.select_targets(scaled, zero).count() == 0


def test_eligibility_needs_one_store_with_three_visitors(spark):
    scores = spark.createDataFrame([(1, 50, "onlot", .2, 2, 2, 10, 10)],
                                   "brandid bigint, geoblkid bigint, fencetype string, score double, "
                                   "viscnt bigint, visreqcnt bigint, uidcnt bigint, uidreqcnt bigint")
    ten = spark.createDataFrame([(50, 10, 10)], "geoblkid bigint, uidcnt bigint, reqcnt bigint")
    nine = spark.createDataFrame([(50, 9, 9)], "geoblkid bigint, uidcnt bigint, reqcnt bigint")
    schema = "brandid bigint, poiid bigint, geoblkid bigint, fencetype string, uidcnt bigint, reqcnt bigint"
    two_and_two = spark.createDataFrame([(1, 5, 50, "onlot", 2, 2), (1, 6, 50, "onlot", 2, 2)], schema)
    three = spark.createDataFrame([(1, 5, 50, "onlot", 3, 3), (1, 6, 50, "onlot", 2, 2)], schema)
    assert tg.eligible_blocks(scores, two_and_two, ten).count() == 0
    assert tg.eligible_blocks(scores, three, ten).count() == 1
    assert tg.eligible_blocks(scores, three, nine).count() == 0


def test_target_feed_lists_block_once_under_owner(spark):
    pts = spark.createDataFrame([(1, 9, 70, "onlot", .3, .5), (1, 5, 70, "onlot", .3, .5),
                                 (1, 5, 70, "instore", .3, .45), (1, 9, 70, "instore", .3, .45)],
                                "brandid bigint, poiid bigint, geoblkid bigint, fencetype string, "
                                "score double, aggreqpct double")
    feed = [(r["poiid"], r["geoblkid"], round(r["score"], 8)) for r in
            tg.target_feed(pts, tg.block_owners(pts)).collect()]
    assert feed == [(5, 70, 0.3375)]


def test_quartiles_and_trimming(spark):
    bm = spark.createDataFrame([(1, b, float(b)) for b in (1, 2, 3, 4)] + [(2, 9, 0.5), (2, 8, 0.5)],
                               "brandid bigint, geoblkid bigint, score double")
    q = {r["brandid"]: (r["pctl25"], r["pctl75"]) for r in trim.brand_quartiles(bm).collect()}
    assert q == {1: (1.75, 3.25), 2: (0.5, 0.5)}
    kept = sorted(r["geoblkid"] for r in trim.trim_low_blocks(bm, trim.brand_quartiles(bm)).collect())
    assert kept == [2, 3, 4]
    audit = [tuple(r) for r in trim.trim_audit(bm, trim.trim_low_blocks(bm, trim.brand_quartiles(bm))).collect()]
    assert audit == [(1, 4, 3)]


def test_approximate_quartiles_are_observed_values_near_the_rank(spark):
    bm = spark.createDataFrame([(1, b, float(b)) for b in range(1, 1001)],
                               "brandid bigint, geoblkid bigint, score double")
    r = trim.brand_quartiles(bm, exact=False).collect()[0]
    assert r["pctl25"] == int(r["pctl25"]) and abs(r["pctl25"] - 250.75) <= 10
    assert abs(r["pctl75"] - 750.25) <= 10
