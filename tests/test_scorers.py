"""Affinity scorers on small hand-built stores with known answers."""

from __future__ import annotations

import pytest

from placelens.operators import affinity as aff

# (poi, T, block, v, u)
EVIDENCE = [
    (1, 100, 101, 50, 100), (1, 100, 102, 20, 25), (1, 100, 103, 4, 40), (1, 100, 104, 10, 1000),
    (1, 100, 105, 2, 21), (1, 100, 106, 1, 30), (1, 100, 107, 15, 15), (1, 100, 108, 6, 20),
    (2, 20, 101, 20, 100),
    (3, 1000, 301, 500, 2000), (3, 1000, 302, 30, 30), (3, 1000, 303, 10, 40),
    (4, 1000, 401, 11, 44), (4, 1000, 402, 10, 25),
]

W1 = {(1, 101): .5, (1, 102): .2, (1, 103): .04, (1, 104): .1, (1, 105): .02, (1, 107): .15, (1, 108): .06,
      (3, 301): .5, (3, 302): .03, (3, 303): .01, (4, 401): .011, (4, 402): .01}
W2 = {(1, 101): .5, (1, 102): .2, (1, 104): .1, (1, 107): .15, (3, 301): .5, (4, 401): .011}
W3 = {(1, 101): .625, (1, 102): 1.0, (1, 103): .125, (1, 104): .0125, (1, 105): .119048,
      (3, 301): .25, (3, 302): 1.0, (3, 303): .25, (4, 401): .625, (4, 402): 1.0}
W4 = {(1, 101): .625, (1, 102): 1.0, (3, 301): .25, (4, 401): 1.0}
W5 = {(1, 101): .5, (1, 102): .8, (1, 107): 1.0, (1, 108): .3, (3, 301): .25, (4, 401): 1.0}


def _frames(spark, rows):
    ev = spark.createDataFrame([(p % 2 + 10, p, t, b, v, u) for p, t, b, v, u in rows],
                               "brandid bigint, poiid bigint, totviscnt bigint, geoblkid bigint, "
                               "blkviscnt bigint, blkuidcnt bigint")
    counts = ev.select("brandid", "poiid", "geoblkid", "blkviscnt")
    totals = ev.select("brandid", "poiid", "totviscnt").distinct()
    pois = spark.createDataFrame([(p, p % 2 + 10, f"k{p}") for p in {r[0] for r in rows}],
                                 "poiid bigint, brandid bigint, hashkey string")
    return ev, counts, totals, pois


def _scores(df):
    return {(r["poiid"], r["geoblkid"]): round(r["score"], 6) for r in df.collect()}


@pytest.fixture(scope="module")
def frames(spark):
    return _frames(spark, EVIDENCE)


def test_coverage(frames):
    _, counts, totals, _ = frames
    assert _scores(aff.coverage_scores(counts, totals)) == W1


def test_coverage_filtered(frames):
    _, counts, totals, _ = frames
    assert _scores(aff.coverage_scores_filtered(counts, totals)) == W2


def test_contrast(frames):
    ev, _, _, pois = frames
    assert _scores(aff.contrast_scores(ev, pois)) == W3


def test_contrast_filtered_top_score_can_be_below_one(frames):
    ev, _, _, pois = frames
    assert _scores(aff.contrast_scores_filtered(ev, pois)) == W4


def test_contrast_target(frames):
    ev, _, _, pois = frames
    assert _scores(aff.contrast_scores_target(ev, pois)) == W5


def test_ranks_follow_order_and_ties_break_by_block(frames):
    ev, _, _, pois = frames
    ranks = {(r["poiid"], r["geoblkid"]): r["rank"] for r in aff.contrast_scores(ev, pois).collect()}
    # 301 and 303 tie on contrast 0.25; the lower block id ranks first.
    assert ranks[(3, 302)] == 1 and ranks[(3, 301)] == 2 and ranks[(3, 303)] == 3


def test_store_without_catalog_key_gets_no_contrast(spark, frames):
    ev, _, _, _ = frames
    pois = spark.createDataFrame([(1, 11, None), (3, 11, "k3"), (4, None, "k4")],
                                 "poiid bigint, brandid bigint, hashkey string")
    assert {p for p, _ in _scores(aff.contrast_scores(ev, pois))} == {3}


def test_cap_of_fifty(spark):
    rows = [(7, 100, b, 10, 40) for b in range(1, 61)]
    ev, counts, totals, pois = _frames(spark, rows)
    first50 = {(7, b) for b in range(1, 51)}
    assert set(_scores(aff.coverage_scores(counts, totals))) == first50
    assert set(_scores(aff.coverage_scores_filtered(counts, totals))) == first50
    assert set(_scores(aff.contrast_scores(ev, pois))) == first50
    assert set(_scores(aff.contrast_scores_filtered(ev, pois))) == first50
    assert len(_scores(aff.contrast_scores_target(ev, pois))) == 60
