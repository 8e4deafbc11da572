"""Inputs beyond former limits, and strict reading of JSON numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from placelens.functions.jsonfields import json_number
from placelens.operators import spatial, tuning


def test_more_than_ten_thousand_areas_over_one_point(spark):
    corners = [(0.001, 0.001), (0.001, 0.003), (0.003, 0.003), (0.003, 0.001), (0.001, 0.001)]
    ring = "array(" + ",".join(f"named_struct('lon', {x}D, 'lat', {y}D)" for x, y in corners) + ")"
    areas = spark.range(10001).selectExpr("id as polygon_id", f"array({ring}) as rings")
    point = spark.createDataFrame([(0.002, 0.002)], "longitude double, latitude double")
    found = spatial.locate_all(point, areas, limit=None).select(F.size("polygon_ids").alias("n")).first()["n"]
    assert found == 10001


def test_json_numbers_are_strict(spark):
    """The texts are deliberately malformed for the test, but for the last three."""
    texts = ['{"ctr": 0.5} xyz', '{"ctr": 0.5}}', "{'ctr': 0.5}", '{"ctr": "0.5d"}', '{"ctr": 0.5},{}', None,
             '{"ctr": 0.5}', '{"ctr": "5e-1"}', ' {"a": {}, "ctr": 0.5} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", json_number(F.col("t"), "ctr").alias("v")).collect()
    assert [r["v"] for r in sorted(rows)] == [None] * 6 + [0.5] * 3


def test_tuning_keeps_brands_beyond_the_ladder(spark):
    rows = [(1, 0, 0.001, 0.2), (2, 0, 0.9, 0.3)]
    found = tuning.tune_thresholds(spark.createDataFrame(rows, "brandid long, fencetype int, tscore double, aggreqpct double"), max_steps=3)
    assert {r["brandid"]: (r["steps"], r["blocks"], r["goal_met"]) for r in found.collect()} == {1: (0, 1, True), 2: (3, 0, False)}
