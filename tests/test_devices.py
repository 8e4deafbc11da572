"""Busy devices in the device joins, and joins of hand-made visitors with blocks."""

from __future__ import annotations

from collections import Counter

from placelens.operators import targeting
from placelens.operators.devices import join_blocks_by_device


def test_busy_device_is_split_without_changing_the_rows(spark):
    stores = spark.range(30).selectExpr("if(id < 25, 'busy', concat('u', id)) as uid", "id as poiid")
    blocks = spark.range(60).selectExpr("if(id < 50, 'busy', concat('u', id - 30)) as uid", "id as geoblkid")
    plain = Counter(map(tuple, stores.join(blocks, "uid").collect()))
    split = join_blocks_by_device(stores, blocks, rows_per_part=100)
    assert Counter(map(tuple, split.collect())) == plain and sum(plain.values()) == 25 * 50 + 5
    made = split.where("uid = 'busy'").groupBy("geoblkid").count()
    assert made.count() == 50 and made.where("count <> 25").isEmpty()


def test_block_stats_of_hand_made_visitors(spark):
    """A device in two stores of one brand counts once for the brand; null devices never match."""
    snapshot = spark.createDataFrame([("a", 1, 5), ("a", 2, 1), ("b", 1, 2), (None, 1, 9)], "uid string, geoblkid long, reqcnt long")
    by_store = spark.createDataFrame([(7, 70, "a", "onlot"), (7, 71, "a", "onlot"), (7, 70, "b", "onlot"), (7, 70, None, "onlot")],
                                     "brandid long, poiid long, uid string, fencetype string")
    by_brand = by_store.select("brandid", "uid", "fencetype").distinct()
    assert {tuple(r) for r in targeting.brand_block_stats(by_brand, snapshot).collect()} == {(7, 1, "onlot", 2, 7), (7, 2, "onlot", 1, 1)}
    assert {tuple(r) for r in targeting.poi_block_stats(by_store, snapshot).collect()} == {
        (7, 70, 1, "onlot", 2, 7), (7, 70, 2, "onlot", 1, 1), (7, 71, 1, "onlot", 1, 5), (7, 71, 2, "onlot", 1, 1)}
