"""Homes of devices, rhythms of blocks and plans of blocks that reach a brand's visitors."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators import homes, reach_plan, rhythms
from placelens.operators import targeting as tg


def test_home_is_where_most_nights_were(spark):
    day = datetime.date(2016, 5, 9)
    after = day + datetime.timedelta(days=1)
    # 04:00 to 10:59 UTC is 23:00 to 05:59 in Chicago in May.
    rows = [(5, "a", day, 4, 9), (5, "a", day, 3, 9), (4, "a", day, 6, 1), (4, "a", after, 6, 1),  # one night of many pings, two of few
            (9, "b", day, 10, 1), (8, "b", after, 10, 1), (1, "b", day, 11, 50),  # a tie; 06:00 is no night
            (2, "c", day, 18, 1), (2, None, day, 6, 1)]
    found = homes.home_blocks(spark.createDataFrame(rows, "geoblkid long, uid string, dt date, hour int, reqcnt long"))
    assert sorted(map(tuple, found.collect())) == [("a", 4), ("b", 8)]
    loyal = spark.createDataFrame([(1, 7, "a"), (1, 7, "b"), (1, 7, "c"), (None, 8, "b"), (1, 7, None), (1, 7, "B")], "brandid long, poiid long, uid string")
    areas = homes.store_trade_areas(loyal, found).collect()
    assert sorted(map(tuple, areas)) == [(7, 4, 1, 0.5, 1.0), (7, 8, 1, 0.5, 1.0), (8, 8, 1, 1.0, 1.0)]


def greedy_plan(visitors: dict[int, set[int]], cost: dict[int, int], budget: int) -> list[tuple[int, int, int, int]]:
    """Add the affordable block with the most new visitors per request, one at a time."""
    plan, reached = [], set()
    while True:
        options = [(-len(v - reached) / cost[b], b) for b, v in visitors.items() if b in cost and cost[b] <= budget and v - reached]
        if not options:
            return plan
        block = min(options)[1]
        budget -= cost[block]
        reached |= visitors[block]
        plan.append((block, len(plan) + 1, cost[block], len(reached)))


@pytest.mark.parametrize("share", [0.05, 0.4])
def test_plans_equal_adding_one_block_at_a_time(spark, tmp_path, share):
    chosen = random.Random(7)
    cost = {b: chosen.randrange(1, 30) for b in range(90)}
    seen = {(f"u{u}", int(90 * chosen.random() ** 2) + chosen.randrange(9)) for u in range(300) for _ in range(chosen.randrange(1, 7))}
    brands = {(chosen.randrange(4), f"u{chosen.randrange(300)}") for _ in range(500)}
    supply = spark.createDataFrame(list(cost.items()), "geoblkid long, reqcnt long")
    snapshot = spark.createDataFrame([*seen, (None, 1)], "uid string, geoblkid long")
    visitors = spark.createDataFrame([(b, u, k) for b, u in brands for k in ("instore", "onlot")] + [(None, "u1", "onlot"), (1, None, "onlot")],
                                     "brandid long, uid string, fencetype string")

    def save(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}")

    found = defaultdict(list)
    for r in reach_plan.brand_reach_plan(save(reach_plan.visitor_blocks(visitors, snapshot, supply), "sets"), supply, save, share).orderBy("rank").collect():
        found[r["brandid"]].append(tuple(r)[1:])
    want = {}
    for brand in range(4):
        of = defaultdict(set)
        for u, b in seen:
            if (brand, u) in brands:
                of[b].add(u)
        want[brand] = greedy_plan(of, cost, int(sum(cost.values()) * share))
    assert max(map(len, want.values())) > (reach_plan.BATCH if share > 0.1 else 3)
    assert found == want


@pytest.mark.parametrize("most_entries, passes", [(10_000, 1), (60, None)])
def test_long_plans_take_few_passes(spark, tmp_path, most_entries, passes):
    chosen = random.Random(3)
    of = {b: {chosen.randrange(400) for _ in range(chosen.randrange(1, 12))} for b in range(200)}
    cost = {b: chosen.randrange(1, 9) for b in of}
    seen = defaultdict(list)
    for b, visitors in of.items():
        for u in visitors:
            seen[u].append(b)
    written = []

    def save(df, name):
        written.append(name)
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}")

    sets = save(spark.createDataFrame([(1, blocks, 1) for blocks in seen.values()], "brandid long, blocks array<long>, n long"), "sets")
    plan = reach_plan.brand_reach_plan(sets, spark.createDataFrame(list(cost.items()), "geoblkid long, reqcnt long"), save, 0.3, most_entries)
    want = greedy_plan(of, cost, int(sum(cost.values()) * 0.3))
    assert [tuple(r)[1:] for r in plan.orderBy("rank").collect()] == want and len(want) > 3 * reach_plan.BATCH
    found = sum(name.startswith("plan") for name in written)
    assert found == passes if passes else found > 1


def lloyd(points: np.ndarray, k: int, seed: int) -> float:
    """Total squared distance after moving ``k`` randomly chosen means until they stay."""
    means = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    while True:
        far = ((points[:, None] - means[None]) ** 2).sum(2)
        near = far.argmin(1)
        moved = np.array([points[near == c].mean(0) if (near == c).any() else means[c] for c in range(k)])
        if np.allclose(moved, means):
            return far.min(1).sum()
        means = moved


def test_rhythms_are_as_tight_as_the_best_of_many_starts(spark, tmp_path):
    made = np.random.default_rng(3)
    counts = made.poisson(made.uniform(0, 3, (12, 24))[made.integers(0, 12, 400)]) + (np.arange(24) == 0)
    day = datetime.date(2016, 5, 9)
    rows = [(b, "u", day, h, int(n)) for b, c in enumerate([*counts, *(2 * counts[:40])]) for h, n in enumerate(c) if n]
    profiles = rhythms.hour_profiles(spark.createDataFrame(rows, "geoblkid long, uid string, dt date, hour int, reqcnt long"))
    profiles.groupBy("profile").agg(F.count("*").alias("blocks")).write.parquet(f"{tmp_path}/distinct")
    found = {r["geoblkid"]: r for r in rhythms.block_time_clusters(profiles, spark.read.parquet(f"{tmp_path}/distinct")).collect()}
    points = np.array([r["profile"] for r in profiles.collect()])
    assert len(found) == 440 and {r["cluster"] for r in found.values()} == set(range(1, 9))
    assert all(found[b]["cluster"] == found[400 + b]["cluster"] for b in range(40))
    assert sum(r["distance"] ** 2 for r in found.values()) <= 1.2 * min(lloyd(points, 8, s) for s in range(20))


def test_few_rhythms_have_a_group_each(spark):
    day = datetime.date(2016, 5, 9)
    rows = [(b, "u", day, b % 3, 2 + b) for b in range(9)]
    profiles = rhythms.hour_profiles(spark.createDataFrame(rows, "geoblkid long, uid string, dt date, hour int, reqcnt long"))
    found = rhythms.block_time_clusters(profiles, profiles.groupBy("profile").agg(F.count("*").alias("blocks"))).collect()
    assert len({(r["geoblkid"] % 3, r["cluster"]) for r in found}) == len({r["cluster"] for r in found}) == 3 and {r["distance"] for r in found} == {0.0}


def test_lift_counts_every_device_of_the_week_once(spark):
    week = spark.createDataFrame([(u, b) for u, b in [("a", 1), ("a", 2), ("b", 1), ("c", 3), ("d", 3), ("e", 3), ("k", 1), (None, 1)]], "uid string, geoblkid long")
    reach = spark.createDataFrame([(5, "onlot", 1), (5, "onlot", 2), (None, "onlot", 1), (6, "onlot", 77)], "brandid long, fencetype string, geoblkid long")
    earlier = [(5, "k", "onlot"), (5, "gone", "onlot"), (6, "a", "instore")]
    later = [*earlier, (5, "a", "onlot"), (5, "c", "onlot"), (5, "b", "instore")]
    schema = "brandid long, uid string, fencetype string"
    found = tg.target_visit_lift(week, reach, spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema)).collect()
    assert sorted(map(tuple, found)) == [(5, "onlot", 2, 3, 1, 1, 1.5), (6, "onlot", 0, 6, 0, 0, None)]


def test_lift_with_more_brands_than_bits_in_a_number(spark):
    chosen = random.Random(5)
    week = {(f"u{chosen.randrange(60)}", chosen.randrange(40)) for _ in range(150)}
    reach = {(b, kind, chosen.randrange(40)) for b in range(150) for kind in ("instore", "onlot") for _ in range(3)}
    later = {(chosen.randrange(150), f"u{chosen.randrange(70)}", chosen.choice(["instore", "onlot"])) for _ in range(2000)}
    earlier = set(chosen.sample(sorted(later), 700))
    schema = "brandid long, uid string, fencetype string"
    lift = tg.target_visit_lift(spark.createDataFrame(sorted(week), "uid string, geoblkid long"),
                                spark.createDataFrame(sorted(reach), "brandid long, fencetype string, geoblkid long"),
                                spark.createDataFrame(sorted(earlier), schema), spark.createDataFrame(sorted(later), schema))
    want = {}
    for brand, kind in {r[:2] for r in reach}:
        blocks = {g for b, k, g in reach if (b, k) == (brand, kind)}
        others = {u for u, _ in week if (brand, u, kind) not in earlier}
        targeted = {u for u, g in week if g in blocks} & others
        came = {u for u in others if (brand, u, kind) in later}
        want[brand, kind] = len(targeted), len(others - targeted), len(came & targeted), len(came - targeted)
    assert {(r["brandid"], r["fencetype"]): tuple(r)[2:6] for r in lift.collect()} == want
