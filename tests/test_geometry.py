"""Point-in-polygon lookups on hand-built shapes."""

from __future__ import annotations

from placelens.operators import spatial
from placelens.operators.visits import poi_visits

RINGS = "polygon_id bigint, rings array<array<struct<lon:double,lat:double>>>"


def ring(*pts):
    return [(float(x), float(y)) for x, y in pts]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


def test_square_with_hole_and_edges(spark):
    polys = spark.createDataFrame([(1, [square(0, 0, 10, 10), square(4, 4, 6, 6)])], RINGS)
    inside = [(1, 1), (9, 9), (2, 4), (0, 5), (5, 0)]
    outside = [(5, 5), (10, 5), (5, 10), (None, 5), (5, None), (-1, -1)]
    pts = spark.createDataFrame([(i, float(x) if x is not None else None, float(y) if y is not None else None)
                                 for i, (x, y) in enumerate(inside + outside)],
                                "request_id long, longitude double, latitude double")
    got = {r["request_id"]: r["polygon_id"]
           for r in spatial.locate_first(pts, polys, cells_per_degree=1).collect()}
    assert [got[i] for i in range(len(inside))] == [1] * len(inside)
    assert [got[i] for i in range(len(inside), len(inside) + len(outside))] == [-1] * len(outside)


def test_concave_overlap_duplicates_and_hole_owned_by_other_polygon(spark):
    # An L shape (concave), a square overlapping it, a repeated row, and a
    # polygon filling the hole of polygon 10.
    ell = ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0))
    rows = [(5, [ell]), (5, [ell]), (3, [square(0.5, 0.5, 2, 2)]),
            (10, [square(10, 10, 14, 14), square(11, 11, 12, 12)]), (11, [square(11, 11, 12, 12)])]
    polys = spark.createDataFrame(rows, RINGS)
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 3.0, 0.5), (3, 0.7, 0.7), (4, 11.5, 11.5),
                                 (5, 13.0, 13.0), (5, 13.0, 13.0)],
                                "request_id long, longitude double, latitude double")
    first = sorted((r["request_id"], r["polygon_id"])
                   for r in spatial.locate_first(pts, polys, cells_per_degree=1).collect())
    assert first == [(1, -1), (2, 5), (3, 3), (4, 11), (5, 10), (5, 10)]
    every = sorted((r["request_id"], tuple(r["polygon_ids"]))
                   for r in spatial.locate_all(pts, polys, cells_per_degree=1).collect())
    assert every == [(1, ()), (2, (5,)), (3, (3, 5)), (4, (11,)), (5, (10,)), (5, (10,))]


def test_results_do_not_depend_on_cell_size(spark):
    polys = spark.createDataFrame([(1, [square(0, 0, 1, 1)]), (2, [square(0.5, 0.5, 2, 2)])], RINGS)
    pts = spark.createDataFrame([(i, i * 0.13, 1.9 - i * 0.11) for i in range(18)],
                                "request_id long, longitude double, latitude double")
    results = []
    for cells in (1, 4, 16):
        results.append(sorted((r["request_id"], tuple(r["polygon_ids"]))
                              for r in spatial.locate_all(pts, polys, cells_per_degree=cells).collect()))
    assert results[0] == results[1] == results[2]


def test_polygon_cells_cover_bounding_box_once(spark):
    polys = spark.createDataFrame([(1, [square(0.1, 0.1, 0.3, 0.2)]), (1, [square(0.1, 0.1, 0.3, 0.2)]),
                                   (1, [square(0.2, 0.4, 0.25, 0.45)])], RINGS)
    cells = sorted(tuple(r) for r in spatial.polygon_cells(polys, 10).collect())
    assert cells == [(1, x, y) for x in (1, 2, 3) for y in (1, 2, 3, 4)]


def test_fence_flags_per_store(spark):
    fences = spark.createDataFrame(
        [(7, [square(0, 0, 2, 2)]), (1000000007, [square(-1, -1, 3, 3)]),
         (1000000009, [square(0.5, 0.5, 1.5, 1.5)]), (11, [square(0.9, 0.9, 1.1, 1.1)])], RINGS)
    cols = ("request_id string, r_timestamp bigint, pub_id int, tsrc_id bigint, latitude double, "
            "longitude double, uid string, uid_type string, uid_hash_type string, user_ip string, "
            "sp_user_age int, sp_user_gender string, age int, gender string, cntry string, dt date, hour int")
    import datetime
    ping = spark.createDataFrame([("r1", 1, 1, 1, 1.0, 1.0, "u", None, None, None, None, None, None, None,
                                   "us", datetime.date(2016, 5, 2), 3)], cols)
    got = sorted((r["poi"], r["instore"], r["onlot"]) for r in poi_visits(ping, fences, cells_per_degree=1).collect())
    assert got == [(7, 1, 1), (9, 0, 1), (11, 1, 0)]


def test_shuffled_join_equals_broadcast_join(spark, sf0001):
    pings = spark.read.parquet(f"{sf0001}/pings.parquet").select("request_id", "latitude", "longitude")
    fences = spark.read.parquet(f"{sf0001}/fence_shapes.parquet")
    small = sorted(map(tuple, spatial.locate_all(pings, fences).collect()), key=str)
    # Without the size-checked hint and with automatic broadcasts off, the
    # candidate table must be joined through a shuffle on the cell key.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = spatial.locate_all(pings, fences, broadcast_limit_bytes=0)
        shuffled = sorted(map(tuple, shuffled_df.collect()), key=str)
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert small == shuffled
    assert any(r[3] for r in small)


def test_wide_areas_beside_small_ones(spark):
    """An area of many thousand cells is found like any other, and the lowest id still comes first."""
    polys = spark.createDataFrame([(1, [square(5, 5, 5.01, 5.01)]), (2, [square(0, 0, 10, 10)]), (3, [square(7, 7, 7.01, 7.01)])], RINGS)
    points = spark.createDataFrame([(5.005, 5.005), (7.005, 7.005), (1.5, 9.5), (20.0, 20.0), (None, 1.0)], "longitude double, latitude double")
    found = spatial.locate_all(points, polys, cells_per_degree=512).collect()
    assert {r["longitude"]: r["polygon_ids"] for r in found} == {5.005: [1, 2], 7.005: [2, 3], 1.5: [2], 20.0: [], None: []}
    first = spatial.locate_first(points, polys, cells_per_degree=512).collect()
    assert {r["longitude"]: r["polygon_id"] for r in first} == {5.005: 1, 7.005: 2, 1.5: 2, 20.0: -1, None: -1}
