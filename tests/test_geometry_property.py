"""Random star-shaped polygons: the grid lookup equals a brute-force ray cast."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from placelens.operators import spatial

RINGS = "polygon_id bigint, rings array<array<struct<lon:double,lat:double>>>"


def star(cx, cy, radii, phase):
    n = len(radii)
    pts = [(cx + r * math.cos(phase + 2 * math.pi * i / n), cy + r * math.sin(phase + 2 * math.pi * i / n))
           for i, r in enumerate(radii)]
    return pts + [pts[0]]


def inside(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


polygons = st.lists(
    st.tuples(st.floats(0.2, 1.8), st.floats(0.2, 1.8), st.lists(st.floats(0.05, 0.6), min_size=3, max_size=9),
              st.floats(0, 6.28), st.booleans()),
    min_size=1, max_size=6)
points = st.lists(st.tuples(st.floats(0, 2), st.floats(0, 2)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(polygons, points)
def test_grid_lookup_equals_brute_force(spark, polys, pts):
    rows, shapes = [], {}
    for i, (cx, cy, radii, phase, holed) in enumerate(polys):
        outer = star(cx, cy, radii, phase)
        rings = [outer]
        if holed:
            rings.append(star(cx, cy, [0.3 * min(radii)] * 4, phase))
        rows.append((i, [[(float(a), float(b)) for a, b in r] for r in rings]))
        shapes[i] = rings
    df = spark.createDataFrame(rows, RINGS)
    pdf = spark.createDataFrame([(j, float(x), float(y)) for j, (x, y) in enumerate(pts)],
                                "request_id long, longitude double, latitude double")
    got = {r["request_id"]: list(r["polygon_ids"]) for r in spatial.locate_all(pdf, df, cells_per_degree=4).collect()}
    want = {j: sorted(i for i, rings in shapes.items()
                      if inside(rings[0], x, y) and not any(inside(h, x, y) for h in rings[1:]))
            for j, (x, y) in enumerate(pts)}
    assert got == want
