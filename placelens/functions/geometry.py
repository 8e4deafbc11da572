"""Planar point-in-polygon tests as Spark column expressions.

Polygons are ``rings: array<array<struct<lon: double, lat: double>>>``: the
first ring is the outer boundary, the others are holes, every ring closed
(last vertex equals the first).  A point is inside a row's region when it is
inside the outer ring and inside no hole, each ring tested by the even-odd
(ray crossing) rule in plain lon/lat coordinates.  Points exactly on an edge
may fall either way.  Null coordinates are inside nothing.

All tests are built from Spark's higher-order array functions, so they run
in the JVM next to the scan and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _vertex_values(rings: Column, field: str) -> Column:
    return F.transform(F.flatten(rings), lambda p: p[field])


def bbox_columns(rings: Column) -> list[Column]:
    """Bounding box of all vertices: min_lon, max_lon, min_lat, max_lat."""
    return [
        F.array_min(_vertex_values(rings, "lon")).alias("min_lon"),
        F.array_max(_vertex_values(rings, "lon")).alias("max_lon"),
        F.array_min(_vertex_values(rings, "lat")).alias("min_lat"),
        F.array_max(_vertex_values(rings, "lat")).alias("max_lat"),
    ]


def in_bbox(c: Column, x: Column, y: Column) -> Column:
    """Cheap rejection test against a candidate's stored bounding box."""
    return (c["min_lon"] <= x) & (x <= c["max_lon"]) & (c["min_lat"] <= y) & (y <= c["max_lat"])


def cell_index(v: Column, cells_per_degree: int) -> Column:
    """Grid cell of a coordinate: ``floor(v / cell)`` with ``cell = 1 / cells_per_degree``."""
    return F.floor(v * F.lit(float(cells_per_degree))).cast("bigint")


def ring_edges(ring: Column) -> Column:
    """The ring's non-horizontal edges as ``struct(y1, y2, x1, k)``, ``k = dx / dy``.

    Computed once per polygon on the small side of a join.  Horizontal
    edges never straddle a ray and are dropped.
    """
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    edges = F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n),
                       lambda a, b: F.named_struct(
                           F.lit("y1"), a["lat"], F.lit("y2"), b["lat"], F.lit("x1"), a["lon"],
                           F.lit("k"), F.when(b["lat"] != a["lat"], (b["lon"] - a["lon"]) / (b["lat"] - a["lat"]))))
    return F.filter(edges, lambda e: e["y1"] != e["y2"])


def edges_contain(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd test of (x, y) against precomputed :func:`ring_edges`."""
    return F.aggregate(edges, F.lit(False),
                       lambda acc, e: acc != (((e["y1"] > y) != (e["y2"] > y))
                                              & (x < e["x1"] + (y - e["y1"]) * e["k"])))


def distance_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance on a sphere of the Earth's mean radius."""
    across, up = (F.sin(F.radians(b - a) / 2) for a, b in ((lon, to_lon), (lat, to_lat)))
    chord = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * across * across
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))
