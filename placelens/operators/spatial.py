"""Distributed point-in-polygon joins on a grid-cell key.

Spark has no spatial join, so a polygon layer is turned into a join-key
table: every polygon part is copied into each grid cell its bounding box
touches, and the parts of one cell are gathered, sorted by polygon id, into
one candidate array.  A point has exactly one cell, so an equi-join on the
cell key finds at most one candidate row per point and the row count of the
point side is preserved without any per-point key or regrouping.  The exact
containment test then filters the candidate array in the JVM.

Layers here (blocks, store fences, land-use areas) are bounded dimension
tables.  The candidate table is broadcast only after its size has been
measured against ``broadcast_limit_bytes``; beyond that the join falls back
to a shuffle on the cell key, where adaptive execution splits hot cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.geometry import bbox_columns, cell_index, edges_contain, in_bbox, ring_edges

# Candidate-table size above which the point join shuffles instead of
# broadcasting.  Estimated from edge counts before anything is shipped.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# A polygon part whose bounding box covers more cells than this goes to the coarse grid.
WIDE_PART_CELLS = 16384
COARSE_CELLS_PER_DEGREE = 1

_CX, _CY, _CAND, _NEAR = "_pl_cx", "_pl_cy", "_pl_candidates", "_pl_near"


def polygon_cells(polygons: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Grid cells covering each polygon id's bounding box.

    The box spans every vertex of every row of the id, so repeated and
    multi-part rows add no duplicate cells.  Returns ``polygon_id, cx, cy``
    with ``cx = floor(lon / cell)`` and ``cy = floor(lat / cell)``.
    """
    boxes = (polygons
             .select("polygon_id", *bbox_columns(F.col("rings")))
             .groupBy("polygon_id")
             .agg(F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
                  F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat")))
    return (boxes
            .select("polygon_id",
                    F.explode(F.sequence(cell_index(F.col("min_lon"), cells_per_degree),
                                         cell_index(F.col("max_lon"), cells_per_degree))).alias("cx"),
                    cell_index(F.col("min_lat"), cells_per_degree).alias("y0"),
                    cell_index(F.col("max_lat"), cells_per_degree).alias("y1"))
            .select("polygon_id", "cx", F.explode(F.sequence("y0", "y1")).alias("cy")))


def _parts(polygons: DataFrame, payload: Sequence[str]) -> DataFrame:
    return (polygons
            .where(F.col("polygon_id").isNotNull() & (F.size("rings") > 0))
            .select("polygon_id", *bbox_columns(F.col("rings")), "rings", *payload))


def _with_cells(parts: DataFrame, cells_per_degree: int) -> DataFrame:
    return parts.select(
        "*",
        cell_index(F.col("min_lon"), cells_per_degree).alias("x0"),
        cell_index(F.col("max_lon"), cells_per_degree).alias("x1"),
        cell_index(F.col("min_lat"), cells_per_degree).alias("y0"),
        cell_index(F.col("max_lat"), cells_per_degree).alias("y1"))


def _wide(cells_per_degree: int) -> Column:
    """True for parts that cover too many cells of the fine grid."""
    min_lon, max_lon, min_lat, max_lat = (cell_index(b, cells_per_degree) for b in bbox_columns(F.col("rings")))
    return F.coalesce((max_lon - min_lon + 1) * (max_lat - min_lat + 1) > WIDE_PART_CELLS, F.lit(False))


def candidate_bytes(polygons: DataFrame, cells_per_degree: int) -> int | None:
    """Estimated size of the candidate table, or None for a layer without parts.

    Every copy of a part counts 48 bytes an edge (a struct of four doubles) and
    160 bytes for its other fields.
    """
    parts = _with_cells(_parts(polygons, ()), cells_per_degree)
    copies = (F.col("x1") - F.col("x0") + 1) * (F.col("y1") - F.col("y0") + 1)
    size = parts.agg(F.sum(copies * (F.size(F.flatten("rings")) * 48 + 160))).first()[0]
    return None if size is None else int(size)


def cell_candidates(polygons: DataFrame, cells_per_degree: int, payload: Sequence[str] = ()) -> DataFrame:
    """One row per grid cell with the polygon parts that may contain its points.

    Columns ``_pl_cx, _pl_cy, _pl_candidates`` where candidates is an array of
    ``struct(polygon_id, <payload null flags>, *payload, min_lon, max_lon, min_lat, max_lat,
    outer, holes)`` sorted by polygon id, then payload (nulls last); ``outer`` and
    ``holes`` hold precomputed ring edges.
    """
    holes = F.transform(F.slice("rings", 2, F.greatest(F.size("rings") - 1, F.lit(0))), ring_edges)
    parts = (_with_cells(_parts(polygons, payload), cells_per_degree)
             .withColumn("outer", ring_edges(F.get(F.col("rings"), 0)))
             .withColumn("holes", holes))
    # Sorting by (id, payload with nulls last, ...) makes the first hit the
    # lowest containing id and, among its containing parts, the smallest
    # non-null payload.
    nulls_last = [F.col(c).isNull().alias(f"_null_{c}") for c in payload]
    entry = F.struct("polygon_id", *nulls_last, *payload, "min_lon", "max_lon", "min_lat", "max_lat",
                     "outer", "holes")
    return (parts
            .select(F.explode(F.sequence("x0", "x1")).alias(_CX), "y0", "y1", entry.alias("c"))
            .select(_CX, F.explode(F.sequence("y0", "y1")).alias(_CY), "c")
            .groupBy(_CX, _CY)
            .agg(F.sort_array(F.collect_list("c")).alias(_CAND)))


def _join_cells(points: DataFrame, polygons: DataFrame, lon: str, lat: str, cells_per_degree: int,
                payload: Sequence[str], broadcast_limit_bytes: int, size: int) -> DataFrame:
    cand = cell_candidates(polygons, cells_per_degree, payload)
    if size <= broadcast_limit_bytes:
        cand = F.broadcast(cand)
    keyed = points.select("*", cell_index(F.col(lon), cells_per_degree).alias(_CX),
                          cell_index(F.col(lat), cells_per_degree).alias(_CY))
    return keyed.join(cand, [_CX, _CY], "left").drop(_CX, _CY)


def _with_candidates(points: DataFrame, polygons: DataFrame, lon: str, lat: str,
                     cells_per_degree: int, payload: Sequence[str],
                     broadcast_limit_bytes: int) -> DataFrame:
    """Every point with the parts near it.

    Parts that would fill very many cells of the fine grid (a rural block, a
    country) are looked up on a coarse grid, so they never multiply.
    """
    wide = _wide(cells_per_degree)
    small, large = polygons.where(~wide), polygons.where(wide)
    near = _join_cells(points, small, lon, lat, cells_per_degree, payload, broadcast_limit_bytes,
                       candidate_bytes(small, cells_per_degree) or 0)
    size = candidate_bytes(large, COARSE_CELLS_PER_DEGREE)
    if size is None:
        return near
    both = _join_cells(near.withColumnRenamed(_CAND, _NEAR), large, lon, lat, COARSE_CELLS_PER_DEGREE, payload,
                       broadcast_limit_bytes, size)
    merged = F.coalesce(F.sort_array(F.concat(_NEAR, _CAND)), F.col(_NEAR), F.col(_CAND))
    return both.withColumn(_CAND, merged).drop(_NEAR)


def _hits(lon: str, lat: str) -> Column:
    x, y = F.col(lon), F.col(lat)
    return F.filter(F.col(_CAND), lambda c: in_bbox(c, x, y) & edges_contain(c["outer"], x, y)
                    & ~F.exists(c["holes"], lambda h: edges_contain(h, x, y)))


def locate_first(points: DataFrame, polygons: DataFrame, lon: str = "longitude",
                 lat: str = "latitude", out: str = "polygon_id", cells_per_degree: int = 256,
                 payload: Sequence[str] = (),
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Tag every point with the lowest containing polygon id, or -1.

    A polygon id covers the union of its rows.  Every input row is kept,
    repeats included.  ``payload`` columns are taken from the chosen id's
    containing rows (the smallest non-null value when its parts differ) and
    appended (null when nothing contains the point). 
    """
    cols = points.columns
    joined = _with_candidates(points, polygons, lon, lat, cells_per_degree, payload,
                              broadcast_limit_bytes)
    first = F.get(_hits(lon, lat), 0)
    return joined.select(*[F.col(c) for c in cols],
                         F.coalesce(first["polygon_id"], F.lit(-1).cast("bigint")).alias(out),
                         *[first[p].alias(p) for p in payload])


def locate_all(points: DataFrame, polygons: DataFrame, lon: str = "longitude",
               lat: str = "latitude", out: str = "polygon_ids", limit: int | None = 10000,
               cells_per_degree: int = 512,
               broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Tag every point with all containing polygon ids, ascending, at most ``limit`` (None: all).

    Points in no polygon, or with a null coordinate, get an empty array.
    Every input row is kept.
    """
    cols = points.columns
    joined = _with_candidates(points, polygons, lon, lat, cells_per_degree, (),
                              broadcast_limit_bytes)
    ids = F.array_sort(F.array_distinct(F.transform(_hits(lon, lat), lambda c: c["polygon_id"])))
    ids = F.coalesce(ids, F.array().cast("array<bigint>"))
    if limit is not None:
        ids = F.slice(ids, 1, limit)
    return joined.select(*[F.col(c) for c in cols], ids.alias(out))
