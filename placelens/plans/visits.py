"""Visit detection jobs: trusted pings to visits to visitor sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import visits as vis
from placelens.plans import chains
from placelens.plans.workspace import Workspace

from placelens.plans.sql import fragments as sqlf

# DuckDB statements of what the visit jobs return.
POI_VISITS_SQL = f"WITH {sqlf.VISITS} SELECT * FROM visits"
POI_VISITORS_SQL = f"WITH {sqlf.VISITS} SELECT * FROM pv"
BRAND_VISITORS_SQL = f"WITH {sqlf.VISITS} SELECT * FROM bv"
POI_VISIT_COUNTS_DAILY_SQL = (f"WITH {sqlf.VISITS} SELECT poi, f.fencetype, dt, count(*) AS visits, "
                              "count(DISTINCT uid) AS visitors FROM visits v JOIN (VALUES ('instore'), ('onlot')) "
                              "f(fencetype) ON (f.fencetype = 'instore' AND v.instore = 1) OR "
                              "(f.fencetype = 'onlot' AND v.onlot = 1) GROUP BY ALL")
VISITOR_HISTORY_UNION_SQL = POI_VISITORS_SQL
VISIT_DETECTION_BACKFILL_SQL = (
    f"WITH {sqlf.VISITS}, vr AS (SELECT p.brandid, f.fencetype, count(*) AS visits FROM visits v "
    "JOIN pois p ON v.poi = p.poiid JOIN (VALUES ('instore'), ('onlot')) f(fencetype) "
    "ON (f.fencetype = 'instore' AND v.instore = 1) OR (f.fencetype = 'onlot' AND v.onlot = 1) GROUP BY ALL), "
    "br AS (SELECT brandid, fencetype, count(*) AS visitors FROM bv GROUP BY ALL) "
    "SELECT br.brandid, br.fencetype, br.visitors, vr.visits FROM br JOIN vr "
    "ON br.brandid IS NOT DISTINCT FROM vr.brandid AND br.fencetype = vr.fencetype")

STORE_VISIT_SESSIONS_SQL = f"""
WITH {sqlf.VISITS}, p AS (SELECT poi, uid, r_timestamp AS t, max(instore) AS instore FROM visits
    WHERE uid IS NOT NULL AND r_timestamp IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts FROM p WINDOW w AS (PARTITION BY poi, uid ORDER BY t)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY poi, uid ORDER BY t) AS visit FROM g)
SELECT poi, uid, min(t) AS arrival_ms, max(t) AS departure_ms, max(t) - min(t) AS dwell_ms, count(*) AS pings, max(instore) AS instore
FROM n GROUP BY poi, uid, visit"""
BRAND_CROSS_VISITS_SQL = f"""
WITH {sqlf.VISITS}, b AS (SELECT DISTINCT brandid, uid FROM bv WHERE brandid IS NOT NULL AND uid IS NOT NULL),
v AS (SELECT brandid, count(*) AS n FROM b GROUP BY brandid),
c AS (SELECT x.brandid AS brand_a, y.brandid AS brand_b, count(*) AS common FROM b x JOIN b y ON x.uid = y.uid AND x.brandid < y.brandid GROUP BY ALL)
SELECT brand_a, brand_b, common, va.n AS visitors_a, vb.n AS visitors_b,
    CAST(common AS DOUBLE) * (SELECT count(DISTINCT uid) FROM b) / (CAST(va.n AS DOUBLE) * vb.n) AS lift
FROM c JOIN v va ON va.brandid = brand_a JOIN v vb ON vb.brandid = brand_b"""

HISTORY_CHUNKS = (("2016-05-01", "2016-05-10"), ("2016-05-11", "2016-05-20"), ("2016-05-21", "2016-05-31"))


def poi_visits(spark: SparkSession, root: str, **place) -> DataFrame:
    """One row per trusted ping and containing store, written partitioned by cntry and dt."""
    return chains.visits(Workspace.open(spark, root, "poi_visits", **place)).select(*vis.VISIT_COLUMNS)


def poi_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of each store and fence type, written partitioned by fence type."""
    return chains.poi_visitors(Workspace.open(spark, root, "poi_visitors"))


def brand_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of each brand and fence type, written partitioned by fence type."""
    return chains.brand_visitors(Workspace.open(spark, root, "brand_visitors"))


def visitor_history_union(spark: SparkSession, root: str, chunks=HISTORY_CHUNKS) -> DataFrame:
    """Visitor sets computed per date chunk, combined without duplicates."""
    ws = Workspace.open(spark, root, "visitor_history_union")
    v = chains.visits(ws)
    pois = ws.table("pois")
    parts = [vis.poi_visitors(v.where(F.col("dt").between(F.lit(a).cast("date"), F.lit(b).cast("date"))), pois)
             for a, b in chunks]
    return vis.union_visitors(*parts)


def visit_detection_backfill(spark: SparkSession, root: str, **place) -> DataFrame:
    """End-to-end visit job: visits, store and brand visitor sets, and a brand summary.

    Also writes the report of hourly slices without source data.  At a
    place ``out``, a run with ``days`` replaces the visits of these days alone.
    """
    ws = Workspace.open(spark, root, "visit_detection_backfill", **place)
    chains.source_gaps(ws)
    return vis.brand_visit_summary(chains.visits(ws), chains.brand_visitors(ws), ws.table("pois"))


def poi_visit_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits and distinct visitors per store and fence type."""
    return vis.poi_visit_counts_daily(chains.visits(Workspace.open(spark, root, "poi_visit_counts_daily")))


def store_visit_sessions(spark: SparkSession, root: str, **place) -> DataFrame:
    """Visits with arrival, departure and length: true footfall and dwell time."""
    return vis.visit_sessions(chains.visits(Workspace.open(spark, root, "store_visit_sessions", **place)))


def brand_cross_visits(spark: SparkSession, root: str) -> DataFrame:
    """Which brands share store visitors, and how much more often than chance."""
    ws = Workspace.open(spark, root, "brand_cross_visits")
    return vis.brand_cross_visits(chains.brand_visitors(ws))
