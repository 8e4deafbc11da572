"""Jobs over pings and the block layer: lean requests and block activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.functions.calendar import week_days
from placelens.operators import activity as act
from placelens.operators import pings as pg
from placelens.operators import reports
from placelens.operators import spatial
from placelens.plans import chains
from placelens.plans.workspace import SNAPSHOT_WEEKS, SUPPLY_WEEK, Workspace
from placelens.sources import slices

from placelens.plans.sql import fragments as sqlf

# DuckDB statements of what the activity jobs return (tests compare the jobs with them).
BLOCK_HOURLY_COUNTS_SQL = f"WITH {sqlf.HOURLY} SELECT geoblkid, uid, dt, hour, reqcnt FROM hourly"
BLOCK_DAILY_ROLLUP_SQL = f"WITH {sqlf.HOURLY}, {sqlf.DAILY} SELECT * FROM daily"
BLOCK_WEEKLY_ROLLUP_SQL = f"WITH {sqlf.HOURLY}, {sqlf.DAILY}, {sqlf.WEEKLY} SELECT * FROM weekly"
BLOCK_SNAPSHOT_SQL = f"WITH {sqlf.ACTIVITY} SELECT * FROM snap"
BLOCK_STATS_SQL = f"WITH {sqlf.ACTIVITY} SELECT * FROM st"
WEEK_SUPPLY_SQL = f"WITH {sqlf.ACTIVITY} SELECT * FROM sup"
BLOCK_USER_LISTS_SQL = (f"WITH {sqlf.HOURLY}, {sqlf.DAILY} SELECT geoblkid, "
                        "coalesce(string_agg(uid, '|' ORDER BY uid COLLATE \"C\") FILTER (WHERE uid IS NOT NULL), '') "
                        "AS uids FROM daily WHERE dt = DATE '2016-05-10' GROUP BY geoblkid")
LEAN_REQUEST_BACKFILL_SQL = ("SELECT r_timestamp, pub_id, tsrc_id, latitude AS lat, longitude AS lon, uid, "
                             "is_repeated_user, too_freq_uid, cntry, dt, hour FROM pings "
                             "WHERE cntry = 'us' AND loc_score = 'tll'")
TRUSTED_PINGS_SQL = ("SELECT * FROM pings WHERE cntry = 'us' AND loc_score = 'tll' "
                     "AND is_repeated_user = true AND too_freq_uid = false")
BACKFILL_GAP_REPORT_SQL = ("SELECT 'us' AS cntry, CAST(d AS DATE) AS dt, CAST(h AS INTEGER) AS hour "
                           "FROM range(DATE '2016-05-01', DATE '2016-06-01', INTERVAL 1 DAY) t(d), range(24) u(h) "
                           "WHERE NOT EXISTS (SELECT 1 FROM pings WHERE cntry = 'us' AND pings.dt = CAST(d AS DATE) "
                           "AND pings.hour = h)")
LOCATE_FIRST_SQL = ("WITH pt AS MATERIALIZED (SELECT row_number() OVER () AS rid, request_id, latitude, longitude, "
                    "longitude AS px, latitude AS py FROM pings), " + sqlf.layer("block_shapes", "blk") + ", "
                    + sqlf.hits("pt", "blk", "bh") + " SELECT pt.request_id, pt.latitude, pt.longitude, "
                    "coalesce(min(bh.polygon_id), -1) AS polygon_id FROM pt LEFT JOIN bh USING (rid) "
                    "GROUP BY pt.rid, pt.request_id, pt.latitude, pt.longitude")
CONFIDENCE_BANDS_SQL = ("SELECT request_id, sl_adjusted_confidence, CASE WHEN sl_adjusted_confidence > 94 "
                        "THEN '95+' WHEN sl_adjusted_confidence = 94 THEN '94' WHEN sl_adjusted_confidence = 93 "
                        "THEN '93' WHEN sl_adjusted_confidence < 93 THEN '92-' END AS band FROM pings")
BLOCK_ACTIVITY_BACKFILL_SQL = BLOCK_STATS_SQL
SAMPLE_ROWS_SQL = ("SELECT r_timestamp, latitude AS lat, longitude AS lon, uid, dt, hour FROM pings "
                   "WHERE cntry = 'us' AND loc_score = 'tll' ORDER BY dt ASC NULLS FIRST, hour ASC NULLS FIRST, "
                   "r_timestamp ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST, uid ASC NULLS FIRST "
                   "LIMIT 10")
POLYGON_CELLS_SQL = ("WITH b AS (SELECT polygon_id, min(list_min([v.lon for v in flatten(rings)])) AS x0, "
                     "max(list_max([v.lon for v in flatten(rings)])) AS x1, "
                     "min(list_min([v.lat for v in flatten(rings)])) AS y0, "
                     "max(list_max([v.lat for v in flatten(rings)])) AS y1 FROM block_shapes GROUP BY polygon_id) "
                     "SELECT DISTINCT polygon_id, cx, cy FROM b, "
                     "range(CAST(floor(x0 * 64) AS BIGINT), CAST(floor(x1 * 64) AS BIGINT) + 1) t(cx), "
                     "range(CAST(floor(y0 * 64) AS BIGINT), CAST(floor(y1 * 64) AS BIGINT) + 1) u(cy)")
LOCATE_ALL_SQL = ("WITH pt AS MATERIALIZED (SELECT row_number() OVER () AS rid, request_id, latitude, longitude, "
                  "longitude AS px, latitude AS py FROM pings), " + sqlf.layer("fence_shapes", "fz") + ", "
                  + sqlf.hits("pt", "fz", "fh") + " SELECT pt.request_id, pt.latitude, pt.longitude, "
                  "coalesce(list_sort(list_distinct(list(fh.polygon_id) FILTER (WHERE fh.polygon_id IS NOT NULL))), "
                  "[]) AS polygon_ids FROM pt LEFT JOIN fh USING (rid) "
                  "GROUP BY pt.rid, pt.request_id, pt.latitude, pt.longitude")

REQUEST_CLEANUP_SQL = """
WITH d AS (SELECT request_id, dt, hour, latitude, longitude, coalesce(latitude IS NOT NULL AND longitude IS NOT NULL
        AND NOT (latitude = 0 AND longitude = 0), false) AS ok FROM pings),
r AS (SELECT request_id, count(*) AS deliveries, bool_or(ok) AS clean FROM d GROUP BY request_id)
SELECT request_id, r.deliveries, CASE WHEN clean THEN 'clean' ELSE 'quarantined' END AS status,
    min((dt, hour)) FILTER (WHERE ok = clean)[1] AS dt, min((dt, hour)) FILTER (WHERE ok = clean)[2] AS hour,
    arg_min({'y': latitude, 'x': longitude}, (dt, hour)) FILTER (WHERE ok = clean)['y'] AS latitude,
    arg_min({'y': latitude, 'x': longitude}, (dt, hour)) FILTER (WHERE ok = clean)['x'] AS longitude
FROM d JOIN r USING (request_id) GROUP BY ALL"""

LOCATION_QUALITY_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT pub_id, uid, r_timestamp AS t, latitude AS y, longitude AS x FROM pings WHERE too_freq_uid = false AND uid IS NOT NULL
    AND r_timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
m AS (SELECT uid, t, list({'x': x, 'y': y}) AS spots FROM p GROUP BY ALL),
n AS (SELECT uid, t, lag(t) OVER w AS t0, lag(spots) OVER w AS s0, lead(t) OVER w AS t1, lead(spots) OVER w AS s1 FROM m WINDOW w AS (PARTITION BY uid ORDER BY t)),
j AS (SELECT pub_id, t0 IS NOT NULL AND t1 IS NOT NULL AS known,
    [2 * 6371.0 * asin(least(1.0, sqrt(sin(radians(s.y - y) / 2) ** 2 + cos(radians(y)) * cos(radians(s.y)) * sin(radians(s.x - x) / 2) ** 2))) / ((t - t0) / 3600000.0) FOR s IN s0] AS v0,
    [2 * 6371.0 * asin(least(1.0, sqrt(sin(radians(s.y - y) / 2) ** 2 + cos(radians(y)) * cos(radians(s.y)) * sin(radians(s.x - x) / 2) ** 2))) / ((t1 - t) / 3600000.0) FOR s IN s1] AS v1
    FROM p JOIN n USING (uid, t))
SELECT pub_id, count(*) AS pings, count(*) FILTER (WHERE known) AS judged,
    count(*) FILTER (WHERE known AND list_min(v0) > 1000 AND list_min(v1) > 1000) AS implausible,
    count(*) FILTER (WHERE known AND list_min(v0) > 1000 AND list_min(v1) > 1000) / nullif(count(*) FILTER (WHERE known), 0) AS share FROM j GROUP BY pub_id"""


def trusted_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings that visit detection trusts, all columns."""
    return pg.trusted_pings(Workspace.open(spark, root, "trusted_pings").table("pings"))


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each ping's location-confidence band."""
    return pg.confidence_bands(Workspace.open(spark, root, "confidence_bands").table("pings"))


def lean_request_backfill(spark: SparkSession, root: str, country: str = chains.COUNTRY, **place) -> DataFrame:
    """Rebuild the lean request table for one country over all dates present, or over ``days``.

    Written in slices by cntry, dt and hour.  ``place`` is what ``Workspace.open`` takes: with
    ``out``, a run replaces the slices of its dates in the table kept there.
    """
    ws = Workspace.open(spark, root, "lean_request_backfill", hour_slices=True, **place)
    chains.source_gaps(ws, country)
    return chains.lean(ws, country)


def backfill_gap_report(spark: SparkSession, root: str, country: str = chains.COUNTRY,
                        start: str = "2016-05-01", end: str = "2016-05-31") -> DataFrame:
    """Hourly slices of the requested range without source rows for the country."""
    ws = Workspace.open(spark, root, "backfill_gap_report")
    return slices.missing_slices(ws.table("pings"), start, end, country)


def sample_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A bounded, ordered extract of the lean request table for inspection."""
    ws = Workspace.open(spark, root, "sample_rows")
    return reports.sample_rows(pg.lean_requests(ws.table("pings"), chains.COUNTRY), n, ["dt", "hour", "r_timestamp", "lat", "lon", "uid"],
                               ["r_timestamp", "lat", "lon", "uid", "dt", "hour"])


def polygon_cells(spark: SparkSession, root: str, cells_per_degree: int = 64) -> DataFrame:
    """Grid-cell join keys of the block layer (1/64 degree cells)."""
    ws = Workspace.open(spark, root, "polygon_cells")
    return spatial.polygon_cells(ws.table("block_shapes"), cells_per_degree)


def locate_first(spark: SparkSession, root: str) -> DataFrame:
    """Every ping tagged with its lowest containing block, or -1."""
    ws = Workspace.open(spark, root, "locate_first")
    pts = ws.table("pings").select("request_id", "latitude", "longitude")
    return spatial.locate_first(pts, ws.table("block_shapes"), out="polygon_id",
                                cells_per_degree=act.BLOCK_CELLS_PER_DEGREE)


def locate_all(spark: SparkSession, root: str, limit: int = 10000) -> DataFrame:
    """Every ping tagged with all containing store fences (ascending, at most ``limit``)."""
    ws = Workspace.open(spark, root, "locate_all")
    pts = ws.table("pings").select("request_id", "latitude", "longitude")
    return spatial.locate_all(pts, ws.table("fence_shapes"), out="polygon_ids", limit=limit)


def block_hourly_counts(spark: SparkSession, root: str, **place) -> DataFrame:
    """Requests per block, device and hour, written partitioned by dt and hour."""
    return chains.hourly(Workspace.open(spark, root, "block_hourly_counts", hour_slices=True, **place)).select(
        "geoblkid", "uid", "dt", "hour", "reqcnt")


def block_daily_rollup(spark: SparkSession, root: str, **place) -> DataFrame:
    """Hourly counts rolled up to days, with active hours; written partitioned by dt."""
    return chains.daily(Workspace.open(spark, root, "block_daily_rollup", **place)).select(
        "geoblkid", "uid", "dt", "reqcnt", "hourcnt")


def block_weekly_rollup(spark: SparkSession, root: str, **place) -> DataFrame:
    """Daily counts rolled up to Tuesday-to-Monday weeks; written partitioned by week code."""
    return chains.weekly(Workspace.open(spark, root, "block_weekly_rollup", **place))


def block_snapshot(spark: SparkSession, root: str, **place) -> DataFrame:
    """Each device's block activity summed over an inclusive week-code range."""
    return chains.snapshot(Workspace.open(spark, root, "block_snapshot", **place))


def block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Devices and requests per block over the snapshot (the audience ``u``)."""
    return chains.block_stats(Workspace.open(spark, root, "block_stats"))


def week_supply(spark: SparkSession, root: str, week: str = SUPPLY_WEEK) -> DataFrame:
    """Devices and requests per block in one week."""
    return chains.supply(Workspace.open(spark, root, "week_supply", supply_week=week).within(*week_days(week)))


def block_user_lists(spark: SparkSession, root: str, day: str = "2016-05-10") -> DataFrame:
    """Each block's devices on one day as one pipe-joined list."""
    return act.block_user_lists(chains.daily(Workspace.open(spark, root, "block_user_lists").within(day, day)), day)


def block_activity_backfill(spark: SparkSession, root: str, **place) -> DataFrame:
    """End-to-end activity job: lean, hourly, daily, weekly, snapshot and block totals.

    Also writes the report of hourly slices without source data.  At a
    place ``out``, a second run leaves equal tables.
    """
    ws = Workspace.open(spark, root, "block_activity_backfill", hour_slices=True, **place)
    chains.source_gaps(ws)
    chains.lean(ws)
    return chains.block_stats(ws)


def block_stats_approx(spark: SparkSession, root: str, first_week: str = SNAPSHOT_WEEKS[0],
                       last_week: str = SNAPSHOT_WEEKS[1]) -> DataFrame:
    """Approximate distinct devices and exact requests per block, from weekly rows."""
    ws = Workspace.open(spark, root, "block_stats_approx")
    return act.block_stats_approx(chains.weekly(ws), first_week, last_week)


def align_audiences(spark: SparkSession, root: str, day: str = "2016-05-10") -> DataFrame:
    """Each block's audience accumulated before ``day`` paired with that day's devices.

    One row per block present on either side: accumulated, day, returning
    and new device counts.
    """
    ws = Workspace.open(spark, root, "align_audiences").within("0001-01-01", day)
    d = chains.daily(ws)
    return act.align_audiences(act.accumulated_audience(d, day), d, day)


def request_cleanup(spark: SparkSession, root: str, **place) -> DataFrame:
    """Merge repeated and retried deliveries into one row per request, and set unlocated requests aside.

    The requests are written with all their ping columns, sliced by status, dt and hour, so the
    quarantined ones lie apart from the clean ones.
    """
    ws = Workspace.open(spark, root, "request_cleanup", **place)
    merged = ws.save(pg.merge_deliveries(ws.table("pings")), "requests", ["status", "dt", "hour"])
    return merged.select("request_id", "dt", "hour", "latitude", "longitude", "deliveries", "status")


def location_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publishers that report positions which a device could not have travelled to and from in time."""
    return pg.location_audit(Workspace.open(spark, root, "location_quality_audit").table("pings"))
