"""Ad-response jobs: from the three ad logs to response by land use and local hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import response as resp
from placelens.plans import chains
from placelens.plans.workspace import Workspace
from placelens.sources.slices import scan_slice

from placelens.plans.sql import fragments as sqlf

# DuckDB statements of what the ad-response jobs return.
IMPRESSION_FACTS_SQL = f"WITH {sqlf.RESPONSE} SELECT * FROM facts"
LANDUSE_TAGGING_SQL = f"WITH {sqlf.RESPONSE} SELECT * FROM tagged"
LANDUSE_RESPONSE_SQL = (f"WITH {sqlf.RESPONSE} SELECT country, local_hour AS hour, cat, count(*) AS imps, "
                        "avg(ctr) AS ctr, avg(sar) AS sar FROM tagged GROUP BY ALL")
IMPRESSIONS_SQL = f"WITH {sqlf.RESPONSE} SELECT * FROM imp"
AD_METRICS_SQL = f"WITH {sqlf.RESPONSE} SELECT * FROM met"
LOCATED_REQUESTS_SQL = (f"WITH {sqlf.RESPONSE} SELECT request_id, latitude, longitude, zipcode, prod_type, "
                        "country, dt FROM (SELECT header.request_id AS request_id, sl_location.location.latitude "
                        "AS latitude, sl_location.location.longitude AS longitude, sl_location.location.zip AS "
                        "zipcode, prod_type, country, dt FROM ad_requests WHERE country = 'us' AND fill = 'fill' "
                        "AND location_score = '95+' AND sl_location IS NOT NULL "
                        "AND sl_location.location IS NOT NULL)")
ATTACH_TIMEZONE_SQL = f"WITH {sqlf.RESPONSE} SELECT * FROM zoned"
LOCAL_TIME_SQL = (f"WITH {sqlf.RESPONSE} SELECT request_id, ctr, sar, country, dt, hour, timezone, "
                  "CAST(lts AS DATE) AS local_dt, hour(lts) AS local_hour FROM lt")
UNUSABLE_ZONES_SQL = ("SELECT zipcode, timezone FROM zip_zones WHERE timezone IS NULL "
                      "OR timezone NOT IN (SELECT name FROM pg_timezone_names())")

CTR_CALIBRATION_SQL = """
WITH u AS (SELECT country, header.request_id AS request_id,
        max(CASE WHEN action_type = 'CLICK' THEN 1 ELSE 0 END) AS clicked
    FROM ad_tracking WHERE header.request_id IS NOT NULL GROUP BY ALL HAVING bool_or(action_type = 'AD_IMPRESSION')),
d AS (SELECT country, header.request_id AS request_id, """ + sqlf.CTR + """ AS ctr FROM ad_details),
p AS (SELECT country, request_id, avg(ctr) AS p FROM d GROUP BY ALL HAVING avg(ctr) IS NOT NULL),
r AS (SELECT u.*, p.p, CASE WHEN p.p IS NOT NULL THEN CAST(ceil(10.0 * count(p.p) OVER (PARTITION BY country ORDER BY p.p)
        / count(p.p) OVER (PARTITION BY country)) AS INTEGER) END AS decile FROM u LEFT JOIN p USING (country, request_id))
SELECT country, decile, count(*) AS imps, sum(clicked) AS clicks, avg(p) AS predicted, sum(clicked) / count(*) AS observed
FROM r GROUP BY ALL"""

LOGS = ("ad_tracking", "ad_details", "ad_requests")


def impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions of one country with the request id lifted out."""
    return resp.impressions(Workspace.open(spark, root, "impressions").table("ad_tracking"))


def ad_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-request ctr and sar parsed from the model-output JSON."""
    return resp.ad_metrics(Workspace.open(spark, root, "ad_metrics").table("ad_details"))


def located_requests(spark: SparkSession, root: str) -> DataFrame:
    """Filled, high-confidence requests flattened to coordinates and zip."""
    return resp.located_requests(Workspace.open(spark, root, "located_requests").table("ad_requests"))


def impression_facts(spark: SparkSession, root: str) -> DataFrame:
    """Impressions joined to their metrics and located request."""
    return chains.facts(Workspace.open(spark, root, "impression_facts"))


def attach_timezone(spark: SparkSession, root: str) -> DataFrame:
    """Facts with their zip code's time zone; unusable zones are reported and dropped."""
    ws = Workspace.open(spark, root, "attach_timezone")
    ws.save(resp.unusable_zones(ws.table("zip_zones")), "unusable_zones")
    return chains.zoned(ws)


def local_time(spark: SparkSession, root: str) -> DataFrame:
    """Facts with their local date and hour."""
    return chains.localized(Workspace.open(spark, root, "local_time")).select(
        "request_id", "ctr", "sar", "country", "dt", "hour", "timezone", "local_dt", "local_hour")


def landuse_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Localised impressions tagged with their land-use category, written by country and UTC day."""
    return chains.tagged(Workspace.open(spark, root, "landuse_tagging"))


def _log_slices(ws: Workspace, country: str) -> DataFrame:
    """The hourly slices (log, dt, hour) of the three ad logs, each log scanned once."""
    found = [ws.table(name).where(F.col("country") == country).select("dt", "hour").distinct().withColumn("log", F.lit(name)) for name in LOGS]
    return ws.save(reduce(DataFrame.unionByName, found), "log_slices")


def log_gaps(found: DataFrame) -> DataFrame:
    """Hourly slices that some ad logs have and others lack: ``dt``, ``hour`` and the ``missing`` logs."""
    there = found.groupBy("dt", "hour").agg(F.collect_set("log").alias("logs"))
    missing = F.array_except(F.array(*map(F.lit, LOGS)), "logs")
    return there.where(F.size("logs") < len(LOGS)).select("dt", "hour", F.array_sort(missing).alias("missing"))


def landuse_response(spark: SparkSession, root: str, country: str = chains.COUNTRY, **place) -> DataFrame:
    """Ad response by land use and local hour, end to end from the three logs.

    The hourly slices of the logs are checked first, and those that some log lacks are
    reported in the table ``log_gaps``.  A day runs when every log has rows for it.  Tagged
    impressions are written per country and UTC day, with partial sums per day next to them,
    and the summary is rebuilt from these.  At a place ``out``, a run replaces its own ``days``.
    """
    ws = Workspace.open(spark, root, "landuse_response", **place)
    found = _log_slices(ws, country)
    ws.save(log_gaps(found), "log_gaps")
    days = found if ws.days is None else scan_slice(found, start=ws.days[0], end=ws.days[1])
    ready = days.groupBy("dt").agg(F.count_distinct("log").alias("logs")).where(F.col("logs") == len(LOGS)).select("dt")
    loc = chains.localized(ws, country).join(ready, "dt", "left_semi")
    tagged = ws.save(resp.landuse_tagging(loc, ws.table("landuse_shapes")), "tagged_impressions",
                     ["country", "dt"], by_day=True)
    partials = ws.save(resp.landuse_partials(tagged), "response_partials", ["country", "dt"])
    return ws.save(resp.response_from_partials(partials), "landuse_response")


def unusable_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zip codes whose time zone is null or not a valid zone id: what the zone lookup drops."""
    return resp.unusable_zones(Workspace.open(spark, root, "unusable_zones").table("zip_zones"))


def ctr_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed click rate, by country and decile of the prediction."""
    ws = Workspace.open(spark, root, "ctr_calibration")
    units = ws.save(resp.predicted_clicks(ws.table("ad_tracking"), ws.table("ad_details")), "predicted_clicks")
    return resp.ctr_calibration(units)
