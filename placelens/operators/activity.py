"""Device activity by map block and time.

The chain is hourly -> daily -> weekly -> multi-week snapshot -> per-block
totals.  Every step is a grouped aggregation whose partial (map-side)
aggregation collapses a hot device or block to one row per task before the
shuffle, so a device holding a large share of the traffic does not
concentrate data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.calendar import weekcode
from placelens.operators.pings import countable_pings
from placelens.operators.spatial import locate_first

BLOCK_CELLS_PER_DEGREE = 256


def block_user_hourly(lean: DataFrame, blocks: DataFrame,
                      cells_per_degree: int = BLOCK_CELLS_PER_DEGREE) -> DataFrame:
    """Requests per (block, device, date, hour) from lean pings.

    Drops too-frequent devices, tags each ping with the lowest containing
    block and drops pings in no block.  Repeated rows count each time and a
    null device id forms its own group.
    """
    located = locate_first(countable_pings(lean).select("lat", "lon", "uid", "dt", "hour"),
                           blocks, lon="lon", lat="lat", out="geoblkid",
                           cells_per_degree=cells_per_degree)
    return (located.where(F.col("geoblkid") >= 0)
            .groupBy("geoblkid", "uid", "dt", "hour")
            .agg(F.count(F.lit(1)).alias("reqcnt")))


def block_user_daily(hourly: DataFrame) -> DataFrame:
    """Per (block, device, date): summed requests and the number of active hours.

    The hourly table holds one row per hour, so active hours are a row count
    (no distinct aggregation and no second shuffle).
    """
    return (hourly.groupBy("geoblkid", "uid", "dt")
            .agg(F.sum("reqcnt").alias("reqcnt"), F.count(F.lit(1)).alias("hourcnt")))


def block_user_weekly(daily: DataFrame) -> DataFrame:
    """Per (block, device, Tuesday-to-Monday week): summed requests and hours, active days.

    The daily table holds one row per day, so active days are a row count.
    """
    return (daily.withColumn("weekcode", weekcode(F.col("dt")))
            .groupBy("geoblkid", "uid", "weekcode")
            .agg(F.sum("reqcnt").alias("reqcnt"), F.sum("hourcnt").alias("hourcnt"),
                 F.count(F.lit(1)).alias("daycnt")))


def block_user_snapshot(weekly: DataFrame, first_week: str, last_week: str) -> DataFrame:
    """Per (block, device): sums over an inclusive range of week codes."""
    return (weekly.where(F.col("weekcode").between(first_week, last_week))
            .groupBy("geoblkid", "uid")
            .agg(F.sum("reqcnt").alias("reqcnt"), F.sum("hourcnt").alias("hourcnt"),
                 F.sum("daycnt").alias("daycnt")))


def block_stats(snapshot: DataFrame) -> DataFrame:
    """Devices (``uidcnt``) and requests per block; the block audience ``u``.

    The snapshot holds one row per device and block, so the device count is
    a row count; a null device id counts as one device.
    """
    return (snapshot.groupBy("geoblkid")
            .agg(F.count(F.lit(1)).alias("uidcnt"), F.sum("reqcnt").alias("reqcnt")))


def block_stats_approx(weekly: DataFrame, first_week: str, last_week: str,
                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices and exact requests per block over a week range.

    Counts straight from the weekly table with a HyperLogLog++ sketch, so
    the per-device snapshot (a shuffle on block and device) is never built.
    A null device id adds one.
    """
    return (weekly.where(F.col("weekcode").between(first_week, last_week))
            .groupBy("geoblkid")
            .agg((F.approx_count_distinct("uid", rsd)
                  + F.max(F.col("uid").isNull().cast("bigint"))).alias("uidcnt"),
                 F.sum("reqcnt").alias("reqcnt")))


def week_supply(weekly: DataFrame, week: str) -> DataFrame:
    """Devices and requests per block in one week: the supply reach is measured against."""
    return block_stats(weekly.where(F.col("weekcode") == week))


def block_user_lists(daily: DataFrame, day: str, sep: str = "|") -> DataFrame:
    """Each block's non-null devices on ``day``, sorted by code point and joined by ``sep``.

    The list of a block has no length cap; it is meant for export.
    """
    return (daily.where(F.col("dt") == F.lit(day).cast("date"))
            .groupBy("geoblkid")
            .agg(F.array_join(F.array_sort(F.collect_list("uid")), sep).alias("uids")))


def accumulated_audience(daily: DataFrame, before: str) -> DataFrame:
    """Distinct (block, device) pairs seen on any day before ``before`` (non-null devices)."""
    return (daily.where((F.col("dt") < F.lit(before).cast("date")) & F.col("uid").isNotNull())
            .select("geoblkid", "uid").distinct())


def align_audiences(history: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """Pair each block's accumulated audience with one day's devices.

    ``history`` holds distinct (block, device) pairs.  A full join on
    (block, device) keeps blocks and devices present on either side; per
    block it returns ``hist_uidcnt`` (accumulated devices), ``day_uidcnt``
    (devices seen on ``day``), ``returning_uidcnt`` (in both) and
    ``new_uidcnt`` (on ``day`` only).  Rows stay one per block however large
    its audience: no device list is ever gathered into one row.
    """
    today = (daily.where((F.col("dt") == F.lit(day).cast("date")) & F.col("uid").isNotNull())
             .select("geoblkid", "uid").distinct().withColumn("_d", F.lit(1)))
    past = history.select("geoblkid", "uid").withColumn("_h", F.lit(1))
    pairs = past.join(today, ["geoblkid", "uid"], "full")
    return (pairs.groupBy("geoblkid")
            .agg(F.count("_h").alias("hist_uidcnt"), F.count("_d").alias("day_uidcnt"),
                 F.count(F.when(F.col("_h").isNotNull() & F.col("_d").isNotNull(), 1)).alias("returning_uidcnt"),
                 F.count(F.when(F.col("_h").isNull(), 1)).alias("new_uidcnt")))
