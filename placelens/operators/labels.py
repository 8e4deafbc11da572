"""Residential labelling of blocks from day and night activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.calendar import to_local, utc_slice_instant
from placelens.operators.spatial import locate_first

NIGHT_HOURS = [22, 23, 0, 1, 2, 3, 4, 5]
WORK_HOURS = [9, 10, 11, 12, 13, 14, 15, 16]


def block_centroids(blocks: DataFrame) -> DataFrame:
    """Mean outer-ring vertex (closing vertex excluded) of each block id's parts."""
    outer = F.get(F.col("rings"), 0)
    body = F.slice(outer, 1, F.greatest(F.size(outer) - 1, F.lit(1)))
    return (blocks.select("polygon_id",
                          F.aggregate(body, F.lit(0.0), lambda a, p: a + p["lon"]) / F.size(body),
                          F.aggregate(body, F.lit(0.0), lambda a, p: a + p["lat"]) / F.size(body))
            .toDF("geoblkid", "lon", "lat")
            .groupBy("geoblkid").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")))


def residential_block_labels(hourly: DataFrame, blocks: DataFrame, landuse: DataFrame,
                             zone: str = "America/Chicago", min_devices: int = 5,
                             night_share: float = 0.5) -> DataFrame:
    """Label blocks residential when devices are seen there mostly at night.

    Hours are local to ``zone``.  Night is 22:00-06:00 every day; working
    hours are 09:00-17:00 on weekdays.  A block with at least
    ``min_devices`` devices in those windows is residential when its night
    devices make up at least ``night_share`` of night plus working-hour
    devices.  The land-use category under the block's centroid is attached
    (lower-cased, trimmed) so the label can be checked against the map.
    """
    local = to_local(utc_slice_instant(F.col("dt"), F.col("hour")), F.lit(zone))
    h = hourly.select("geoblkid", "uid", "reqcnt", F.hour(local).alias("lh"),
                      F.dayofweek(F.to_date(local)).alias("dow"))
    night = F.col("lh").isin(*NIGHT_HOURS)
    work = F.col("lh").isin(*WORK_HOURS) & F.col("dow").between(2, 6)
    win = h.select("geoblkid", "uid", "reqcnt",
                   F.when(night, "night").when(work, "day").alias("w")).where(F.col("w").isNotNull())
    per = (win.groupBy("geoblkid", "w")
           .agg(F.sum("reqcnt").alias("req"), F.count_distinct("uid").alias("dev")))
    wide = (per.groupBy("geoblkid")
            .agg(F.sum(F.when(F.col("w") == "night", F.col("req"))).alias("night_reqcnt"),
                 F.sum(F.when(F.col("w") == "day", F.col("req"))).alias("day_reqcnt"),
                 F.sum(F.when(F.col("w") == "night", F.col("dev"))).alias("night_uidcnt"),
                 F.sum(F.when(F.col("w") == "day", F.col("dev"))).alias("day_uidcnt"))
            .na.fill(0, ["night_reqcnt", "day_reqcnt", "night_uidcnt", "day_uidcnt"]))
    total = F.col("night_uidcnt") + F.col("day_uidcnt")
    share = F.try_divide(F.col("night_uidcnt").cast("double"), total)
    labelled = wide.select("*", share.alias("night_share"),
                           ((total >= min_devices) & (share >= night_share)).alias("residential"))
    cats = locate_first(block_centroids(blocks), landuse, lon="lon", lat="lat", out="_area",
                        cells_per_degree=64, payload=("cat",))
    return (labelled.join(cats.select("geoblkid", F.lower(F.trim("cat")).alias("landuse_cat")),
                          "geoblkid", "left"))
