"""Where devices live, and where a store's customers come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.calendar import to_local, utc_slice_instant
from placelens.operators.labels import NIGHT_HOURS

ZONE = "America/Chicago"


def home_blocks(hourly: DataFrame, zone: str = ZONE) -> DataFrame:
    """The home of each device: the block where it was seen on the most nights.

    Nights are local dates in ``zone`` with a ping between 22:00 and 06:00, whatever
    the number of pings; ties go to the lowest block.  Null devices, and devices
    never seen at night, have no home.
    """
    local = to_local(utc_slice_instant(F.col("dt"), F.col("hour")), F.lit(zone))
    nights = (hourly.where(F.col("uid").isNotNull() & F.hour(local).isin(*NIGHT_HOURS))
              .select("uid", "geoblkid", F.to_date(local).alias("night")).distinct()
              .groupBy("uid", "geoblkid").agg(F.count("*").alias("nights")))
    best = F.min(F.struct((-F.col("nights")).alias("fewest"), "geoblkid"))
    return nights.groupBy("uid").agg(best.alias("home")).select("uid", "home.geoblkid")


def store_trade_areas(loyal: DataFrame, homes: DataFrame) -> DataFrame:
    """The home blocks of each store's visitors.

    ``share`` is the block's part of the store's visitors that have a home, ``penetration``
    the store's part of the block's residents.  A device has one home, so the join
    keeps at most one row per store and visitor.
    """
    areas = (loyal.where(F.col("uid").isNotNull()).select("poiid", "uid").distinct().join(homes, "uid")
             .groupBy("poiid", "geoblkid").agg(F.count("*").alias("visitors")))
    residents = homes.groupBy("geoblkid").agg(F.count("*").alias("_residents"))
    of_store = F.sum("visitors").over(Window.partitionBy("poiid"))
    return (areas.withColumn("share", F.col("visitors") / of_store).join(residents, "geoblkid")
            .select("poiid", "geoblkid", "visitors", "share", (F.col("visitors") / F.col("_residents")).alias("penetration")))
