"""Store-visit detection and visitor sets.

A store owns up to two fences in one polygon layer: id ``p`` is its
in-store fence and ``p + 1,000,000,000`` its on-lot fence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.spatial import locate_all

ONLOT_OFFSET = 1_000_000_000
FENCE_CELLS_PER_DEGREE = 512
SESSION_GAP_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
VISIT_COLUMNS = ["request_id", "r_timestamp", "hour", "pub_id", "tsrc_id", "lat", "lon", "poi",
                 "instore", "onlot", "uid", "uid_type", "uid_hash_type", "user_ip", "sp_user_age",
                 "sp_user_gender", "age", "gender", "cntry", "dt"]


def fence_store(fence_id: Column) -> Column:
    """Store id of a fence id."""
    return F.when(fence_id >= ONLOT_OFFSET, fence_id - ONLOT_OFFSET).otherwise(fence_id)


def poi_visits(trusted: DataFrame, fences: DataFrame,
               cells_per_degree: int = FENCE_CELLS_PER_DEGREE) -> DataFrame:
    """One row per trusted ping and store with a fence containing the ping.

    ``instore``/``onlot`` are 1 when that store's in-store/on-lot fence
    contains the ping.  Pings in no fence give no row; repeated pings give
    repeated rows.  The fence layer is joined on grid cells (broadcast after
    a size check), so the ping table is never shuffled here.
    """
    located = locate_all(trusted, fences, lon="longitude", lat="latitude", out="_fences",
                         limit=None, cells_per_degree=cells_per_degree)
    ids = F.col("_fences")
    stores = F.array_distinct(F.transform(ids, fence_store))
    exploded = (located.where(F.size(ids) > 0)
                .select("*", F.explode(stores).alias("poi")))
    return exploded.select(
        "request_id", "r_timestamp", "hour", "pub_id", "tsrc_id",
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "poi",
        F.array_contains(ids, F.col("poi")).cast("int").alias("instore"),
        F.array_contains(ids, F.col("poi") + ONLOT_OFFSET).cast("int").alias("onlot"),
        "uid", "uid_type", "uid_hash_type", "user_ip", "sp_user_age", "sp_user_gender",
        "age", "gender", "cntry", "dt")


def _fence_types() -> Column:
    kinds = F.array(F.when(F.col("instore") == 1, F.lit("instore")),
                    F.when(F.col("onlot") == 1, F.lit("onlot")))
    return F.explode(F.filter(kinds, lambda k: k.isNotNull()))


def visits_by_fence(visits: DataFrame, *cols: str) -> DataFrame:
    """Unpivot the fence flags: one row per visit row and set flag, with ``fencetype``."""
    return visits.select(*cols, _fence_types().alias("fencetype"))


def poi_visitors(visits: DataFrame, pois: DataFrame, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Distinct (brandid, poiid, uid, fencetype) over the visit history.

    ``start``/``end`` optionally bound the visit dates (inclusive).  Visits
    are first reduced to distinct (store, device, fence type) so the catalog
    join sees each visitor once; stores missing from the catalog drop.  A
    null brand and a null device id each count as one value.
    """
    if start is not None:
        visits = visits.where(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        visits = visits.where(F.col("dt") <= F.lit(end).cast("date"))
    visitors = visits_by_fence(visits, "poi", "uid").distinct()
    return (visitors.join(pois.select(F.col("poiid").alias("poi"), "brandid"), "poi")
            .select("brandid", F.col("poi").alias("poiid"), "uid", "fencetype"))


def brand_visitors(poi_visitors_df: DataFrame) -> DataFrame:
    """Distinct (brandid, uid, fencetype)."""
    return poi_visitors_df.select("brandid", "uid", "fencetype").distinct()


def union_visitors(*periods: DataFrame) -> DataFrame:
    """Visitor sets of several periods combined without duplicates."""
    return reduce(lambda a, b: a.unionByName(b), periods).distinct()


def poi_visit_counts_daily(visits: DataFrame) -> DataFrame:
    """Per (store, fence type, date): visit rows and distinct non-null devices."""
    return (visits_by_fence(visits, "poi", "dt", "uid")
            .groupBy("poi", "fencetype", "dt")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("uid").alias("visitors"))
            .select("poi", "fencetype", "dt", "visits", "visitors"))


def brand_visit_summary(visits: DataFrame, brand_visitors_df: DataFrame,
                        pois: DataFrame) -> DataFrame:
    """Per (brandid, fencetype): brand visitors and visit rows with that flag set.

    Visits count only for catalogued stores; a null brand is one group.
    """
    visit_rows = (visits_by_fence(visits, "poi")
                  .groupBy("poi", "fencetype").agg(F.count(F.lit(1)).alias("n"))
                  .join(pois.select(F.col("poiid").alias("poi"), "brandid"), "poi")
                  .groupBy("brandid", "fencetype").agg(F.sum("n").alias("visits")))
    visitor_rows = (brand_visitors_df.groupBy("brandid", "fencetype")
                    .agg(F.count(F.lit(1)).alias("visitors")))
    cond = ((visitor_rows["brandid"].eqNullSafe(visit_rows["brandid"]))
            & (visitor_rows["fencetype"] == visit_rows["fencetype"]))
    return (visitor_rows.join(visit_rows, cond, "full")
            .select(F.coalesce(visitor_rows["brandid"], visit_rows["brandid"]).alias("brandid"),
                    F.coalesce(visitor_rows["fencetype"], visit_rows["fencetype"]).alias("fencetype"),
                    F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
                    F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits")))


def visit_sessions(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join a device's successive pings at a store into visits with arrival, departure and length.

    A ping more than ``gap_ms`` after the one before it starts a new visit, whichever
    slice or day it arrived in.  Rows without device or time drop; repeated rows
    change nothing.  Pings are first joined within each day and then the day's
    visits across days, so a store's busy device is spread over tasks by day, and
    what meets in one task grows with the length of the history, not with the traffic.
    """
    pings = (visits.where(F.col("uid").isNotNull() & F.col("r_timestamp").isNotNull())
             .groupBy("poi", "uid", F.col("r_timestamp").alias("arrival_ms"))
             .agg(F.max("instore").alias("instore"))
             .withColumns({"departure_ms": F.col("arrival_ms"), "pings": F.lit(1).cast("long")}))

    def joined(parts: DataFrame, *within: Column) -> DataFrame:
        order = Window.partitionBy("poi", "uid", *within).orderBy("arrival_ms")
        starts = F.coalesce(F.col("arrival_ms") - F.lag("departure_ms").over(order) > gap_ms, F.lit(True))
        return (parts.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(order))
                .groupBy("poi", "uid", *within, "_visit")
                .agg(F.min("arrival_ms").alias("arrival_ms"), F.max("departure_ms").alias("departure_ms"),
                     F.sum("pings").alias("pings"), F.max("instore").alias("instore")))

    day = F.floor(F.col("arrival_ms") / DAY_MS)
    return joined(joined(pings.withColumn("_day", day), F.col("_day"))).select(
        "poi", "uid", "arrival_ms", "departure_ms", (F.col("departure_ms") - F.col("arrival_ms")).alias("dwell_ms"), "pings", "instore")


def first_visits(visits: DataFrame, pois: DataFrame) -> DataFrame:
    """The visitors of ``poi_visitors`` with ``first_dt``, the day they first came.

    Visitors up to any day are those whose first day isn't later.
    """
    firsts = visits_by_fence(visits, "poi", "uid", "dt").groupBy("poi", "uid", "fencetype").agg(F.min("dt").alias("first_dt"))
    return (firsts.join(pois.select(F.col("poiid").alias("poi"), "brandid"), "poi")
            .select("brandid", F.col("poi").alias("poiid"), "uid", "fencetype", "first_dt"))


def brand_cross_visits(brand_visitors_df: DataFrame) -> DataFrame:
    """Pairs of brands with common visitors, and their overlap relative to chance (``lift``).

    Devices are first reduced to their set of brands and equal sets are
    counted, so pairs are made once per distinct set and not per device.  A set
    can't be larger than the number of brands.  Null brands and devices drop.
    """
    sets = (brand_visitors_df.where(F.col("brandid").isNotNull() & F.col("uid").isNotNull())
            .groupBy("uid").agg(F.array_sort(F.collect_set("brandid")).alias("brands"))
            .groupBy("brands").agg(F.count("*").alias("n")))
    devices = sets.agg(F.sum("n")).scalar()
    each = sets.select(F.explode("brands").alias("brand"), "n").groupBy("brand").agg(F.sum("n").alias("visitors"))
    later = F.col("brands")
    common = (sets.select("brands", "n", F.posexplode("brands").alias("i", "brand_a"))
              .select("brand_a", "n", F.explode(F.slice(later, F.col("i") + 2, F.size(later))).alias("brand_b"))
              .groupBy("brand_a", "brand_b").agg(F.sum("n").alias("common")))
    return (common.join(each.toDF("brand_a", "visitors_a"), "brand_a").join(each.toDF("brand_b", "visitors_b"), "brand_b")
            .select("brand_a", "brand_b", "common", "visitors_a", "visitors_b",
                    (F.col("common").cast("double") * devices / (F.col("visitors_a").cast("double") * F.col("visitors_b"))).alias("lift")))
