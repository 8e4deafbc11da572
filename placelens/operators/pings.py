"""Row filters and projections on the raw ping table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.bands import confidence_band
from placelens.functions.geometry import distance_km

HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS

LEAN_COLUMNS = ["r_timestamp", "pub_id", "tsrc_id", "lat", "lon", "uid",
                "is_repeated_user", "too_freq_uid", "cntry", "dt", "hour"]


def lean_requests(requests: DataFrame, country: str = "us") -> DataFrame:
    """The lean request table: one country, ``loc_score`` exactly ``'tll'``.

    Keeps every matching row (no device filter, no deduplication) with the
    coordinates renamed to ``lat`` and ``lon`` and the slice keys
    ``cntry, dt, hour``.
    """
    return (requests
            .where((F.col("cntry") == country) & (F.col("loc_score") == "tll"))
            .select("r_timestamp", "pub_id", "tsrc_id",
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    "uid", "is_repeated_user", "too_freq_uid", "cntry", "dt", "hour"))


def countable_pings(lean: DataFrame) -> DataFrame:
    """Lean rows that block counting trusts: not a too-frequent device.

    A null flag drops the row.
    """
    return lean.where(F.col("too_freq_uid") == F.lit(False))


def trusted_pings(pings: DataFrame, country: str = "us") -> DataFrame:
    """Pings that visit detection trusts.

    One country, ``loc_score`` exactly ``'tll'``, a repeated user and not a
    too-frequent device.  A null in any tested column drops the row; all
    columns pass through unchanged.
    """
    return pings.where((F.col("cntry") == country)
                       & (F.col("loc_score") == "tll")
                       & (F.col("is_repeated_user") == F.lit(True))
                       & (F.col("too_freq_uid") == F.lit(False)))


def confidence_bands(pings: DataFrame, score_col: str = "sl_adjusted_confidence") -> DataFrame:
    """Each ping's request id, integer confidence and its band label."""
    return pings.select("request_id", score_col, confidence_band(F.col(score_col)).alias("band"))


def merge_deliveries(pings: DataFrame) -> DataFrame:
    """One row per request: repeated and retried deliveries merged, with all ping columns.

    A delivery is usable if it has both coordinates and they aren't both 0.  The
    request keeps its earliest usable delivery by slice, or its earliest one if none is
    usable; ``deliveries`` counts them all and ``status`` is ``clean`` or ``quarantined``.  Equal
    slices are told apart by a hash of the row, so reruns agree.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    rank = F.struct(~located, F.col("dt"), F.col("hour"), F.xxhash64(*[F.col(f"`{c}`") for c in pings.columns]))
    merged = pings.groupBy(F.col("request_id").alias("_request")).agg(
        F.min_by(F.struct("*"), rank).alias("_ping"), F.count("*").alias("deliveries"), F.max(located).alias("_located"))
    return merged.select("_ping.*", "deliveries", F.when(F.col("_located"), "clean").otherwise("quarantined").alias("status"))


def location_audit(pings: DataFrame, most_kmh: float = 1000.0) -> DataFrame:
    """Publishers' pings that their devices could not have travelled to and from in time.

    A ping is judged if its device was also seen earlier and later, through any publisher.
    It is implausible if travel needs over ``most_kmh`` between it and each position of the device at the nearest
    earlier and the nearest later time.  Repeated pings count once.  Neighbours in time are
    found day by day, with the last and first positions of the days around, so a busy device is
    spread over tasks.
    """
    position = F.struct("latitude", "longitude")
    moments = (pings.where((F.col("too_freq_uid") == F.lit(False)) & F.col("uid").isNotNull() & F.col("r_timestamp").isNotNull()
                           & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
               .groupBy("uid", F.col("r_timestamp").alias("t"))
               .agg(F.collect_set(F.struct("pub_id", "latitude", "longitude")).alias("pings"), F.collect_set(position).alias("at"))
               .withColumn("day", F.floor(F.col("t") / DAY_MS)))
    seen = F.struct("t", "at")
    by_day, within = Window.partitionBy("uid").orderBy("day"), Window.partitionBy("uid", "day").orderBy("t")
    days = (moments.groupBy("uid", "day").agg(F.min_by(seen, "t").alias("first"), F.max_by(seen, "t").alias("last"))
            .select("uid", "day", F.lag("last").over(by_day).alias("day_before"), F.lead("first").over(by_day).alias("day_after")))
    placed = (moments.withColumns({"before": F.lag(seen).over(within), "after": F.lead(seen).over(within)})
              .join(days, ["uid", "day"])
              .select("t", F.coalesce("before", "day_before").alias("before"), F.coalesce("after", "day_after").alias("after"), F.explode("pings").alias("ping")))

    def too_far(seen: str) -> Column:
        hours = F.abs(F.col("t") - F.col(f"{seen}.t")) / HOUR_MS
        return F.forall(f"{seen}.at", lambda p: distance_km(F.col("ping.longitude"), F.col("ping.latitude"), p["longitude"], p["latitude"]) > most_kmh * hours)

    judged = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (placed.groupBy(F.col("ping.pub_id").alias("pub_id"))
            .agg(F.count("*").alias("pings"), F.count_if(judged).alias("judged"), F.count_if(judged & too_far("before") & too_far("after")).alias("implausible"))
            .withColumn("share", F.try_divide("implausible", "judged")))
