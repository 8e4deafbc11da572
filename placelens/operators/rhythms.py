"""Groups of blocks whose traffic follows the same daily rhythm."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.calendar import to_local, utc_slice_instant
from placelens.operators.homes import ZONE

HOURS = range(24)


def hour_profiles(hourly: DataFrame, zone: str = ZONE) -> DataFrame:
    """Each block's pings, and the share of them in each hour of the local day."""
    local = to_local(utc_slice_instant(F.col("dt"), F.col("hour")), F.lit(zone))
    counts = hourly.groupBy("geoblkid").agg(
        F.sum("reqcnt").alias("reqcnt"), F.array(*[F.sum(F.when(F.hour(local) == h, F.col("reqcnt")).otherwise(0)) for h in HOURS]).alias("_by_hour"))
    return counts.select("geoblkid", "reqcnt", F.transform("_by_hour", lambda n: n / F.col("reqcnt")).alias("profile"))


def _distances(assigned: DataFrame) -> DataFrame:
    """``assigned`` (profile, blocks, cluster) with the distance to the mean profile of the cluster's blocks."""
    total = F.sum("blocks")
    means = assigned.groupBy("cluster").agg(F.array(*[F.sum(F.col("profile")[h] * F.col("blocks")) / total for h in HOURS]).alias("_mean"))
    square = F.aggregate(F.zip_with("profile", "_mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return assigned.join(F.broadcast(means), "cluster").select("profile", "blocks", "cluster", F.sqrt(square).alias("distance"))


def group_profiles(distinct: DataFrame, clusters: int, starts: int, rounds: int = 200) -> DataFrame:
    """Put distinct profiles (``profile``, ``blocks`` that have it) into ``clusters`` groups of small squared distance.

    The best of several spread-out starts is kept.  Should it leave a group empty, the
    profile farthest from its mean founds that group.  Read ``distinct`` from a written table.
    """
    if distinct.limit(clusters + 1).count() <= clusters:
        return _distances(distinct.withColumn("cluster", F.row_number().over(Window.orderBy("profile"))))
    points = distinct.withColumn("features", array_to_vector("profile"))
    models = (KMeans(k=clusters, seed=seed, maxIter=rounds, tol=1e-9, weightCol="blocks", initSteps=5).fit(points) for seed in range(starts))
    best = min(models, key=lambda m: m.summary.trainingCost)
    numbered = best.transform(points).select("profile", "blocks", (F.col("prediction") + 1).alias("cluster"))
    found = _distances(numbered)
    for _ in range(clusters):  # at most one for each empty group
        used = {r["cluster"] for r in found.select("cluster").distinct().collect()}
        free = sorted(set(range(1, clusters + 1)) - used)
        if not free:
            break
        far = found.orderBy(F.desc("distance"), "profile").first()["profile"]
        moved = F.when(F.col("profile") == F.lit(far), free[0]).otherwise(F.col("cluster"))
        found = _distances(found.select("profile", "blocks", moved.alias("cluster")))
    return found


def block_time_clusters(profiles: DataFrame, distinct: DataFrame, clusters: int = 8, starts: int = 5) -> DataFrame:
    """Blocks with the number of their group and their distance from its mean profile.

    ``distinct`` holds the different profiles and their number of ``blocks``, so blocks of
    equal profile always share a group.
    """
    return profiles.join(group_profiles(distinct, clusters, starts), "profile").select("geoblkid", "reqcnt", F.col("cluster").cast("int").alias("cluster"), "distance")
