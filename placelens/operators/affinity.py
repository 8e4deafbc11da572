"""Store affinity scores: which blocks characterise a store's loyal visitors.

``T`` is a store's loyal-visitor count, ``v`` how many of them were seen in
a block during the snapshot, ``u`` all devices seen in that block.  Coverage
is ``v / T``, contrast ``v / u``.  Per-store ranking and best/runner-up
values are window functions partitioned by store; each partition holds at
most one row per block of the map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.geometry import distance_km
from placelens.operators.devices import join_blocks_by_device
from placelens.operators.visits import fence_store

MIN_VISITORS = 20
DISTANCES_KM = (0, 1, 2, 5, 10, 20, 50)


def brand_loyal_visitors(poi_visitors: DataFrame, pois: DataFrame) -> DataFrame:
    """Distinct (store, device) pairs over both fence types, with the catalog brand."""
    pairs = poi_visitors.select("poiid", "uid").distinct()
    return pairs.join(pois.select("poiid", "brandid"), "poiid").select("brandid", "poiid", "uid")


def loyal_visitor_totals(loyal: DataFrame, keys: tuple[str, ...] = ("brandid", "poiid")) -> DataFrame:
    """``T``: loyal visitors per store, or per ``keys`` (repeated input rows count twice)."""
    return loyal.groupBy(*keys).agg(F.count(F.lit(1)).alias("totviscnt"))


def loyal_block_counts(loyal: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``v``: a store's loyal visitors seen in each block during the snapshot."""
    return (join_blocks_by_device(loyal.where(F.col("uid").isNotNull()), snapshot.select("uid", "geoblkid"))
            .groupBy("brandid", "poiid", "geoblkid")
            .agg(F.count(F.lit(1)).alias("blkviscnt")))


def score_evidence(counts: DataFrame, totals: DataFrame, block_stats_df: DataFrame) -> DataFrame:
    """``T``, ``v`` and ``u`` on one row; blocks without an audience row drop."""
    return (counts.join(totals.select("poiid", "totviscnt"), "poiid")
            .join(block_stats_df.select("geoblkid", F.col("uidcnt").alias("blkuidcnt")), "geoblkid")
            .select("brandid", "poiid", "totviscnt", "geoblkid", "blkviscnt", "blkuidcnt"))


def _ranked(df: DataFrame, order: Column, k: int | None) -> DataFrame:
    w = Window.partitionBy("poiid").orderBy(order.desc(), F.asc("geoblkid"))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def _coverage_base(counts: DataFrame, totals: DataFrame) -> DataFrame:
    return (counts.join(totals.select("poiid", "totviscnt"), "poiid")
            .where((F.col("totviscnt") > MIN_VISITORS) & (F.col("blkviscnt") > 1))
            .withColumn("score", F.col("blkviscnt") / F.col("totviscnt")))


def coverage_scores(counts: DataFrame, totals: DataFrame, k: int = 50) -> DataFrame:
    """Score type 3: share of the store's loyal visitors seen in the block, top ``k`` by ``v``.

    Needs ``T > 20`` and ``v > 1``; the block audience is not used.
    """
    return (_ranked(_coverage_base(counts, totals), F.col("blkviscnt"), k)
            .select("poiid", "geoblkid", "score", "rank"))


def coverage_scores_filtered(counts: DataFrame, totals: DataFrame, k: int = 50,
                             min_share: float = 0.01, rel_best: float = 0.2) -> DataFrame:
    """Score type 0: coverage with ``v > 0.01 T`` and ``score >= 0.2 x`` the store's best."""
    base = _coverage_base(counts, totals).where(
        F.col("blkviscnt") > F.lit(min_share) * F.col("totviscnt"))
    best = F.max("score").over(Window.partitionBy("poiid"))
    kept = base.withColumn("_best", best).where(F.col("score") >= F.lit(rel_best) * F.col("_best"))
    return _ranked(kept, F.col("blkviscnt"), k).select("poiid", "geoblkid", "score", "rank")


def _scorable(evidence: DataFrame, pois: DataFrame) -> DataFrame:
    """Evidence of stores with ``T > 20`` and a catalog row with brand and external key."""
    usable = pois.where(F.col("brandid").isNotNull() & F.col("hashkey").isNotNull()).select("poiid")
    return (evidence.where(F.col("totviscnt") > MIN_VISITORS)
            .join(usable, "poiid", "left_semi")
            .withColumn("contrast", F.col("blkviscnt") / F.col("blkuidcnt"))
            .withColumn("coverage", F.col("blkviscnt") / F.col("totviscnt")))


def contrast_scores(evidence: DataFrame, pois: DataFrame, k: int = 50,
                    min_audience: int = 20) -> DataFrame:
    """Score type 4: contrast ``v / u`` normalised to the store's best, top ``k``.

    Keeps ``v > 1`` and ``u > 20``.  Raw contrast may exceed 1 and is not clamped.
    """
    kept = _scorable(evidence, pois).where((F.col("blkviscnt") > 1)
                                           & (F.col("blkuidcnt") > min_audience))
    best = F.max("contrast").over(Window.partitionBy("poiid"))
    scored = kept.withColumn("score", F.col("contrast") / best)
    return (_ranked(scored, F.col("contrast"), k)
            .select("brandid", "poiid", "geoblkid", "score", "rank"))


def contrast_scores_filtered(evidence: DataFrame, pois: DataFrame, k: int | None = 50,
                             min_audience: int = 20, min_share: float = 0.01,
                             rel_coverage: float = 0.10, rel_second: float = 0.15) -> DataFrame:
    """Score type 1: contrast after cuts relative to the store's best and runner-up.

    1. Candidates: ``v > 2``, ``v > 0.01 T``, ``u > min_audience``.
    2. Over a store's candidates: best coverage, best contrast, and the
       second-highest distinct contrast (the best when there is none).
    3. Keep coverage ``> 0.10 x`` best coverage and contrast ``> 0.15 x`` second.
    4. Score is contrast / step 2's best, so the top score can be below 1;
       rank by contrast, keep ``k`` (all when ``k`` is None).
    """
    cand = _scorable(evidence, pois).where(
        (F.col("blkviscnt") > 2) & (F.col("blkviscnt") > F.lit(min_share) * F.col("totviscnt"))
        & (F.col("blkuidcnt") > min_audience))
    store = Window.partitionBy("poiid")
    cand = (cand.withColumn("_bestcov", F.max("coverage").over(store))
            .withColumn("_best", F.max("contrast").over(store)))
    cand = cand.withColumn(
        "_second",
        F.coalesce(F.max(F.when(F.col("contrast") < F.col("_best"), F.col("contrast"))).over(store),
                   F.col("_best")))
    kept = (cand.where((F.col("coverage") > F.lit(rel_coverage) * F.col("_bestcov"))
                       & (F.col("contrast") > F.lit(rel_second) * F.col("_second")))
            .withColumn("score", F.col("contrast") / F.col("_best")))
    return (_ranked(kept, F.col("contrast"), k)
            .select("brandid", "poiid", "geoblkid", "score", "rank"))


def contrast_scores_target(evidence: DataFrame, pois: DataFrame) -> DataFrame:
    """Contrast scores for targeting: the filtered rule with ``u > 10`` and no cap."""
    return contrast_scores_filtered(evidence, pois, k=None, min_audience=10)


def store_positions(fences: DataFrame) -> DataFrame:
    """Where each store is: the middle of the bounding box of its on-lot fence, or of its in-store fence if it has no other."""
    ring = F.col("rings")[0]
    lon, lat = F.transform(ring, lambda p: p["lon"]), F.transform(ring, lambda p: p["lat"])
    middle = F.struct(((F.array_min(lon) + F.array_max(lon)) / 2).alias("lon"), ((F.array_min(lat) + F.array_max(lat)) / 2).alias("lat"))
    return (fences.select(fence_store(F.col("polygon_id")).alias("poiid"), "polygon_id", middle.alias("at"))
            .groupBy("poiid").agg(F.max_by("at", F.struct("polygon_id", "at")).alias("at")).select("poiid", "at.lon", "at.lat"))


def store_distance_profile(loyal: DataFrame, requests: DataFrame, fences: DataFrame, starts_km: Sequence[int] = DISTANCES_KM) -> DataFrame:
    """How far from each store its loyal visitors are active: devices and requests per distance bucket.

    ``requests`` are lean pings, anywhere.  Those of a device at one position are counted before
    they meet the stores that it visits.  A bucket has its start and not its end.
    """
    seen = (requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("uid").isNotNull())
            .groupBy("uid", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat")).agg(F.count("*").alias("n")))
    visitors = loyal.where(F.col("uid").isNotNull()).select("poiid", "uid").join(store_positions(fences), "poiid")
    met = join_blocks_by_device(visitors, seen, place=("to_lon", "to_lat"))
    far = distance_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    bucket = F.array_max(F.filter(F.array(*map(F.lit, starts_km)), lambda start: start <= far))
    return (met.groupBy("poiid", bucket.alias("bucket_km"), "uid").agg(F.sum("n").alias("n"))
            .groupBy("poiid", "bucket_km").agg(F.count("*").alias("visitors"), F.sum("n").alias("requests")))
