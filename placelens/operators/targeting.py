"""Brand targeting: block affinity, eligibility, cumulative reach, target feed.

Device-level edges (brand or store visitors, and the block snapshot) meet
in one join on ``uid``.  Both sides are unique per edge, so counting joined
rows counts distinct devices without a distinct aggregation.  A device seen
in many blocks and stores is split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.devices import join_blocks_by_device


def brand_block_stats(brand_visitors: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per (brand, block, fence type): distinct brand visitors seen there and their requests."""
    return (join_blocks_by_device(brand_visitors.where(F.col("uid").isNotNull()), snapshot.select("uid", "geoblkid", "reqcnt"))
            .groupBy("brandid", "geoblkid", "fencetype")
            .agg(F.count(F.lit(1)).alias("uidcnt"), F.sum("reqcnt").alias("reqcnt")))


def poi_block_stats(poi_visitors: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per (brand, store, block, fence type): distinct store visitors seen there and their requests."""
    return (join_blocks_by_device(poi_visitors.where(F.col("uid").isNotNull()), snapshot.select("uid", "geoblkid", "reqcnt"))
            .groupBy("brandid", "poiid", "geoblkid", "fencetype")
            .agg(F.count(F.lit(1)).alias("uidcnt"), F.sum("reqcnt").alias("reqcnt")))


def brand_block_scores(brand_stats: DataFrame, block_stats_df: DataFrame) -> DataFrame:
    """Share of a block's devices that are brand visitors, with both counts."""
    s = block_stats_df.select("geoblkid", F.col("uidcnt").alias("s_uidcnt"),
                              F.col("reqcnt").alias("uidreqcnt"))
    return (brand_stats.join(s, "geoblkid")
            .select("brandid", "geoblkid", "fencetype",
                    (F.col("uidcnt").cast("double") / F.col("s_uidcnt")).alias("score"),
                    F.col("uidcnt").alias("viscnt"), F.col("reqcnt").alias("visreqcnt"),
                    F.col("s_uidcnt").alias("uidcnt"), "uidreqcnt"))


def eligible_blocks(scores: DataFrame, poi_stats: DataFrame, block_stats_df: DataFrame,
                    min_poi_visitors: int = 2, min_block_devices: int = 10) -> DataFrame:
    """Brand blocks where one single store has more than ``min_poi_visitors`` visitors
    and the block has at least ``min_block_devices`` devices.

    Both tests are semi joins: store rows are first reduced to the distinct
    qualifying (brand, fence type, block) keys.  Brands match null-safely,
    so a null brand is one group.
    """
    strong = (poi_stats.where(F.col("uidcnt") > min_poi_visitors)
              .select(F.col("brandid").alias("_b"), F.col("fencetype").alias("_f"),
                      F.col("geoblkid").alias("_g")).distinct())
    busy = block_stats_df.where(F.col("uidcnt") >= min_block_devices).select(F.col("geoblkid").alias("_g2"))
    cond = (scores["brandid"].eqNullSafe(strong["_b"]) & (scores["fencetype"] == strong["_f"])
            & (scores["geoblkid"] == strong["_g"]))
    return (scores.join(strong, cond, "left_semi")
            .join(busy, scores["geoblkid"] == busy["_g2"], "left_semi"))


def cumulative_reach(eligible: DataFrame, supply: DataFrame) -> DataFrame:
    """Rank each brand's eligible blocks by score and accumulate the week's requests they reach.

    Within (brand, fence type), blocks are ordered by score descending,
    then block id; ``aggreqcnt`` is the running sum of the week's requests
    (a ROWS frame, so tied scores get different totals) and ``aggreqpct``
    divides it by the week's requests in all blocks.  The total is a scalar
    subquery, computed once and shipped as a value.  Each window partition
    holds at most one row per block of the map.
    """
    total = supply.agg(F.sum("reqcnt")).scalar()
    w = (Window.partitionBy("brandid", "fencetype")
         .orderBy(F.desc("score"), F.asc("geoblkid"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = eligible.select("brandid", "fencetype", "geoblkid", "score").join(
        supply.select("geoblkid", F.col("reqcnt").alias("_week_reqcnt")), "geoblkid")
    return (joined
            .withColumn("aggreqcnt", F.sum("_week_reqcnt").over(w))
            .select("brandid", "fencetype", "geoblkid", "score", "aggreqcnt",
                    (F.col("aggreqcnt").cast("double") / total.cast("double")).alias("aggreqpct")))


def reach_score(aggreqpct, factor: float = 0.75):
    """Published targeting score ``ceil(aggreqpct * factor * 1e5) * 1e-5``.

    Evaluated in doubles in exactly that order.  Rounding up keeps every
    score positive, so a zero threshold selects nothing.  Lower is better.
    """
    return F.ceil(aggreqpct * F.lit(factor) * F.lit(100000.0)) * F.lit(0.00001)


def scale_reach(reach: DataFrame, factor: float = 0.75) -> DataFrame:
    """Cumulative reach rows with their published targeting score ``tscore``."""
    return reach.select("brandid", "fencetype", "geoblkid", "aggreqpct",
                        reach_score(F.col("aggreqpct"), factor).alias("tscore"))


def poi_target_scores(poi_stats: DataFrame, reach: DataFrame) -> DataFrame:
    """Brand-level block score and reach copied to every store with a visitor in the block."""
    return (poi_stats.select("brandid", "poiid", "geoblkid", "fencetype")
            .join(reach.select("brandid", "geoblkid", "fencetype", "score", "aggreqpct"),
                  ["brandid", "geoblkid", "fencetype"])
            .select("brandid", "poiid", "geoblkid", "fencetype", "score", "aggreqpct"))


def block_owners(poi_scores: DataFrame) -> DataFrame:
    """Owner store of each brand block: the smallest store id across fence types."""
    return poi_scores.groupBy("brandid", "geoblkid").agg(F.min("poiid").alias("poiid"))


def target_feed(poi_scores: DataFrame, owners: DataFrame, factor: float = 0.75,
                fencetype: str | None = None) -> DataFrame:
    """Targeting score family: each brand block once, under its owner store.

    The score is the smaller published reach score across fence types, or
    the score of one ``fencetype`` when given; lower is better.
    """
    if fencetype is not None:
        poi_scores = poi_scores.where(F.col("fencetype") == fencetype)
    return (poi_scores.join(owners, ["brandid", "geoblkid", "poiid"], "left_semi")
            .groupBy("poiid", "geoblkid")
            .agg(F.min(reach_score(F.col("aggreqpct"), factor)).alias("score")))


def brand_thresholds(pois: DataFrame, value: float = 0.001) -> DataFrame:
    """One starting targeting threshold per brand (a null brand is one row)."""
    return pois.select("brandid").distinct().select("brandid", F.lit(value).alias("threshold"))


def select_targets(scaled: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Blocks whose published score is at or below their brand's threshold."""
    return (scaled.join(thresholds, "brandid")
            .where(F.col("tscore") <= F.col("threshold"))
            .select("brandid", "fencetype", "geoblkid", "tscore"))


def top_blocks(poi_scores: DataFrame, fencetype: str = "onlot", n: int = 100,
               poiids: list[int] | None = None) -> DataFrame:
    """Each store's ``n`` best-scored blocks for one fence type, with 1-based rank.

    A window row limit (``WindowGroupLimit``) trims each store's rows before
    the full sort.
    """
    w = Window.partitionBy("poiid").orderBy(F.desc("score"), F.asc("geoblkid"))
    if poiids is not None:
        poi_scores = poi_scores.where(F.col("poiid").isin(*poiids))
    return (poi_scores.where(F.col("fencetype") == fencetype)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("poiid", "geoblkid", "score", "rank"))


def poi_max_reach(poi_scores: DataFrame, poiids: list[int] | None = None,
                  fencetype: str | None = None) -> DataFrame:
    """Largest cumulative reach share among each store's targeted blocks per fence type,
    optionally for some stores or one fence type only."""
    if poiids is not None:
        poi_scores = poi_scores.where(F.col("poiid").isin(*poiids))
    if fencetype is not None:
        poi_scores = poi_scores.where(F.col("fencetype") == fencetype)
    return poi_scores.groupBy("poiid", "fencetype").agg(F.max("aggreqpct").alias("max_aggreqpct"))


def target_changes(reach: DataFrame, weeks: list[str]) -> DataFrame:
    """Which target blocks each brand gained, kept and lost from one week to the next.

    ``reach`` has the cumulative reach of every week code in ``weeks``, which are in order.
    A block is ``new`` or ``kept`` with the week's score and reach, or ``lost`` with nulls.
    """
    following = F.create_map(*[F.lit(x) for pair in zip(weeks, weeks[1:]) for x in pair]) if len(weeks) > 1 else F.lit(None).cast("map<string,string>")
    keys = ["weekcode", "brandid", "fencetype", "geoblkid"]
    now = reach.select(*keys, "score", "aggreqpct", F.lit(True).alias("now"), F.lit(False).alias("earlier"))
    earlier = reach.select(following[F.col("weekcode")].alias("weekcode"), *keys[1:], F.lit(None).cast("double").alias("score"),
                           F.lit(None).cast("double").alias("aggreqpct"), F.lit(False).alias("now"), F.lit(True).alias("earlier"))
    status = F.when(~F.col("now"), "lost").when(F.col("earlier"), "kept").otherwise("new")
    return (now.unionByName(earlier.where("weekcode is not null")).groupBy(*keys)
            .agg(*[F.max(c).alias(c) for c in ("score", "aggreqpct", "now", "earlier")])
            .select(*keys, status.alias("status"), "score", "aggreqpct"))


def target_visit_lift(week: DataFrame, reach: DataFrame, earlier: DataFrame, visitors: DataFrame) -> DataFrame:
    """How much more often devices seen in a brand's target blocks go on to visit it than other devices.

    ``week`` has the (uid, geoblkid) pairs in which devices were seen, ``reach`` the target blocks,
    ``earlier`` the brand visitors known when these were chosen, and ``visitors`` those of all dates.
    Known visitors are left out.  Only the visitors among the devices are listed for a brand; the others
    are counted.  For that, every block has one bit for each brand that targets it, 64 to a number, and a
    device has those of all its blocks, so busy blocks that many brands want don't multiply the devices.
    """
    keys, word = ["brandid", "fencetype"], ["fencetype", "word"]
    targets = reach.where(F.col("brandid").isNotNull()).select(*keys, "geoblkid")
    place = F.row_number().over(Window.partitionBy("fencetype").orderBy("brandid")) - 1
    brands = (targets.select(*keys).distinct().withColumn("place", place)
              .select(*keys, F.floor(F.col("place") / 64).alias("word"), (F.col("place") % 64).alias("bit")))
    wanted = targets.join(brands, keys).groupBy("geoblkid", *word).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    seen_in = week.where(F.col("uid").isNotNull()).select("uid", "geoblkid")
    devices = seen_in.select("uid").distinct()
    hits = seen_in.join(wanted, "geoblkid").groupBy("uid", *word).agg(F.bit_or("bits").alias("bits"))
    has_bit = F.getbit("bits", "bit") == 1
    seen = (hits.groupBy(*word, "bits").agg(F.count("*").alias("n")).join(F.broadcast(brands), word).where(has_bit)
            .groupBy(*keys).agg(F.sum("n").alias("seen")))

    def marked(rows: DataFrame, mark: str) -> DataFrame:
        return rows.join(devices, "uid", "left_semi").select("uid", *keys, *[F.lit(m == mark).alias(m) for m in ("known", "came")])

    listed = (marked(earlier, "known").unionByName(marked(visitors, "came")).groupBy("uid", *keys)
              .agg(*[F.max(m).alias(m) for m in ("known", "came")])
              .join(F.broadcast(brands), keys).join(hits, ["uid", *word], "left").withColumn("hit", F.coalesce(has_bit, F.lit(False))))
    counts = listed.groupBy(*keys).agg(
        F.count_if("known").alias("known"), F.count_if(F.col("known") & F.col("hit")).alias("known_seen"),
        F.count_if(~F.col("known") & F.col("hit") & F.col("came")).alias("targeted_visitors"),
        F.count_if(~F.col("known") & ~F.col("hit") & F.col("came")).alias("control_visitors"))
    sizes = (brands.select(*keys).join(seen, keys, "left").join(counts, keys, "left").na.fill(0)
             .withColumn("targeted", F.col("seen") - F.col("known_seen"))
             .withColumn("control", devices.agg(F.count("*")).scalar() - F.col("known") - F.col("targeted")))
    rates = [F.try_divide(F.col(f"{group}_visitors").cast("double"), F.col(group)) for group in ("targeted", "control")]
    return sizes.select(*keys, "targeted", "control", "targeted_visitors", "control_visitors", F.try_divide(*rates).alias("lift"))
