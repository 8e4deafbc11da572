"""Threshold tuning and hit-rate evaluation for brand targeting.

Both are expressed as grouped aggregations and per-brand running windows
over ranked blocks, never as a driver-side loop: a threshold ladder is a
step number computed per row, so "raise the threshold until the goal is
met" becomes "the first step whose running reach meets the goal".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.devices import join_blocks_by_device
from placelens.operators.visits import visits_by_fence


def _ladder_step(tscore: Column, start: float, factor: float) -> Column:
    """Smallest k >= 0 with ``tscore <= start * factor**k``."""
    def thr(step: Column) -> Column:
        return F.lit(start) * F.pow(F.lit(float(factor)), step)

    k = F.greatest(F.lit(0), F.ceil(F.log(float(factor), tscore / F.lit(start)))).cast("int")
    k = F.when(tscore > thr(k), k + 1).otherwise(k)
    return F.when((k > 0) & (tscore <= thr(k - 1)), k - 1).otherwise(k)


def tune_thresholds(scaled: DataFrame, start: float = 0.001, goal: float = 0.05,
                    factor: float = 2.0, max_steps: int = 12) -> DataFrame:
    """Raise each brand's threshold by ``factor`` per step until its selection reaches ``goal``.

    A threshold selects the blocks with ``tscore <= threshold``; since
    ``tscore`` grows with cumulative reach, the selection's reach is the
    largest selected ``aggreqpct``.  Returns per (brand, fence type) the
    first step whose reach meets the goal, or the last step when none does:
    ``start_threshold, threshold, steps, blocks, reach, goal_met``.
    """
    # Blocks beyond the ladder stay unselected, but their brand still gets its last step.
    ladder = _ladder_step(F.col("tscore"), start, factor)
    stepped = scaled.withColumn("on", ladder <= max_steps).withColumn("step", F.least(ladder, F.lit(max_steps)))
    per_step = (stepped.groupBy("brandid", "fencetype", "step")
                .agg(F.max(F.when(F.col("on"), F.col("aggreqpct")).otherwise(0.0)).alias("_r"), F.count_if("on").alias("_n")))
    w = (Window.partitionBy("brandid", "fencetype").orderBy("step")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = (per_step.withColumn("reach", F.max("_r").over(w))
             .withColumn("blocks", F.sum("_n").over(w))
             .withColumn("goal_met", F.col("reach") >= F.lit(goal)))
    # Met steps sort first by step; otherwise the last step comes first.
    key = F.when(F.col("goal_met"), F.col("step")).otherwise(F.lit(2 * max_steps + 1) - F.col("step"))
    chosen = (curve.groupBy("brandid", "fencetype")
              .agg(F.min_by(F.struct("step", "blocks", "reach", "goal_met"), key).alias("c")))
    return chosen.select(
        "brandid", "fencetype", F.lit(start).alias("start_threshold"),
        (F.lit(start) * F.pow(F.lit(float(factor)), F.col("c.step"))).alias("threshold"),
        F.col("c.step").alias("steps"), F.col("c.blocks").alias("blocks"),
        F.col("c.reach").alias("reach"), F.col("c.goal_met").alias("goal_met"))


def hit_rate_curve(reach: DataFrame, visits: DataFrame, pois: DataFrame, daily: DataFrame,
                   cut: str) -> DataFrame:
    """Share of a brand's new visitors after ``cut`` seen, before ``cut``, in its top-k blocks.

    New visitors visited a store of the brand on or after ``cut`` and not
    before.  A visitor is reached at rank k when any block of rank <= k
    (reach order) saw the device before ``cut``.  One row per ranked block:
    ``brandid, fencetype, rank, geoblkid, aggreqpct, reached, visitors,
    hit_rate``.
    """
    cut_d = F.lit(cut).cast("date")
    ranked = reach.withColumn("rank", F.row_number().over(
        Window.partitionBy("brandid", "fencetype").orderBy(F.desc("score"), F.asc("geoblkid"))))
    by_brand = (visits_by_fence(visits, "poi", "uid", "dt")
                .where(F.col("uid").isNotNull())
                .join(pois.select(F.col("poiid").alias("poi"), "brandid"), "poi"))
    before = by_brand.where(F.col("dt") < cut_d).select("brandid", "fencetype", "uid").distinct()
    later = (by_brand.where(F.col("dt") >= cut_d).select("brandid", "fencetype", "uid").distinct()
             .join(before, ["brandid", "fencetype", "uid"], "left_anti"))
    seen = daily.where((F.col("dt") < cut_d) & F.col("uid").isNotNull()).select("uid", "geoblkid").distinct()
    first_hit = (join_blocks_by_device(later, seen)
                 .join(ranked.select("brandid", "fencetype", "geoblkid", "rank"),
                       ["brandid", "fencetype", "geoblkid"])
                 .groupBy("brandid", "fencetype", "uid").agg(F.min("rank").alias("rank"))
                 .groupBy("brandid", "fencetype", "rank").agg(F.count(F.lit(1)).alias("_new")))
    totals = later.groupBy("brandid", "fencetype").agg(F.count(F.lit(1)).alias("visitors"))
    w = (Window.partitionBy("brandid", "fencetype").orderBy("rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranked.select("brandid", "fencetype", "rank", "geoblkid", "aggreqpct")
            .join(first_hit, ["brandid", "fencetype", "rank"], "left")
            .join(totals, ["brandid", "fencetype"])
            .withColumn("reached", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w))
            .select("brandid", "fencetype", "rank", "geoblkid", "aggreqpct", "reached", "visitors",
                    (F.col("reached") / F.col("visitors")).alias("hit_rate")))
