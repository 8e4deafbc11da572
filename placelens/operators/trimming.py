"""Trimming each brand's weakest blocks by its score quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def brand_block_max(scores: DataFrame) -> DataFrame:
    """Best store score of a brand in each block, compared as numbers."""
    return scores.groupBy("brandid", "geoblkid").agg(F.max("score").alias("score"))


def brand_quartiles(brand_max: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Lower and upper quartile of each brand's block scores.

    Exact quartiles interpolate linearly between order statistics at
    position ``q (n - 1)``.  The approximate form returns values that occur
    in the data, within ``n / accuracy`` ranks, from a bounded sketch per
    brand.
    """
    if exact:
        aggs = [F.percentile("score", 0.25).alias("pctl25"), F.percentile("score", 0.75).alias("pctl75")]
    else:
        aggs = [F.percentile_approx("score", 0.25, accuracy).alias("pctl25"),
                F.percentile_approx("score", 0.75, accuracy).alias("pctl75")]
    return brand_max.groupBy("brandid").agg(*aggs)


def trim_low_blocks(brand_max: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Brand blocks whose best score is strictly above the brand's lower quartile."""
    return (brand_max.join(quartiles.select("brandid", "pctl25"), "brandid")
            .where(F.col("score") > F.col("pctl25"))
            .select("brandid", "geoblkid", "score"))


def retained_poi_scores(scores: DataFrame, kept: DataFrame) -> DataFrame:
    """Store scores whose (brand, block) survived trimming; the store's own score is kept."""
    return (scores.join(kept.select("brandid", "geoblkid"), ["brandid", "geoblkid"], "left_semi")
            .select("brandid", "poiid", "geoblkid", "score"))


def trim_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Blocks per brand before and after trimming, for brands that keep a block."""
    b = before.groupBy("brandid").agg(F.count(F.lit(1)).alias("cnt1"))
    a = after.groupBy("brandid").agg(F.count(F.lit(1)).alias("cnt2"))
    return b.join(a, "brandid").select("brandid", "cnt1", "cnt2")
