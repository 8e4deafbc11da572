"""Joining two tables on the device, with busy devices split over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000


def join_blocks_by_device(visitors: DataFrame, seen: DataFrame, rows_per_part: int = ROWS_PER_PART,
                          place: Sequence[str] = ("geoblkid",)) -> DataFrame:
    """Inner join on ``uid`` of visitor rows and (uid, ``place``, ...) rows.

    A device gives (its visitor rows) x (its blocks) rows, which the size of the
    inputs doesn't show.  One with more than ``rows_per_part`` has its blocks dealt
    over parts and its visitor rows copied to each, so no task makes them all.
    """
    stores = visitors.groupBy("uid").agg(F.count("*").alias("_stores"))
    blocks = seen.groupBy("uid").agg(F.count("*").alias("_blocks"))
    made = F.col("_stores") * F.col("_blocks")
    busy = (stores.join(blocks, "uid").where(made > rows_per_part)
            .select("uid", F.least(F.ceil(made / rows_per_part), F.col("_blocks")).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("bigint"))
    left = visitors.join(busy, "uid", "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    right = seen.join(busy, "uid", "left").withColumn("_part", F.pmod(F.xxhash64(*place), parts))
    return left.drop("_parts").join(right.drop("_parts"), ["uid", "_part"]).drop("_part")
