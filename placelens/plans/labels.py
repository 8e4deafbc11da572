"""Jobs that tell kinds of blocks apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import labels, rhythms
from placelens.plans import chains
from placelens.plans.workspace import Workspace


def residential_block_labels(spark: SparkSession, root: str) -> DataFrame:
    """Residential or not per block, from local day and night device activity."""
    ws = Workspace.open(spark, root, "residential_block_labels")
    return labels.residential_block_labels(chains.hourly(ws), ws.table("block_shapes"),
                                           ws.table("landuse_shapes"))


def block_time_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Blocks grouped by the daily rhythm of their traffic: homes, workplaces, through roads."""
    ws = Workspace.open(spark, root, "block_time_clusters")
    profiles = ws.save(rhythms.hour_profiles(chains.hourly(ws)), "hour_profiles")
    distinct = ws.save(profiles.groupBy("profile").agg(F.count("*").alias("blocks")), "distinct_profiles")
    return rhythms.block_time_clusters(profiles, distinct)
