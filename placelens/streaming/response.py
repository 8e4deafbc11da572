"""Ad response by land use and local hour, maintained from three log streams.

The three logs arrive as independent file streams in any order relative to
each other.  They are read as one union stream of typed envelopes, so one
micro-batch sees whatever arrived from any of them.  The batch lands each
log's rows under its batch id, then recomputes the tagged impressions and
per-day partial sums of every UTC day it touched from all landed rows, and
rebuilds the small summary from the partials.  A row whose partners arrive
in a later batch is counted once they do, because its day is recomputed
then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placelens.operators import response as resp
from placelens.sources.slices import overwrite_partitions
from placelens.streaming.common import file_stream, land_batch, read_landed

LOGS = ("ad_tracking", "ad_details", "ad_requests")


def start(spark: SparkSession, sources: dict[str, str], schemas: dict, zones: DataFrame,
          landuse: DataFrame, out: str, checkpoint: str, country: str = "us",
          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``sources[log]`` folders for the three logs."""
    streams = [file_stream(spark, sources[name], schemas[name], max_files)
               .select(F.lit(name).alias("log"), F.struct("*").alias(name)) for name in LOGS]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = None
        for name in LOGS:
            rows = batch.where(F.col("log") == name).select(f"{name}.*")
            landed = land_batch(rows, f"{out}/landed/{name}", batch_id)
            d = landed.select("dt").distinct()
            touched = d if touched is None else touched.unionByName(d)
        days = touched.distinct()
        logs = {name: read_landed(spark, f"{out}/landed/{name}", schemas[name]).join(days, "dt", "left_semi")
                for name in LOGS}
        facts = resp.impression_facts(resp.impressions(logs["ad_tracking"], country),
                                      resp.ad_metrics(logs["ad_details"], country),
                                      resp.located_requests(logs["ad_requests"], country))
        tagged = resp.landuse_tagging(resp.local_time(resp.attach_timezone(facts, zones)), landuse)
        partials = resp.landuse_partials(tagged)
        # Days touched but now without any tagged row must be emptied too:
        # rewrite them from the recomputed partials, marked by a day list.
        overwrite_partitions(partials.unionByName(_empty_markers(days, partials)), f"{out}/partials", ["dt"])
        summary = resp.response_from_partials(read_partials(spark, out))
        summary.write.mode("overwrite").parquet(f"{out}/summary")

    writer = union.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _empty_markers(days: DataFrame, partials: DataFrame) -> DataFrame:
    """One all-null marker row per touched day, so that every touched day's
    partition is rewritten even when it has no tagged rows left."""
    cols = [c for c in partials.columns if c != "dt"]
    return days.select(*[F.lit(None).cast(partials.schema[c].dataType).alias(c) for c in cols], "dt") \
        .select(*partials.columns)


def read_partials(spark: SparkSession, out: str) -> DataFrame:
    schema = ("country string, hour int, cat string, imps bigint, ctr_sum double, ctr_n bigint, "
              "sar_sum double, sar_n bigint, dt date")
    return spark.read.schema(schema).parquet(f"{out}/partials").where(F.col("country").isNotNull())


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The maintained response summary."""
    return spark.read.parquet(f"{out}/summary")
