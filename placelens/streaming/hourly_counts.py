"""Hourly block-device request counts maintained as ping files arrive.

Each micro-batch lands its own partial counts per (block, device, date,
hour) under its batch id, then recomputes the full counts of every day it
touched from all landed partials and overwrites those days in the result
table.  Late files for hours already counted update them; nothing drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placelens.operators.activity import block_user_hourly
from placelens.operators.pings import lean_requests
from placelens.sources.slices import overwrite_partitions
from placelens.streaming.common import file_stream, land_batch, read_landed

KEYS = ["geoblkid", "uid", "dt", "hour"]


def start(spark: SparkSession, source: str, pings_schema, blocks: DataFrame, out: str,
          checkpoint: str, country: str = "us", max_files: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet ping files under ``source``.

    Tables written under ``out``: ``partials`` (per batch) and ``counts``
    (the maintained result, partitioned by dt).
    """
    partials_path, counts_path = f"{out}/partials", f"{out}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        part = block_user_hourly(lean_requests(batch, country), blocks)
        landed = land_batch(part, partials_path, batch_id)
        all_parts = read_landed(spark, partials_path, part.schema)
        days = landed.select("dt").distinct()
        fresh = (all_parts.join(days, "dt", "left_semi")
                 .groupBy(*KEYS).agg(F.sum("reqcnt").alias("reqcnt")))
        overwrite_partitions(fresh, counts_path, ["dt"])

    writer = (file_stream(spark, source, pings_schema, max_files)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The maintained hourly counts."""
    schema = "geoblkid bigint, uid string, hour int, reqcnt bigint, dt date"
    return spark.read.schema(schema).parquet(f"{out}/counts").select(*KEYS, "reqcnt")
