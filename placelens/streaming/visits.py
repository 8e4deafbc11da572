"""Store visits detected continuously from arriving ping files.

A stateless stream: trusted pings are matched against the static fence
layer and appended through the file sink, whose commit log makes each
micro-batch visible exactly once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placelens.operators.pings import trusted_pings
from placelens.operators.visits import VISIT_COLUMNS, poi_visits
from placelens.streaming.common import file_stream


def start(spark: SparkSession, source: str, pings_schema, fences: DataFrame, out: str,
          checkpoint: str, country: str = "us", max_files: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the visit stream; visits are written under ``out`` partitioned by cntry and dt."""
    visits = poi_visits(trusted_pings(file_stream(spark, source, pings_schema, max_files), country), fences)
    writer = (visits.writeStream.format("parquet").partitionBy("cntry", "dt")
              .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """Committed visits (the sink's log hides files of uncommitted attempts)."""
    return spark.read.parquet(out).select(*VISIT_COLUMNS)
