"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from placelens.sources.slices import overwrite_partitions


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def land_batch(df: DataFrame, path: str, batch_id: int, keys: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Write one micro-batch's rows under ``batch_id``, replacing an earlier attempt.

    Returns a scan of exactly what was landed for this batch.
    """
    landed = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(landed, path, [*keys, "batch_id"])
    spark = df.sparkSession
    return (spark.read.schema(landed.schema).parquet(path)
            .where(F.col("batch_id") == batch_id).select(*df.columns))


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything landed so far (without the batch id)."""
    cols = [f.name for f in schema.fields]
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(full).parquet(path).select(*cols)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
