"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Parquet keeps filters and column pruning at the scan: later ``where``
    and ``select`` calls show up as ``PushedFilters`` and a narrow
    ``ReadSchema`` in the physical plan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
