"""Partitioned table scans and writes, and date-slice bookkeeping.

Event tables are sliced by country, date and hour.  A backfill replaces only
the slices it rebuilds, so rerunning or resuming it leaves a table exactly as
one clean run would.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.sources.sliced_table import SlicedTable


def scan_slice(table: DataFrame, country: str | None = None,
               start: _dt.date | str | None = None, end: _dt.date | str | None = None,
               hour: int | None = None, country_col: str = "cntry",
               date_col: str = "dt", hour_col: str = "hour") -> DataFrame:
    """Select slices by equality on country and hour and an inclusive date range.

    On a table partitioned by these columns the predicates prune
    directories; on a flat Parquet file they are pushed into the scan.
    """
    cond: Column = F.lit(True)
    if country is not None:
        cond = cond & (F.col(country_col) == F.lit(country))
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    if hour is not None:
        cond = cond & (F.col(hour_col) == F.lit(hour))
    return table.where(cond)


def _writer(df: DataFrame, keys: Sequence[str], files_per_slice: int | None, as_read: bool = False):
    if keys and not as_read:
        if files_per_slice:
            df = df.repartition(files_per_slice, *[F.col(k) for k in keys])
        else:
            # A rebalance on the partition keys keeps files per slice few
            # instead of (tasks x slices) small files; adaptive execution
            # splits a slice that holds a large share of the rows.
            df = df.hint("rebalance", *keys)
    return df.write.format("parquet")


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str],
                         files_per_slice: int | None = None, as_read: bool = False) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    ``as_read`` writes each task's rows where they are, without a shuffle: right
    for rows that were read slice by slice.
    """
    (_writer(df, keys, files_per_slice, as_read)
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .save(path))


def materialize(df: DataFrame, path: str, keys: Sequence[str] = (), as_read: bool = False) -> DataFrame:
    """Write ``df`` as a new table and return a scan of the written table.

    Reading the table back cuts the lineage: later stages restart from
    shared storage, not from the source.
    """
    spark = df.sparkSession
    if keys:
        overwrite_partitions(df, path, keys, as_read=as_read)
    else:
        df.write.format("parquet").mode("overwrite").save(path)
    # The declared schema keeps partition keys typed as written (a week code
    # such as '160425160502' would otherwise come back as a number).
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def slice_grid(spark: SparkSession, start: str, end: str, hours: Sequence[int] = range(24),
               country: str | None = None) -> DataFrame:
    """All (dt, hour) slices of an inclusive date range, as a small DataFrame."""
    hrs = F.array(*[F.lit(int(h)) for h in hours])
    grid = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("dt"))
            .select("dt", F.explode(hrs).alias("hour")))
    if country is not None:
        grid = grid.select(F.lit(country).alias("cntry"), "dt", "hour")
    return grid


def missing_slices(source: DataFrame, start: str, end: str, country: str,
                   hours: Sequence[int] = range(24), country_col: str = "cntry",
                   date_col: str = "dt", hour_col: str = "hour") -> DataFrame:
    """Hourly slices of the range that have no source rows for ``country``.

    The present slices are found with a grouped scan (partial aggregation
    keeps the shuffle to one row per slice and task) and removed from the
    requested grid with an anti join.
    """
    spark = source.sparkSession
    present = (scan_slice(source, country, start, end, country_col=country_col,
                          date_col=date_col, hour_col=hour_col)
               .select(F.col(date_col).alias("dt"), F.col(hour_col).alias("hour"))
               .distinct())
    grid = slice_grid(spark, start, end, hours, country)
    return grid.join(present, ["dt", "hour"], "left_anti").select("cntry", "dt", "hour")


def date_range_of(df: DataFrame, date_col: str = "dt") -> tuple[str, str] | None:
    """First and last date present in ``df``, as ISO strings (one tiny row)."""
    row = df.agg(F.min(date_col).alias("a"), F.max(date_col).alias("b")).first()
    if row is None or row["a"] is None:
        return None
    return str(row["a"]), str(row["b"])


def backfill(source: DataFrame, step: Callable[[DataFrame], DataFrame], start: str, end: str,
             path: str, keys: Sequence[str], country: str | None = None,
             date_col: str = "dt") -> DataFrame:
    """Rebuild a derived table over an inclusive date range in one job, and return the table.

    ``step`` turns the selected source slices into output rows carrying the ``keys``, which
    include ``date_col``.  Exactly the slices of these dates are replaced.  A slice
    without source rows becomes empty, a second run changes nothing, and a run that
    stopped has changed nothing either.
    """
    table = SlicedTable(source.sparkSession, path, keys)
    out = step(scan_slice(source, country, start, end, date_col=date_col))
    known = table.slices()
    return table.replace(out, known and scan_slice(known, start=start, end=end, date_col=date_col))
