"""Tables whose slices are replaced as a whole, and never half.

A slice is what has equal values in the table's keys, such as a day.  Every write
puts its rows in a folder of its own.  Then it adds one file to the table's list of
slices, which says which of them the write replaces, those without rows
included.  Readers follow that list, so

- a slice that was rebuilt to nothing reads as empty;
- a write that stopped has changed nothing, and can simply be run again;
- readers see all of a write or nothing of it, and no file is ever deleted.

One write at a time may replace a given slice; writes of different slices can overlap.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SlicedTable:
    """The table at ``path`` with slices by ``keys``; without keys, all of it is one slice.

    Keys may be null.  ``slices`` has one row for each slice: the keys, ``run`` (the number
    of the write that last replaced it, from 1), ``rowcnt`` and ``label``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def _writes(self) -> DataFrame | None:
        """All entries of the list of slices, or None before the first write."""
        try:
            return self.spark.read.parquet(f"{self.path}/slices")
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _latest(self) -> DataFrame | None:
        """The list with ``latest``: whether an entry is the last of its slice."""
        writes = self._writes()
        same = Window.partitionBy(*self.keys)
        return writes and writes.withColumn("latest", F.col("run") == F.max("run").over(same))

    def exists(self, label: str | None = None) -> bool:
        """Whether anything was written, or written under ``label``."""
        writes = self._writes()
        return writes is not None and (label is None or not writes.where(F.col("label") == label).isEmpty())

    def slices(self) -> DataFrame | None:
        """The table's slices, or None before the first write."""
        latest = self._latest()
        return latest and latest.where("latest").select(*self.keys, "run", "rowcnt", "label")

    def _slice_id(self) -> Column:
        return F.concat_ws("/", "folder", *[F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("\0")) for k in self.keys])

    def read(self) -> DataFrame:
        """The rows of all slices."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        # One entry per write that still has rows in the table.
        folders = latest.where("latest and rowcnt > 0").select("folder").distinct()
        schema = StructType.fromJson(json.loads(latest.orderBy(F.desc("run")).first()["columns"]))
        paths = [f"{self.path}/data/folder={r['folder']}" for r in folders.collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        replaced = latest.where("not latest and rowcnt > 0").join(folders, "folder", "left_semi").select(self._slice_id()).collect()
        rows = (self.spark.read.schema(StructType(schema.fields).add("folder", "string"))
                .option("basePath", f"{self.path}/data").parquet(*paths))
        if replaced:
            rows = rows.where(~self._slice_id().isin([r[0] for r in replaced]))  # on partition values, so their files aren't read
        return rows.select(*[f"`{c}`" for c in schema.names])

    def replace(self, rows: DataFrame, covers: DataFrame | None = None, label: str | None = None, as_read: bool = False) -> DataFrame:
        """Put ``rows`` in place of the slices that they belong to and of those in ``covers``; return the table.

        ``covers`` has the keys of the slices that the rows were made for; one without rows
        becomes empty.  Without it, that is every slice of the table.  ``as_read``
        writes each task's rows where they are, which suits rows that were read slice by slice.
        """
        writes = self._writes()
        run = 1 + (writes.agg(F.max("run")).first()[0] or 0 if writes else 0)
        folder = f"{run:06d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/data/folder={folder}"
        writer = (rows if as_read or not self.keys else rows.hint("rebalance", *self.keys)).write
        (writer.partitionBy(*self.keys) if self.keys else writer).parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target).groupBy(*self.keys).agg(F.count("*").alias("rowcnt"))
        if covers is None:
            covers = self.slices()
        if covers is not None and self.keys:
            empty = covers.select(*self.keys).distinct().withColumn("rowcnt", F.lit(0).cast("long"))
            written = written.unionByName(empty).groupBy(*self.keys).agg(F.max("rowcnt").alias("rowcnt"))
        entry = {"run": F.lit(run).cast("long"), "folder": F.lit(folder), "label": F.lit(label).cast("string"), "columns": F.lit(rows.schema.json())}
        # One file, which appears whole or not at all.
        written.withColumns(entry).coalesce(1).write.mode("append").parquet(f"{self.path}/slices")
        return self.read()

    def without(self, wanted: DataFrame) -> DataFrame:
        """The rows of ``wanted`` whose keys are no slice of the table yet."""
        known = self.slices()
        if known is None:
            return wanted
        known = known.select(*[F.col(f"`{k}`").alias(f"_known_{i}") for i, k in enumerate(self.keys)])
        same = reduce(lambda a, b: a & b, [wanted[k].eqNullSafe(known[f"_known_{i}"]) for i, k in enumerate(self.keys)])
        return wanted.join(known, same, "left_anti")
