"""A run's workspace: input tables by name and the tables the run writes.

A job writes to a fresh folder unless its caller names a place.  At a named place,
tables are kept from run to run and each run replaces the slices that it rebuilds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.session import new_run_dir
from placelens.sources import slices
from placelens.sources.sliced_table import SlicedTable
from placelens.sources.tables import read_table


SNAPSHOT_WEEKS = ("160425160502", "160523160530")
SUPPLY_WEEK = "160509160516"


@dataclass
class Workspace:
    """Inputs under ``root``, outputs under ``out``.

    ``days`` are the first and last date of the pings that the run sees, ``before`` the
    day at which they end.  ``snapshot_weeks`` (first and last) and ``supply_week`` are the week codes
    that targeting looks at.  With ``kept``, tables under ``out`` outlast the run; ``run``
    names it, and a stage that was finished under the same name isn't built again.
    """

    spark: SparkSession
    root: str
    out: str
    hour_slices: bool = False
    before: str | None = None
    days: tuple[str, str] | None = None
    kept: bool = False
    run: str | None = None
    snapshot_weeks: tuple[str, str] = SNAPSHOT_WEEKS
    supply_week: str = SUPPLY_WEEK
    _cache: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, job: str, out: str | None = None,
             hour_slices: bool = False, **how) -> "Workspace":
        """Open a run of ``job``, in a fresh folder or at the place ``out``.

        ``hour_slices`` writes event stages per (date, hour) slice rather than per
        date, for jobs that publish hourly slices.  ``how`` may have ``run``,
        ``days``, ``snapshot_weeks`` and ``supply_week``; jobs pass these on.
        """
        return cls(spark, root.rstrip("/"), out or new_run_dir(spark, job), hour_slices, kept=out is not None, **how)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self.before is not None and name == "pings":
            df = df.where(F.col("dt") < F.lit(self.before).cast("date"))
        if self.days is not None and name == "pings":
            df = slices.scan_slice(df, start=self.days[0], end=self.days[1])
        return df

    def within(self, start: str, end: str) -> "Workspace":
        """A workspace over the same inputs that sees only pings of these dates (inclusive)."""
        return replace(self, out=f"{self.out}/{start}-{end}", days=(start, end), _cache={})

    def until(self, before: str) -> "Workspace":
        """A workspace over the same inputs that sees only pings dated before ``before``.

        Its stages are written to their own subfolder.
        """
        return replace(self, out=f"{self.out}/before-{before}", before=before, _cache={})

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def save(self, df: DataFrame, name: str, keys: Sequence[str] = (), as_read: bool = False, by_day: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` (sliced by ``keys``) and scan it back.

        At a kept place the whole table is replaced, or with ``by_day`` only the dates of the run.
        """
        if not self.kept:
            return slices.materialize(df, self.path(name), keys, as_read=as_read)
        table = SlicedTable(self.spark, self.path(name), keys)
        if self.run is not None and table.exists(self.run):
            return table.read()
        covers = table.slices()
        if covers is not None and by_day and self.days:
            covers = slices.scan_slice(covers, start=self.days[0], end=self.days[1])
        return table.replace(df, covers, self.run, as_read)

    def once(self, key: str, build):
        """Build a named stage once per workspace and reuse it afterwards."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]
