"""Tables with replaceable slices: emptied slices, stopped writes, reruns, and jobs that keep their tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from placelens.operators import pings as pg
from placelens.plans import  visits
from placelens.sources import slices
from placelens.sources.sliced_table import SlicedTable
from placelens.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def made(spark, *found):
    """Invented rows of a table with a nullable key."""
    return spark.createDataFrame(list(found), "place string, dt date, n int")


DAY = datetime.date(2016, 5, 10)


def test_slices_are_replaced_emptied_and_kept(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path), ["place", "dt"])
    assert table.slices() is None and not table.exists()
    table.replace(made(spark, ("a", DAY, 1), ("a", DAY, 1), (None, DAY, 2), ("b/c", DAY, 3)))
    # One slice is rebuilt, one turns out empty, the third isn't covered.
    table.replace(made(spark, ("a", DAY, 9)), made(spark, ("a", DAY, 0), (None, DAY, 0)), label="second")
    assert rows(table.read()) == [("a", DAY, 9), ("b/c", DAY, 3)]
    assert {(r["place"], r["run"], r["rowcnt"]) for r in table.slices().collect()} == {("a", 2, 1), (None, 2, 0), ("b/c", 1, 1)}
    assert rows(table.without(made(spark, (None, DAY, 5), ("new", DAY, 5)))) == [("new", DAY, 5)]
    assert table.exists("second") and not table.exists("third")
    assert table.replace(made(spark)).count() == 0 and table.read().schema == made(spark).schema


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path), ["dt"])
    table.replace(made(spark, ("a", DAY, 1)))
    broken = made(spark, ("a", DAY, 2)).withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("lost"))).cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken)
    # A write that ended before its entry in the list leaves files that no reader follows.
    made(spark, ("a", DAY, 3)).write.partitionBy("dt").parquet(f"{tmp_path}/data/folder=000002-stopped")
    assert rows(table.read()) == [("a", DAY, 1)]
    assert rows(table.replace(made(spark, ("a", DAY, 4)))) == [("a", DAY, 4)]


def test_only_the_files_of_current_slices_are_read(spark, tmp_path):
    table = SlicedTable(spark, str(tmp_path), ["dt"])
    table.replace(made(spark, ("a", DAY, 1), ("a", DAY + datetime.timedelta(1), 2)))
    found = table.replace(made(spark, ("a", DAY, 3)), made(spark))
    assert len(found.inputFiles()) == 3  # what is known before partitions are pruned
    plan = found._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [NOT" in scan and found.count() == 2


def test_backfill_empties_days_without_source_rows(spark, sf0001, tmp_path):
    pings = read_table(spark, sf0001, "pings")
    args = ("2016-05-10", "2016-05-12", str(tmp_path), ["cntry", "dt", "hour"], "us")
    slices.backfill(pings, pg.lean_requests, "2016-05-01", "2016-05-31", *args[2:])
    left = pings.where("dt <> DATE '2016-05-11'")
    want = rows(pg.lean_requests(left))
    assert rows(slices.backfill(left, pg.lean_requests, *args)) == want
    assert rows(slices.backfill(left, pg.lean_requests, *args)) == want


def test_a_run_of_some_days_replaces_these_alone(spark, sf0001, tmp_path):
    out = str(tmp_path)
    whole = rows(visits.poi_visits(spark, sf0001, out=out))
    assert rows(visits.poi_visits(spark, sf0001, out=out, days=("2016-05-10", "2016-05-11"))) == whole
    runs = {r["dt"]: r["run"] for r in SlicedTable(spark, f"{out}/poi_visits_us", ["cntry", "dt"]).slices().collect()}
    assert {str(d) for d, run in runs.items() if run == 2} == {"2016-05-10", "2016-05-11"}


def test_a_stopped_run_goes_on_where_it_ended(spark, sf0001, tmp_path):
    out = str(tmp_path)
    visits.poi_visits(spark, sf0001, out=out, run="monday")
    visits.visit_detection_backfill(spark, sf0001, out=out, run="monday")
    table = SlicedTable(spark, f"{out}/poi_visits_us", ["cntry", "dt"])
    assert {r["run"] for r in table.slices().collect()} == {1}
