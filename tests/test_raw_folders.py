"""Raw location files in bare date folders."""

from __future__ import annotations

import datetime

from placelens.functions.calendar import week_days
from placelens.sources.raw_locations import RAW_RECORD_SCHEMA, SLICE_KEYS, load_new_folders, read_bare_locations, type_raw_locations
from placelens.sources.sliced_table import SlicedTable


def test_values_come_from_the_folders(spark, tmp_path):
    row = spark.createDataFrame([(1, 2, 3, "u", "t", "US", "10001", 1.0, 2.0, 95, True, [(4,), (None,)])], RAW_RECORD_SCHEMA)
    for folder in ("us/display/2016/05/09/08", "ca/display/2016/05/10/23"):
        row.write.parquet(f"{tmp_path}/{folder}")
    rows = type_raw_locations(read_bare_locations(spark, str(tmp_path), "parquet")).collect()
    assert {(r["cntry"], r["prodtype"], r["dt"], r["hour"], tuple(r["geo_block_ids"])) for r in rows} == {
        ("us", "display", datetime.date(2016, 5, 9), 8, (4,)), ("ca", "display", datetime.date(2016, 5, 10), 23, (4,))}


def test_each_folder_is_loaded_once(spark, tmp_path):
    tree, out = f"{tmp_path}/tree", f"{tmp_path}/table"
    row = spark.createDataFrame([(1, 2, 3, "u", "t", "US", "10001", 1.0, 2.0, 95, True, None)], RAW_RECORD_SCHEMA)
    for turn, folder in enumerate(("us/display/2016/05/09/08", "us/video/2016/05/09/08", "odd/place"), 1):
        row.union(row).write.parquet(f"{tree}/{folder}")
        rows = load_new_folders(spark, tree, out, "parquet")
        assert rows.count() == 2 * min(turn, 2)
    loaded = SlicedTable(spark, out, SLICE_KEYS).slices().collect()
    assert {(r["prodtype"], r["run"], r["rowcnt"]) for r in loaded} == {("display", 1, 2), ("video", 2, 2)}
    read = type_raw_locations(read_bare_locations(spark, tree, "parquet")).where("hour is not null")
    assert rows.exceptAll(read).isEmpty() and read.exceptAll(rows).isEmpty()


def test_days_of_a_week_code():
    assert week_days("160229160307") == ("2016-03-01", "2016-03-07")
