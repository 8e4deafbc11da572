"""Ad-response pieces: JSON metrics, zones, local time, week codes."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from placelens.functions.calendar import weekcode
from placelens.operators import response as resp


def test_weekcodes(spark):
    df = spark.createDataFrame([(datetime.date(2016, 3, d),) for d in (1, 7, 8)], "dt date")
    assert [r[0] for r in df.select(weekcode(F.col("dt"))).collect()] == \
        ["160229160307", "160229160307", "160307160314"]


def test_local_time_crosses_dates_and_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(datetime.date(2016, 3, 13), h, "America/Los_Angeles") for h in (3, 9, 10)],
                                   "dt date, hour int, timezone string")
        got = [(str(r["local_dt"]), r["local_hour"]) for r in resp.local_time(df).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [("2016-03-12", 19), ("2016-03-13", 1), ("2016-03-13", 3)]


def test_unusable_zones(spark):
    # Zone names as found in a dirty zip dimension, made up for the test.
    zones = spark.createDataFrame([("1", "America/Chicago"), ("2", "Central Time"), ("3", "america/chicago "),
                                   ("4", ""), ("5", None)], "zipcode string, timezone string")
    assert [r["zipcode"] for r in resp.usable_zones(zones).collect()] == ["1"]
    assert sorted(r["zipcode"] for r in resp.unusable_zones(zones).collect()) == ["2", "3", "4", "5"]


def test_metrics_from_json_and_response_means(spark):
    # Model-output texts made up for the test, one of them deliberately broken.
    details = spark.createDataFrame(
        [(("a",), ('{"ctr": 0.25, "sar": 0.5}',)), (("b",), ('{"ctr": 0.75}',)), (("c",), ("{not json",)),
         (("d",), ('{"ctr": "0.5", "sar": "n/a"}',)), (("e",), ('{"ctr": 5e-01, "sar": null}',))],
        "header struct<request_id:string>, science_info struct<info:string>")
    details = details.select("*", F.lit("p").alias("prod_type"), F.lit("us").alias("country"),
                             F.lit(datetime.date(2016, 5, 2)).alias("dt"), F.lit(1).alias("hour"))
    m = {r["request_id"]: (r["ctr"], r["sar"]) for r in resp.ad_metrics(details).collect()}
    assert m == {"a": (.25, .5), "b": (.75, None), "c": (None, None), "d": (.5, None), "e": (.5, None)}
    tagged = resp.ad_metrics(details).where(F.col("request_id").isin("a", "b", "c")).select(
        "request_id", "ctr", "sar", "country", F.lit(3).alias("local_hour"), F.lit("park").alias("cat"))
    out = resp.landuse_response(tagged).collect()[0]
    assert (out["imps"], out["ctr"], out["sar"]) == (3, .5, .5)
    again = resp.response_from_partials(resp.landuse_partials(tagged.withColumn("dt", F.lit(datetime.date(2016, 5, 2)))))
    assert tuple(again.collect()[0]) == ("us", 3, "park", 3, .5, .5)
