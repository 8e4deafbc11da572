"""Week codes and published reach scores against their plain definitions."""

from __future__ import annotations

import datetime
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelens.functions.calendar import weekcode
from placelens.operators.targeting import reach_score


def python_weekcode(d: datetime.date) -> str:
    end = d + datetime.timedelta(days=(7 - d.weekday()) % 7)
    start = end - datetime.timedelta(days=7)
    return start.strftime("%y%m%d") + end.strftime("%y%m%d")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(datetime.date(2000, 1, 1), datetime.date(2040, 12, 31)), min_size=1, max_size=60))
def test_weekcode_matches_definition(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "dt date")
    got = [r[0] for r in df.select(weekcode(F.col("dt"))).collect()]
    assert got == [python_weekcode(d) for d in dates]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(1e-9, 1.0), min_size=1, max_size=60))
def test_reach_score_matches_double_arithmetic(spark, shares):
    df = spark.createDataFrame([(s,) for s in shares], "aggreqpct double")
    got = [r[0] for r in df.select(reach_score(F.col("aggreqpct"))).collect()]
    assert got == [math.ceil(s * 0.75 * 100000.0) * 0.00001 for s in shares]
    assert all(g > 0 for g in got)
