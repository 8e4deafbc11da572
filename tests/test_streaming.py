"""Streams over small files built here, with a stop and restart between waves."""

from __future__ import annotations

import tempfile

from placelens.plans import chains
from placelens.plans.workspace import Workspace
from placelens.streaming import hourly_counts, visits
from placelens.streaming.common import run_to_end


def _waves(spark, df, folder, n=2):
    from pyspark.sql import functions as F
    key = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(key == i) for i in range(n)]


def test_hourly_counts_stream_equals_batch_after_restart(spark, sf0001):
    ws = Workspace.open(spark, sf0001, "stream-test")
    pings = ws.table("pings")
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/in"
    for wave in _waves(spark, pings, work):
        wave.repartition(3).write.mode("append").parquet(src)
        q = hourly_counts.start(spark, src, pings.schema, ws.table("block_shapes"), f"{work}/out",
                                f"{work}/ck", max_files=2)
        run_to_end(q)
    got = hourly_counts.read_counts(spark, f"{work}/out")
    want = chains.hourly(ws).select(*got.columns)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_visit_stream_appends_exactly_once_across_restarts(spark, sf0001):
    ws = Workspace.open(spark, sf0001, "stream-test-visits")
    pings = ws.table("pings")
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/in"
    for wave in _waves(spark, pings, work, 3):
        wave.repartition(2).write.mode("append").parquet(src)
        run_to_end(visits.start(spark, src, pings.schema, ws.table("fence_shapes"), f"{work}/out",
                                f"{work}/ck", max_files=1))
    # A restart with nothing new must not append anything.
    run_to_end(visits.start(spark, src, pings.schema, ws.table("fence_shapes"), f"{work}/out", f"{work}/ck"))
    got = visits.read_visits(spark, f"{work}/out")
    want = chains.visits(ws).select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
