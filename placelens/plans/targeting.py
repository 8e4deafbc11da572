"""Brand targeting jobs: affinity, eligibility, reach, target feed, reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import reach_plan
from placelens.operators import targeting as tg
from placelens.operators import tuning
from placelens.operators import visits as vis
from placelens.plans import chains
from placelens.plans.workspace import SUPPLY_WEEK, Workspace
from placelens.sources.sliced_table import SlicedTable
from placelens.sources.text import export_tsv

from placelens.plans.sql import fragments as sqlf

# DuckDB statements of what the targeting jobs return.
BRAND_BLOCK_STATS_SQL = f"WITH {sqlf.TARGETING} SELECT * FROM bbs"
POI_BLOCK_STATS_SQL = f"WITH {sqlf.TARGETING} SELECT * FROM pbs"
ELIGIBLE_BLOCKS_SQL = f"WITH {sqlf.TARGETING} SELECT * FROM el"
CUMULATIVE_REACH_SQL = f"WITH {sqlf.TARGETING} SELECT * FROM cr"
BRAND_REACH_REPORT_SQL = CUMULATIVE_REACH_SQL
TARGET_FEED_SQL = (f"WITH {sqlf.TARGETING}, pts AS (SELECT p.brandid, p.poiid, p.geoblkid, p.fencetype, "
                   "cr.aggreqpct FROM pbs p JOIN cr USING (brandid, geoblkid, fencetype)), "
                   "own AS (SELECT brandid, geoblkid, min(poiid) AS poiid FROM pts GROUP BY ALL) "
                   "SELECT poiid, geoblkid, min(ceil(aggreqpct * 0.75 * 100000.0) * 0.00001) AS score "
                   "FROM pts SEMI JOIN own USING (brandid, geoblkid, poiid) GROUP BY ALL")
_PTS = (", pts AS (SELECT p.brandid, p.poiid, p.geoblkid, p.fencetype, cr.score, cr.aggreqpct "
        "FROM pbs p JOIN cr USING (brandid, geoblkid, fencetype))")
BRAND_BLOCK_SCORES_SQL = f"WITH {sqlf.TARGETING} SELECT * FROM sc"
SCALED_REACH_SQL = (f"WITH {sqlf.TARGETING} SELECT brandid, fencetype, geoblkid, aggreqpct, "
                    "ceil(aggreqpct * 0.75 * 100000.0) * 0.00001 AS tscore FROM cr")
POI_TARGET_SCORES_SQL = f"WITH {sqlf.TARGETING}{_PTS} SELECT * FROM pts"
BLOCK_OWNERS_SQL = f"WITH {sqlf.TARGETING}{_PTS} SELECT brandid, geoblkid, min(poiid) AS poiid FROM pts GROUP BY ALL"
TOP_BLOCKS_SQL = (f"WITH {sqlf.TARGETING}{_PTS}, r AS (SELECT poiid, geoblkid, score, row_number() OVER "
                  "(PARTITION BY poiid ORDER BY score DESC, geoblkid) AS rank FROM pts WHERE fencetype = 'onlot') "
                  "SELECT * FROM r WHERE rank <= 100")
POI_MAX_REACH_SQL = (f"WITH {sqlf.TARGETING}{_PTS} SELECT poiid, fencetype, max(aggreqpct) AS max_aggreqpct "
                     "FROM pts GROUP BY ALL")
BRAND_THRESHOLDS_SQL = "SELECT DISTINCT brandid, CAST(0.001 AS DOUBLE) AS threshold FROM pois"
BRAND_TARGET_SELECTION_SQL = (f"WITH {sqlf.TARGETING}, th AS (SELECT DISTINCT brandid, CAST(0.001 AS DOUBLE) AS threshold FROM pois) "
                              "SELECT cr.brandid, fencetype, geoblkid, ceil(aggreqpct * 0.75 * 100000.0) * 0.00001 "
                              "AS tscore FROM cr JOIN th USING (brandid) "
                              "WHERE ceil(aggreqpct * 0.75 * 100000.0) * 0.00001 <= threshold")


def brand_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct brand visitors and their requests per brand, block and fence type."""
    return chains.brand_block_stats(Workspace.open(spark, root, "brand_block_stats"))


def poi_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store visitors and their requests per store, block and fence type."""
    return chains.poi_block_stats(Workspace.open(spark, root, "poi_block_stats"))


def brand_block_scores(spark: SparkSession, root: str) -> DataFrame:
    """Share of each block's devices that are brand visitors."""
    return chains.brand_block_scores(Workspace.open(spark, root, "brand_block_scores"))


def eligible_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Brand blocks with one store of more than two visitors and ten or more devices."""
    return chains.eligible(Workspace.open(spark, root, "eligible_blocks"))


def cumulative_reach(spark: SparkSession, root: str, **place) -> DataFrame:
    """Running share of the supply week's requests over each brand's ranked blocks."""
    return chains.reach(Workspace.open(spark, root, "cumulative_reach", **place))


def scaled_reach(spark: SparkSession, root: str) -> DataFrame:
    """Published targeting score of each reach row (lower is better)."""
    return tg.scale_reach(chains.reach(Workspace.open(spark, root, "scaled_reach")))


def poi_target_scores(spark: SparkSession, root: str) -> DataFrame:
    """Brand block score and reach copied to every store with a visitor in the block."""
    return chains.poi_target_scores(Workspace.open(spark, root, "poi_target_scores"))


def block_owners(spark: SparkSession, root: str) -> DataFrame:
    """Owner store of each brand block."""
    return tg.block_owners(chains.poi_target_scores(Workspace.open(spark, root, "block_owners")))


def target_feed(spark: SparkSession, root: str) -> DataFrame:
    """Targeting score family (type 2): each brand block once, under its owner store."""
    return chains.target_feed(Workspace.open(spark, root, "target_feed"))


def brand_thresholds(spark: SparkSession, root: str, value: float = 0.001) -> DataFrame:
    """Starting threshold per brand, also exported as headerless tab-separated text."""
    ws = Workspace.open(spark, root, "brand_thresholds")
    out = ws.save(tg.brand_thresholds(ws.table("pois"), value), "brand_thresholds")
    export_tsv(out, ws.path("brand_thresholds_tsv"))
    return out


def brand_target_selection(spark: SparkSession, root: str, value: float = 0.001) -> DataFrame:
    """Blocks whose published reach score is at or below the brand's threshold."""
    ws = Workspace.open(spark, root, "brand_target_selection")
    return tg.select_targets(tg.scale_reach(chains.reach(ws)), tg.brand_thresholds(ws.table("pois"), value))


def brand_reach_report(spark: SparkSession, root: str, **place) -> DataFrame:
    """Flagship job: from raw pings, fences and blocks to each brand's ranked target
    blocks and the share of a week's requests they reach.

    Runs the activity chain (with its slice-gap report), visit detection,
    brand and store block statistics, eligibility and cumulative reach.  The
    snapshot, visitor sets and store-block statistics are written for reuse;
    reach is written partitioned by fence type.  ``place`` may name the weeks to look
    at (``snapshot_weeks``, ``supply_week``), and ``out``, where a run replaces earlier output.
    """
    ws = Workspace.open(spark, root, "brand_reach_report", **place)
    chains.source_gaps(ws)
    return chains.reach(ws)


def top_blocks(spark: SparkSession, root: str, fencetype: str = "onlot", n: int = 100) -> DataFrame:
    """Each store's best-scored target blocks for one fence type."""
    return tg.top_blocks(chains.poi_target_scores(Workspace.open(spark, root, "top_blocks")), fencetype, n)


def poi_max_reach(spark: SparkSession, root: str) -> DataFrame:
    """Largest cumulative reach share among each store's target blocks per fence type."""
    return tg.poi_max_reach(chains.poi_target_scores(Workspace.open(spark, root, "poi_max_reach")))


def brand_threshold_tuning(spark: SparkSession, root: str, start: float = 0.001,
                           goal: float = 0.05, max_steps: int = 12) -> DataFrame:
    """Tune each brand's threshold until its selected blocks reach ``goal`` of the week's requests."""
    ws = Workspace.open(spark, root, "brand_threshold_tuning")
    return tuning.tune_thresholds(tg.scale_reach(chains.reach(ws)), start=start, goal=goal,
                                  max_steps=max_steps)


def reach_hit_rate_curve(spark: SparkSession, root: str, cut: str = "2016-05-16") -> DataFrame:
    """Share of a brand's new visitors after ``cut`` reached as target blocks are added.

    Blocks are ranked by the whole targeting chain run on pings dated before
    ``cut`` only; visitors are those whose first visit to the brand is on or
    after ``cut``; a visitor counts as reached at rank k when a block of rank
    <= k saw the device before ``cut``.
    """
    ws = Workspace.open(spark, root, "reach_hit_rate_curve")
    past = ws.until(cut)
    return tuning.hit_rate_curve(chains.reach(past), chains.visits(ws), ws.table("pois"),
                                 chains.daily(past), cut)


def weekly_target_refresh(spark: SparkSession, root: str, weeks: list[str] | None = None, history: int = 8, **place) -> DataFrame:
    """Re-run brand targeting for every week, and report the blocks that each brand gains, keeps and loses.

    A week is targeted as if it had just ended: its own requests are the supply, the ``history`` weeks up to
    it are the snapshot, and visitors are those who came by its last day.  At a place ``out``, a run with
    ``weeks`` replaces only these; the others are compared as they were.
    """
    ws = Workspace.open(spark, root, "weekly_target_refresh", **place)
    weekly = chains.weekly(ws)
    firsts = ws.save(vis.first_visits(chains.visits(ws), ws.table("pois")), "first_visits")
    found = sorted(r["weekcode"] for r in weekly.select("weekcode").distinct().collect())  # one row per week
    reach = SlicedTable(spark, ws.path("weekly_reach"), ["weekcode"])
    for week in found if weeks is None else weeks:
        one = chains.reach_after_week(ws, week, history, firsts).withColumn("weekcode", F.lit(week))
        reach.replace(one, spark.createDataFrame([(week,)], "weekcode string"))
    if not reach.exists():
        return tg.target_changes(chains.reach(ws).withColumn("weekcode", F.lit("")).limit(0), [])
    return tg.target_changes(reach.read(), found)


def target_visit_lift(spark: SparkSession, root: str, cut: str = "2016-05-16", week: str = SUPPLY_WEEK) -> DataFrame:
    """Whether targeting works: later visits by devices seen in target blocks, against other devices.

    Target blocks are chosen from pings dated up to ``cut``; the devices are those active in ``week``.
    """
    ws = Workspace.open(spark, root, "target_visit_lift")
    known = chains.visits(ws).where(F.col("dt") <= F.lit(cut).cast("date"))
    past = replace(ws.within("0001-01-01", cut), _cache={f"poi_visits_{chains.COUNTRY}": known})
    seen = chains.weekly(past).where(F.col("weekcode") == week)
    return tg.target_visit_lift(seen, chains.reach(past), chains.brand_visitors(past), chains.brand_visitors(ws))


def brand_reach_plan(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """The blocks that reach the most of each brand's visitors for at most ``share`` of the week's requests."""
    ws = Workspace.open(spark, root, "brand_reach_plan")
    sets = ws.save(reach_plan.visitor_blocks(chains.brand_visitors(ws), chains.snapshot(ws), chains.supply(ws)), "visitor_blocks")
    return reach_plan.brand_reach_plan(sets, chains.supply(ws), ws.save, share)


_PAST = f"WITH pings AS (SELECT * FROM main.pings WHERE dt <= '2016-05-16'), {sqlf.TARGETING}"
TARGET_VISIT_LIFT_SQL = f"""
WITH cr AS ({_PAST} SELECT * FROM cr), bv AS ({_PAST} SELECT * FROM bv), weekly AS ({_PAST} SELECT * FROM weekly),
bv2 AS (WITH {sqlf.VISITS} SELECT * FROM bv),
d AS (SELECT DISTINCT uid FROM weekly WHERE weekcode = '160509160516' AND uid IS NOT NULL),
b AS (SELECT DISTINCT brandid, fencetype FROM cr WHERE brandid IS NOT NULL),
hit AS (SELECT DISTINCT brandid, fencetype, uid FROM cr JOIN weekly USING (geoblkid) WHERE weekcode = '160509160516'),
m AS (SELECT b.*, (b.brandid, b.fencetype, d.uid) IN (SELECT (brandid, fencetype, uid) FROM hit WHERE brandid IS NOT NULL AND uid IS NOT NULL) AS t,
        (b.brandid, b.fencetype, d.uid) IN (SELECT (brandid, fencetype, uid) FROM bv2 WHERE brandid IS NOT NULL AND uid IS NOT NULL) AS c
    FROM b CROSS JOIN d WHERE (b.brandid, b.fencetype, d.uid) NOT IN (SELECT (brandid, fencetype, uid) FROM bv WHERE brandid IS NOT NULL AND uid IS NOT NULL)),
n AS (SELECT brandid, fencetype, count(*) FILTER (t) AS targeted, count(*) FILTER (NOT t) AS control,
        count(*) FILTER (t AND c) AS targeted_visitors, count(*) FILTER (c AND NOT t) AS control_visitors FROM m GROUP BY ALL)
SELECT *, CASE WHEN targeted > 0 AND control > 0 AND control_visitors > 0
    THEN (targeted_visitors / targeted) / (control_visitors / control) END AS lift FROM n"""
