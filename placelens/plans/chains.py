"""Shared stages of the pipeline, each built once per workspace.

Stages that later jobs reuse (lean requests, hourly/daily/weekly block
counts, the snapshot and block totals, visits and visitor sets, store-block
statistics, reach) are written to the run folder and scanned back, so every
consumer restarts from shared storage instead of recomputing lineage, and
an executor loss costs only the current stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.calendar import week_days, weeks_earlier
from placelens.operators import activity as act
from placelens.operators import affinity as aff
from placelens.operators import feed
from placelens.operators import pings as pg
from placelens.operators import response as resp
from placelens.operators import targeting as tg
from placelens.operators import trimming as trim
from placelens.operators import visits as vis
from placelens.plans.workspace import Workspace
from placelens.session import new_run_dir
from placelens.sources import slices

COUNTRY = "us"


# --- activity -------------------------------------------------------------

def _slice_keys(ws: Workspace, *keys: str) -> list[str]:
    return [*keys, "dt", "hour"] if ws.hour_slices else [*keys, "dt"]


def lean(ws: Workspace, country: str = COUNTRY) -> DataFrame:
    """The lean request table, written slice by slice as it is read."""
    name = f"lean_requests_{country}"
    return ws.once(name, lambda: ws.save(pg.lean_requests(ws.table("pings"), country), name,
                                         _slice_keys(ws, "cntry"), as_read=True, by_day=True))


def source_gaps(ws: Workspace, country: str = COUNTRY, name: str = "source_gaps") -> DataFrame:
    """Hourly slices with no source rows between the first and last date present."""
    def build():
        pings = ws.save(ws.table("pings").where(F.col("cntry") == country).select("cntry", "dt", "hour").distinct(),
                        f"{name}_present")
        rng = slices.date_range_of(pings)
        if rng is None:
            return ws.save(slices.slice_grid(ws.spark, "1970-01-01", "1970-01-01", [], country), name)
        return ws.save(slices.missing_slices(pings, rng[0], rng[1], country), name)
    return ws.once(name, build)


def hourly(ws: Workspace) -> DataFrame:
    return ws.once("hourly", lambda: ws.save(
        act.block_user_hourly(pg.lean_requests(ws.table("pings"), COUNTRY), ws.table("block_shapes")), "block_user_hourly", _slice_keys(ws), by_day=True))


def daily(ws: Workspace) -> DataFrame:
    return ws.once("daily", lambda: ws.save(act.block_user_daily(hourly(ws)), "block_user_daily", ["dt"]))


def weekly(ws: Workspace) -> DataFrame:
    return ws.once("weekly", lambda: ws.save(act.block_user_weekly(daily(ws)), "block_user_weekly",
                                             ["weekcode"]))


def snapshot(ws: Workspace) -> DataFrame:
    first, last = ws.snapshot_weeks
    name = f"block_snapshot_{first}_{last}"
    return ws.once(name, lambda: ws.save(act.block_user_snapshot(weekly(ws), first, last), name))


def block_stats(ws: Workspace) -> DataFrame:
    return ws.once("block_stats", lambda: ws.save(act.block_stats(snapshot(ws)), "block_stats"))


def supply(ws: Workspace) -> DataFrame:
    name = f"week_supply_{ws.supply_week}"
    return ws.once(name, lambda: ws.save(act.week_supply(weekly(ws), ws.supply_week), name))


# --- visits ---------------------------------------------------------------

def visits(ws: Workspace, country: str = COUNTRY) -> DataFrame:
    name = f"poi_visits_{country}"
    return ws.once(name, lambda: ws.save(
        vis.poi_visits(pg.trusted_pings(ws.table("pings"), country), ws.table("fence_shapes")),
        name, ["cntry", "dt"], by_day=True))


def poi_visitors(ws: Workspace) -> DataFrame:
    return ws.once("poi_visitors", lambda: ws.save(
        vis.poi_visitors(visits(ws), ws.table("pois")), "poi_visitors", ["fencetype"]))


def brand_visitors(ws: Workspace) -> DataFrame:
    return ws.once("brand_visitors", lambda: ws.save(
        vis.brand_visitors(poi_visitors(ws)), "brand_visitors", ["fencetype"]))


# --- targeting ------------------------------------------------------------

def poi_block_stats(ws: Workspace) -> DataFrame:
    return ws.once("poi_block_stats", lambda: ws.save(
        tg.poi_block_stats(poi_visitors(ws), snapshot(ws)), "poi_block_stats", ["fencetype"]))


def brand_block_stats(ws: Workspace) -> DataFrame:
    return ws.once("brand_block_stats", lambda: ws.save(
        tg.brand_block_stats(brand_visitors(ws), snapshot(ws)), "brand_block_stats", ["fencetype"]))


def brand_block_scores(ws: Workspace) -> DataFrame:
    return tg.brand_block_scores(brand_block_stats(ws), block_stats(ws))


def eligible(ws: Workspace) -> DataFrame:
    return tg.eligible_blocks(brand_block_scores(ws), poi_block_stats(ws), block_stats(ws))


def reach(ws: Workspace) -> DataFrame:
    return ws.once("reach", lambda: ws.save(tg.cumulative_reach(eligible(ws), supply(ws)),
                                            "cumulative_reach", ["fencetype"]))


def reach_after_week(ws: Workspace, week: str, history: int, firsts: DataFrame) -> DataFrame:
    """Reach as it was when ``week`` had just ended, from ``history`` weeks of activity and the ``first_visits`` so far."""
    _, end = week_days(week)
    known = firsts.where(F.col("first_dt") <= F.lit(end).cast("date")).drop("first_dt")
    return reach(replace(ws, out=new_run_dir(ws.spark, f"reach-{week}"), kept=False, snapshot_weeks=(weeks_earlier(week, history - 1), week), supply_week=week,
                         _cache={"weekly": weekly(ws), "poi_visitors": known}))


def poi_target_scores(ws: Workspace) -> DataFrame:
    return ws.once("poi_target_scores", lambda: ws.save(
        tg.poi_target_scores(poi_block_stats(ws), reach(ws)), "poi_target_scores"))


def target_feed(ws: Workspace) -> DataFrame:
    pts = poi_target_scores(ws)
    return tg.target_feed(pts, tg.block_owners(pts))


# --- affinity -------------------------------------------------------------

def loyal(ws: Workspace) -> DataFrame:
    return ws.once("loyal", lambda: ws.save(aff.brand_loyal_visitors(poi_visitors(ws), ws.table("pois")),
                                            "brand_loyal_visitors"))


def loyal_totals(ws: Workspace) -> DataFrame:
    return ws.once("loyal_totals", lambda: ws.save(aff.loyal_visitor_totals(loyal(ws)),
                                                   "loyal_visitor_totals"))


def loyal_counts(ws: Workspace) -> DataFrame:
    return ws.once("loyal_counts", lambda: ws.save(aff.loyal_block_counts(loyal(ws), snapshot(ws)),
                                                   "loyal_block_counts"))


def evidence(ws: Workspace) -> DataFrame:
    return ws.once("evidence", lambda: ws.save(
        aff.score_evidence(loyal_counts(ws), loyal_totals(ws), block_stats(ws)), "score_evidence"))


def affinity_families(ws: Workspace) -> dict[int, DataFrame]:
    """Score types 0, 1, 3 and 4, keyed by type."""
    pois = ws.table("pois")
    return {
        0: aff.coverage_scores_filtered(loyal_counts(ws), loyal_totals(ws)),
        1: aff.contrast_scores_filtered(evidence(ws), pois),
        3: aff.coverage_scores(loyal_counts(ws), loyal_totals(ws)),
        4: aff.contrast_scores(evidence(ws), pois),
    }


def target_scores(ws: Workspace) -> DataFrame:
    return ws.once("target_scores", lambda: ws.save(
        aff.contrast_scores_target(evidence(ws), ws.table("pois")), "contrast_scores_target"))


# --- trimming -------------------------------------------------------------

def brand_max(ws: Workspace) -> DataFrame:
    return trim.brand_block_max(target_scores(ws))


def trimmed(ws: Workspace) -> DataFrame:
    bm = brand_max(ws)
    return trim.trim_low_blocks(bm, trim.brand_quartiles(bm))


def retained(ws: Workspace) -> DataFrame:
    return trim.retained_poi_scores(target_scores(ws), trimmed(ws))


# --- feed -----------------------------------------------------------------

def all_families(ws: Workspace) -> dict[int, DataFrame]:
    fams = affinity_families(ws)
    fams[feed.TARGETING_TYPE] = target_feed(ws)
    return fams


def merged(ws: Workspace) -> DataFrame:
    return ws.once("merged", lambda: ws.save(feed.merge_scores(feed.stack_scores(all_families(ws))),
                                             "merged_scores"))


def published_feed(ws: Workspace) -> DataFrame:
    return ws.once("feed", lambda: ws.save(feed.render_feed(merged(ws), ws.table("pois")), "score_feed"))


# --- ad response ----------------------------------------------------------

def facts(ws: Workspace, country: str = COUNTRY) -> DataFrame:
    return resp.impression_facts(resp.impressions(ws.table("ad_tracking"), country),
                                 resp.ad_metrics(ws.table("ad_details"), country),
                                 resp.located_requests(ws.table("ad_requests"), country))


def zoned(ws: Workspace, country: str = COUNTRY) -> DataFrame:
    return resp.attach_timezone(facts(ws, country), ws.table("zip_zones"))


def localized(ws: Workspace, country: str = COUNTRY) -> DataFrame:
    return resp.local_time(zoned(ws, country))


def tagged(ws: Workspace) -> DataFrame:
    return ws.once("tagged", lambda: ws.save(
        resp.landuse_tagging(localized(ws), ws.table("landuse_shapes")), "tagged_impressions",
        ["country", "dt"]))
