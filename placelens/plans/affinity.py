"""Store affinity scoring and brand trimming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import affinity as aff
from placelens.operators import homes
from placelens.operators import pings as pg
from placelens.operators import trimming as trim
from placelens.plans import chains
from placelens.plans.workspace import Workspace

from placelens.plans.sql import fragments as sqlf

# DuckDB statements of what the affinity jobs return.
COVERAGE_SCORES_SQL = (f"WITH {sqlf.AFFINITY}, c AS (SELECT poiid, geoblkid, CAST(v AS DOUBLE) / t AS score, "
                       "row_number() OVER (PARTITION BY poiid ORDER BY v DESC, geoblkid) AS rank "
                       "FROM cnt JOIN tot USING (poiid) WHERE t > 20 AND v > 1) SELECT * FROM c WHERE rank <= 50")
CONTRAST_SCORES_SQL = (f"WITH {sqlf.AFFINITY}, k AS (SELECT * FROM okev WHERE v > 1 AND u > 20), "
                       "c AS (SELECT brandid, poiid, geoblkid, con / max(con) OVER (PARTITION BY poiid) AS score, "
                       "row_number() OVER (PARTITION BY poiid ORDER BY con DESC, geoblkid) AS rank FROM k) "
                       "SELECT * FROM c WHERE rank <= 50")
CONTRAST_SCORES_FILTERED_SQL = (
    f"WITH {sqlf.AFFINITY}, cand AS (SELECT * FROM okev WHERE v > 2 AND v > 0.01 * t AND u > 20), "
    "b AS (SELECT poiid, max(cov) AS bestcov, max(con) AS best FROM cand GROUP BY poiid), "
    "s AS (SELECT b.poiid, coalesce(max(c.con) FILTER (WHERE c.con < b.best), b.best) AS second "
    "FROM b JOIN cand c USING (poiid) GROUP BY b.poiid, b.best), "
    "k AS (SELECT c.*, c.con / b.best AS score FROM cand c JOIN b USING (poiid) JOIN s USING (poiid) "
    "WHERE c.cov > 0.10 * b.bestcov AND c.con > 0.15 * s.second), "
    "r AS (SELECT brandid, poiid, geoblkid, score, row_number() OVER (PARTITION BY poiid ORDER BY con DESC, "
    "geoblkid) AS rank FROM k) SELECT * FROM r WHERE rank <= 50")
BRAND_LOYAL_VISITORS_SQL = f"WITH {sqlf.AFFINITY} SELECT * FROM loyal"
LOYAL_VISITOR_TOTALS_SQL = (f"WITH {sqlf.AFFINITY} SELECT brandid, poiid, count(*) AS totviscnt FROM loyal "
                            "GROUP BY ALL")
LOYAL_BLOCK_COUNTS_SQL = f"WITH {sqlf.AFFINITY} SELECT brandid, poiid, geoblkid, v AS blkviscnt FROM cnt"
SCORE_EVIDENCE_SQL = (f"WITH {sqlf.AFFINITY} SELECT brandid, poiid, t AS totviscnt, geoblkid, v AS blkviscnt, "
                      "u AS blkuidcnt FROM ev")
COVERAGE_SCORES_FILTERED_SQL = (
    f"WITH {sqlf.AFFINITY}, b AS (SELECT poiid, geoblkid, v, CAST(v AS DOUBLE) / t AS score FROM cnt "
    "JOIN tot USING (poiid) WHERE t > 20 AND v > 1 AND v > 0.01 * t), "
    "k AS (SELECT * FROM b WHERE score >= 0.2 * (SELECT max(score) FROM b b2 WHERE b2.poiid = b.poiid)), "
    "r AS (SELECT poiid, geoblkid, score, row_number() OVER (PARTITION BY poiid ORDER BY v DESC, geoblkid) "
    "AS rank FROM k) SELECT * FROM r WHERE rank <= 50")
CONTRAST_SCORES_TARGET_SQL = f"WITH {sqlf.TRIMMING} SELECT * FROM tgt"
BRAND_BLOCK_MAX_SQL = f"WITH {sqlf.TRIMMING} SELECT * FROM bmax"
BRAND_QUARTILES_SQL = f"WITH {sqlf.TRIMMING} SELECT * FROM q"
TRIM_LOW_BLOCKS_SQL = f"WITH {sqlf.TRIMMING} SELECT * FROM kept"
RETAINED_POI_SCORES_SQL = (f"WITH {sqlf.TRIMMING} SELECT brandid, poiid, geoblkid, score FROM tgt "
                           "SEMI JOIN kept USING (brandid, geoblkid)")
TRIM_AUDIT_SQL = (f"WITH {sqlf.TRIMMING} SELECT brandid, a.cnt1, b.cnt2 FROM "
                  "(SELECT brandid, count(*) AS cnt1 FROM bmax GROUP BY brandid) a JOIN "
                  "(SELECT brandid, count(*) AS cnt2 FROM kept GROUP BY brandid) b USING (brandid)")


def brand_loyal_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Loyal (store, device) pairs with the store's brand."""
    return chains.loyal(Workspace.open(spark, root, "brand_loyal_visitors"))


def loyal_visitor_totals(spark: SparkSession, root: str) -> DataFrame:
    """``T``: loyal visitors per store."""
    return chains.loyal_totals(Workspace.open(spark, root, "loyal_visitor_totals"))


def loyal_block_counts(spark: SparkSession, root: str) -> DataFrame:
    """``v``: a store's loyal visitors seen in each block during the snapshot."""
    return chains.loyal_counts(Workspace.open(spark, root, "loyal_block_counts"))


def score_evidence(spark: SparkSession, root: str) -> DataFrame:
    """``T``, ``v`` and ``u`` on one row per store and block."""
    return chains.evidence(Workspace.open(spark, root, "score_evidence"))


def coverage_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score type 3: coverage, top 50 per store."""
    ws = Workspace.open(spark, root, "coverage_scores")
    return aff.coverage_scores(chains.loyal_counts(ws), chains.loyal_totals(ws))


def coverage_scores_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Score type 0: coverage after share and relative-best cuts, top 50 per store."""
    ws = Workspace.open(spark, root, "coverage_scores_filtered")
    return aff.coverage_scores_filtered(chains.loyal_counts(ws), chains.loyal_totals(ws))


def contrast_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score type 4: contrast normalised to the store's best, top 50."""
    ws = Workspace.open(spark, root, "contrast_scores")
    return aff.contrast_scores(chains.evidence(ws), ws.table("pois"))


def contrast_scores_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Score type 1: contrast after coverage and runner-up cuts, top 50."""
    ws = Workspace.open(spark, root, "contrast_scores_filtered")
    return aff.contrast_scores_filtered(chains.evidence(ws), ws.table("pois"))


def contrast_scores_target(spark: SparkSession, root: str) -> DataFrame:
    """Contrast scores for targeting: ``u > 10`` and no cap."""
    return chains.target_scores(Workspace.open(spark, root, "contrast_scores_target"))


def store_affinity_scoring(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end affinity job: all four affinity families as one long result.

    Each family is also written as a table partitioned by score type.
    """
    ws = Workspace.open(spark, root, "store_affinity_scoring")
    fams = chains.affinity_families(ws)
    tagged = [df.select("poiid", "geoblkid", F.lit(t).cast("int").alias("score_type"), "score", "rank")
              for t, df in sorted(fams.items())]
    written = [ws.save(df, f"affinity_scores_type{t}", ["score_type"]) for t, df in zip(sorted(fams), tagged)]
    return reduce(lambda a, b: a.unionByName(b), written)


def brand_block_max(spark: SparkSession, root: str) -> DataFrame:
    """Best targeting contrast score of a brand in each block."""
    return chains.brand_max(Workspace.open(spark, root, "brand_block_max"))


def brand_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower and upper quartiles of each brand's block scores."""
    return trim.brand_quartiles(chains.brand_max(Workspace.open(spark, root, "brand_quartiles")))


def brand_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate brand score quartiles from a bounded per-brand sketch."""
    ws = Workspace.open(spark, root, "brand_quartiles_approx")
    return trim.brand_quartiles(chains.brand_max(ws), exact=False, accuracy=accuracy)


def trim_low_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Brand blocks strictly above the brand's lower quartile."""
    return chains.trimmed(Workspace.open(spark, root, "trim_low_blocks"))


def retained_poi_scores(spark: SparkSession, root: str) -> DataFrame:
    """Store targeting scores restricted to brand blocks that survived trimming."""
    return chains.retained(Workspace.open(spark, root, "retained_poi_scores"))


def trim_audit(spark: SparkSession, root: str) -> DataFrame:
    """Blocks per brand before and after trimming."""
    ws = Workspace.open(spark, root, "trim_audit")
    return trim.trim_audit(chains.brand_max(ws), chains.trimmed(ws))


STORE_AFFINITY_SCORING_SQL = (f"WITH {sqlf.FAMILIES} SELECT poiid, geoblkid, 0 AS score_type, score, rank FROM w0 "
                              "UNION ALL SELECT poiid, geoblkid, 1, score, rank FROM w1 UNION ALL "
                              "SELECT poiid, geoblkid, 3, score, rank FROM w3 UNION ALL "
                              "SELECT poiid, geoblkid, 4, score, rank FROM w4")


STORE_DISTANCE_PROFILE_SQL = f"""
WITH {sqlf.VISITS}, loyal AS (SELECT DISTINCT poiid, uid FROM pv WHERE uid IS NOT NULL),
box AS (SELECT polygon_id % 1000000000 AS poiid, polygon_id, [v.lon FOR v IN rings[1]] AS x, [v.lat FOR v IN rings[1]] AS y FROM fence_shapes),
pos AS (SELECT poiid, arg_max((list_min(x) + list_max(x)) / 2, polygon_id) AS lon, arg_max((list_min(y) + list_max(y)) / 2, polygon_id) AS lat FROM box GROUP BY poiid),
far AS (SELECT poiid, uid, 2 * 6371.0 * asin(least(1.0, sqrt(sin(radians(latitude - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) AS km
    FROM loyal JOIN pos USING (poiid) JOIN pings USING (uid)
    WHERE cntry = 'us' AND loc_score = 'tll' AND too_freq_uid = false AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT poiid, list_max([b FOR b IN [0, 1, 2, 5, 10, 20, 50] IF b <= km]) AS bucket_km, count(DISTINCT uid) AS visitors, count(*) AS requests
FROM far GROUP BY ALL"""


def store_distance_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far from each store its loyal visitors are active, by distance bucket."""
    ws = Workspace.open(spark, root, "store_distance_profile")
    requests = pg.countable_pings(pg.lean_requests(ws.table("pings"), chains.COUNTRY))
    return aff.store_distance_profile(chains.loyal(ws), requests, ws.table("fence_shapes"))


STORE_TRADE_AREAS_SQL = f"""
WITH {sqlf.HOURLY}, {sqlf.VISITS}, loyal AS (SELECT DISTINCT poiid, uid FROM pv WHERE uid IS NOT NULL),
l AS (SELECT geoblkid, uid, timezone('America/Chicago', timezone('UTC', CAST(dt AS TIMESTAMP) + hour * INTERVAL 1 HOUR)) AS t FROM hourly WHERE uid IS NOT NULL),
n AS (SELECT uid, geoblkid, count(DISTINCT CAST(t AS DATE)) AS nights FROM l WHERE hour(t) >= 22 OR hour(t) < 6 GROUP BY ALL),
home AS (SELECT uid, geoblkid FROM n QUALIFY row_number() OVER (PARTITION BY uid ORDER BY nights DESC, geoblkid) = 1),
a AS (SELECT poiid, geoblkid, count(*) AS visitors FROM loyal JOIN home USING (uid) GROUP BY ALL)
SELECT *, visitors / (SELECT sum(visitors) FROM a x WHERE x.poiid = a.poiid) AS share,
    visitors / (SELECT count(*) FROM home h WHERE h.geoblkid = a.geoblkid) AS penetration FROM a"""


def store_trade_areas(spark: SparkSession, root: str) -> DataFrame:
    """Where each store's customers live, and its share of each block's residents."""
    ws = Workspace.open(spark, root, "store_trade_areas")
    return homes.store_trade_areas(chains.loyal(ws), ws.save(homes.home_blocks(chains.hourly(ws)), "home_blocks"))
