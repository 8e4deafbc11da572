"""Common table expressions shared by the DuckDB statements."""

# Odd number of crossings of the ray from (px, py) towards +lon with ring R.
_RING = ("(len(list_filter(range(1, len({r})), lambda i: (({r}[i].lat > py) != ({r}[i+1].lat > py)) "
         "and px < ({r}[i+1].lon - {r}[i].lon) * (py - {r}[i].lat) / ({r}[i+1].lat - {r}[i].lat) "
         "+ {r}[i].lon)) % 2 = 1)")
# Inside the first ring and in no other ring.
INSIDE = (_RING.format(r="g.rings[1]") + " and not coalesce(list_bool_or(list_transform(g.rings[2:], "
          "lambda rr: " + _RING.format(r="rr") + ")), false)")


def layer(table: str, name: str, extra: str = "") -> str:
    """A polygon layer with bounding boxes, as CTE ``name``."""
    return (f"{name} AS (SELECT polygon_id, rings{extra}, "
            "list_min([v.lon for v in flatten(rings)]) AS x0, list_max([v.lon for v in flatten(rings)]) AS x1, "
            "list_min([v.lat for v in flatten(rings)]) AS y0, list_max([v.lat for v in flatten(rings)]) AS y1 "
            f"FROM {table} WHERE polygon_id IS NOT NULL)")


def hits(points: str, polys: str, name: str, extra: str = "") -> str:
    """(rid, polygon_id) of every containing polygon, as CTE ``name``; points carry rid, px, py."""
    return (f"{name} AS (SELECT p.rid, g.polygon_id{extra} FROM {points} p JOIN {polys} g "
            "ON p.px BETWEEN g.x0 AND g.x1 AND p.py BETWEEN g.y0 AND g.y1 AND " + INSIDE + ")")


# Lean pings counted by block: us, 'tll', not a too-frequent device.
HOURLY = ("lp AS MATERIALIZED (SELECT row_number() OVER () AS rid, uid, dt, hour, lon AS px, lat AS py FROM "
          "(SELECT uid, dt, hour, longitude AS lon, latitude AS lat FROM pings WHERE cntry = 'us' "
          "AND loc_score = 'tll' AND too_freq_uid = false)), "
          + layer("block_shapes", "blk") + ", " + hits("lp", "blk", "bh") + ", "
          "first_blk AS (SELECT rid, min(polygon_id) AS geoblkid FROM bh GROUP BY rid), "
          "hourly AS (SELECT geoblkid, uid, dt, hour, count(*) AS reqcnt FROM lp JOIN first_blk USING (rid) "
          "GROUP BY ALL)")

DAILY = ("daily AS (SELECT geoblkid, uid, dt, sum(reqcnt) AS reqcnt, count(*) AS hourcnt FROM hourly "
         "GROUP BY ALL)")

WEEKLY = ("weekly AS (SELECT geoblkid, uid, strftime(e - 7, '%y%m%d') || strftime(e, '%y%m%d') AS weekcode, "
          "sum(reqcnt) AS reqcnt, sum(hourcnt) AS hourcnt, count(*) AS daycnt FROM "
          "(SELECT *, CAST(dt + CAST((8 - isodow(dt)) % 7 AS INTEGER) AS DATE) AS e FROM daily) GROUP BY ALL)")

SNAPSHOT = ("snap AS (SELECT geoblkid, uid, sum(reqcnt) AS reqcnt, sum(hourcnt) AS hourcnt, "
            "sum(daycnt) AS daycnt FROM weekly WHERE weekcode BETWEEN '160425160502' AND '160523160530' "
            "GROUP BY ALL)")

STATS = "st AS (SELECT geoblkid, count(*) AS uidcnt, sum(reqcnt) AS reqcnt FROM snap GROUP BY geoblkid)"

SUPPLY = ("sup AS (SELECT geoblkid, count(*) AS uidcnt, sum(reqcnt) AS reqcnt FROM weekly "
          "WHERE weekcode = '160509160516' GROUP BY geoblkid)")

ACTIVITY = ", ".join([HOURLY, DAILY, WEEKLY, SNAPSHOT, STATS, SUPPLY])

VISITS = ("tp AS MATERIALIZED (SELECT row_number() OVER () AS rid, *, longitude AS px, latitude AS py FROM pings "
          "WHERE cntry = 'us' AND loc_score = 'tll' AND is_repeated_user = true AND too_freq_uid = false), "
          + layer("fence_shapes", "fz") + ", " + hits("tp", "fz", "fh") + ", "
          "fp AS (SELECT rid, poi, max(CASE WHEN polygon_id = poi THEN 1 ELSE 0 END) AS instore, "
          "max(CASE WHEN polygon_id = poi + 1000000000 THEN 1 ELSE 0 END) AS onlot FROM "
          "(SELECT rid, polygon_id, CASE WHEN polygon_id >= 1000000000 THEN polygon_id - 1000000000 "
          "ELSE polygon_id END AS poi FROM fh) GROUP BY rid, poi), "
          "visits AS (SELECT request_id, r_timestamp, hour, pub_id, tsrc_id, latitude AS lat, "
          "longitude AS lon, poi, instore, onlot, uid, uid_type, uid_hash_type, user_ip, sp_user_age, "
          "sp_user_gender, age, gender, cntry, dt FROM tp JOIN fp USING (rid)), "
          "pv AS (SELECT DISTINCT p.brandid, p.poiid, v.uid, f.fencetype FROM visits v "
          "JOIN pois p ON v.poi = p.poiid JOIN (VALUES ('instore'), ('onlot')) f(fencetype) "
          "ON (f.fencetype = 'instore' AND v.instore = 1) OR (f.fencetype = 'onlot' AND v.onlot = 1)), "
          "bv AS (SELECT DISTINCT brandid, uid, fencetype FROM pv)")

TARGETING = (ACTIVITY + ", " + VISITS + ", "
             "bbs AS (SELECT b.brandid, s.geoblkid, b.fencetype, count(*) AS uidcnt, sum(s.reqcnt) AS reqcnt "
             "FROM bv b JOIN snap s ON b.uid = s.uid GROUP BY ALL), "
             "pbs AS (SELECT b.brandid, b.poiid, s.geoblkid, b.fencetype, count(*) AS uidcnt, "
             "sum(s.reqcnt) AS reqcnt FROM pv b JOIN snap s ON b.uid = s.uid GROUP BY ALL), "
             "sc AS (SELECT b.brandid, b.geoblkid, b.fencetype, CAST(b.uidcnt AS DOUBLE) / s.uidcnt AS score, "
             "b.uidcnt AS viscnt, b.reqcnt AS visreqcnt, s.uidcnt AS uidcnt, s.reqcnt AS uidreqcnt "
             "FROM bbs b JOIN st s USING (geoblkid)), "
             "el AS (SELECT * FROM sc WHERE EXISTS (SELECT 1 FROM pbs WHERE pbs.brandid IS NOT DISTINCT FROM "
             "sc.brandid AND pbs.fencetype = sc.fencetype AND pbs.geoblkid = sc.geoblkid AND pbs.uidcnt > 2) "
             "AND geoblkid IN (SELECT geoblkid FROM st WHERE uidcnt >= 10)), "
             "reach AS (SELECT el.brandid, el.fencetype, el.geoblkid, el.score, sum(sup.reqcnt) OVER "
             "(PARTITION BY el.brandid, el.fencetype ORDER BY el.score DESC, el.geoblkid "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS aggreqcnt FROM el JOIN sup USING (geoblkid)), "
             "cr AS (SELECT brandid, fencetype, geoblkid, score, aggreqcnt, "
             "CAST(aggreqcnt AS DOUBLE) / (SELECT sum(reqcnt) FROM sup) AS aggreqpct FROM reach)")

_AFFINITY_TAIL = (
    "loyal AS (SELECT DISTINCT brandid, poiid, uid FROM pv), "
    "tot AS (SELECT poiid, count(*) AS t FROM loyal GROUP BY poiid), "
    "cnt AS (SELECT l.brandid, l.poiid, s.geoblkid, count(*) AS v FROM loyal l JOIN snap s "
    "ON l.uid = s.uid GROUP BY ALL), "
    "ev AS (SELECT c.brandid, c.poiid, tot.t, c.geoblkid, c.v, st.uidcnt AS u FROM cnt c "
    "JOIN tot USING (poiid) JOIN st USING (geoblkid)), "
    "okev AS (SELECT ev.*, CAST(v AS DOUBLE) / t AS cov, CAST(v AS DOUBLE) / u AS con FROM ev "
    "JOIN pois p USING (poiid) WHERE p.brandid IS NOT NULL AND p.hashkey IS NOT NULL AND t > 20)")

AFFINITY = ACTIVITY + ", " + VISITS + ", " + _AFFINITY_TAIL


# Targeting contrast scores, brand maxima, quartiles and kept blocks.
TRIMMING = (AFFINITY + ", cand AS (SELECT * FROM okev WHERE v > 2 AND v > 0.01 * t AND u > 10), "
           "b AS (SELECT poiid, max(cov) AS bestcov, max(con) AS best FROM cand GROUP BY poiid), "
           "s AS (SELECT b.poiid, coalesce(max(c.con) FILTER (WHERE c.con < b.best), b.best) AS second "
           "FROM b JOIN cand c USING (poiid) GROUP BY b.poiid, b.best), "
           "tgt AS (SELECT c.brandid, c.poiid, c.geoblkid, c.con / b.best AS score, row_number() OVER "
           "(PARTITION BY c.poiid ORDER BY c.con DESC, c.geoblkid) AS rank FROM cand c JOIN b USING (poiid) "
           "JOIN s USING (poiid) WHERE c.cov > 0.10 * b.bestcov AND c.con > 0.15 * s.second), "
           "bmax AS (SELECT brandid, geoblkid, max(score) AS score FROM tgt GROUP BY ALL), "
           "q AS (SELECT brandid, quantile_cont(score, 0.25) AS pctl25, quantile_cont(score, 0.75) AS pctl75 "
           "FROM bmax GROUP BY brandid), "
           "kept AS (SELECT bmax.* FROM bmax JOIN q USING (brandid) WHERE score > pctl25)")


def fixed5(x: str) -> str:
    """SQL text of a score rounded to 5 decimals, written with exactly 5 decimals."""
    return f"CAST(CAST(round({x}, 5) AS DECIMAL(38, 5)) AS VARCHAR)"


# All five score families (w0..w4), then stacked and merged.
FAMILIES = (
    TARGETING + ", " + _AFFINITY_TAIL + ", "
    "w3 AS (SELECT * FROM (SELECT poiid, geoblkid, CAST(v AS DOUBLE) / t AS score, row_number() OVER "
    "(PARTITION BY poiid ORDER BY v DESC, geoblkid) AS rank FROM cnt JOIN tot USING (poiid) "
    "WHERE t > 20 AND v > 1) WHERE rank <= 50), "
    "w0b AS (SELECT poiid, geoblkid, v, CAST(v AS DOUBLE) / t AS score FROM cnt JOIN tot USING (poiid) "
    "WHERE t > 20 AND v > 1 AND v > 0.01 * t), "
    "w0 AS (SELECT * FROM (SELECT poiid, geoblkid, score, row_number() OVER (PARTITION BY poiid "
    "ORDER BY v DESC, geoblkid) AS rank FROM w0b WHERE score >= 0.2 * (SELECT max(score) FROM w0b x "
    "WHERE x.poiid = w0b.poiid)) WHERE rank <= 50), "
    "w4 AS (SELECT * FROM (SELECT brandid, poiid, geoblkid, con / max(con) OVER (PARTITION BY poiid) AS score, "
    "row_number() OVER (PARTITION BY poiid ORDER BY con DESC, geoblkid) AS rank FROM okev "
    "WHERE v > 1 AND u > 20) WHERE rank <= 50), "
    "c1 AS (SELECT * FROM okev WHERE v > 2 AND v > 0.01 * t AND u > 20), "
    "b1 AS (SELECT poiid, max(cov) AS bestcov, max(con) AS best FROM c1 GROUP BY poiid), "
    "s1 AS (SELECT b1.poiid, coalesce(max(c1.con) FILTER (WHERE c1.con < b1.best), b1.best) AS second "
    "FROM b1 JOIN c1 USING (poiid) GROUP BY b1.poiid, b1.best), "
    "w1 AS (SELECT * FROM (SELECT c1.brandid, c1.poiid, c1.geoblkid, c1.con / b1.best AS score, "
    "row_number() OVER (PARTITION BY c1.poiid ORDER BY c1.con DESC, c1.geoblkid) AS rank FROM c1 "
    "JOIN b1 USING (poiid) JOIN s1 USING (poiid) WHERE c1.cov > 0.10 * b1.bestcov "
    "AND c1.con > 0.15 * s1.second) WHERE rank <= 50), "
    "pts AS (SELECT p.brandid, p.poiid, p.geoblkid, p.fencetype, cr.aggreqpct FROM pbs p "
    "JOIN cr USING (brandid, geoblkid, fencetype)), "
    "own AS (SELECT brandid, geoblkid, min(poiid) AS poiid FROM pts GROUP BY ALL), "
    "w2 AS (SELECT poiid, geoblkid, min(ceil(aggreqpct * 0.75 * 100000.0) * 0.00001) AS score "
    "FROM pts SEMI JOIN own USING (brandid, geoblkid, poiid) GROUP BY ALL), "
    "stacked AS (SELECT poiid, geoblkid, 0 AS score_type, score FROM w0 UNION ALL "
    "SELECT poiid, geoblkid, 1, score FROM w1 UNION ALL SELECT poiid, geoblkid, 2, score FROM w2 UNION ALL "
    "SELECT poiid, geoblkid, 3, score FROM w3 UNION ALL SELECT poiid, geoblkid, 4, score FROM w4), "
    "merged AS (SELECT * FROM stacked WHERE score_type = 2 OR poiid IN (SELECT poiid FROM stacked "
    "WHERE score_type IN (0, 1, 3, 4) GROUP BY poiid HAVING count(DISTINCT score_type) = 4)), "
    "blocks AS (SELECT poiid, geoblkid, CAST(geoblkid AS VARCHAR) || ':[' || string_agg("
    "'{\"Type\": ' || score_type || ', \"Score\": ' || " + fixed5("score") + " || '}', ', ' "
    "ORDER BY score_type) || ']' AS entry FROM merged GROUP BY poiid, geoblkid), "
    "feed AS (SELECT p.hashkey, string_agg(b.entry, ',' ORDER BY b.geoblkid) AS scores, p.brandid "
    "FROM blocks b JOIN pois p USING (poiid) WHERE p.hashkey IS NOT NULL GROUP BY p.hashkey, p.brandid)")

# The number under "ctr" in an ad's model output; broken texts give null.
CTR = ("CASE WHEN json_valid(science_info.info) AND starts_with(ltrim(science_info.info), '{') THEN "
       "TRY_CAST(json_extract_string(science_info.info, '$.ctr') AS DOUBLE) END")

RESPONSE = ("imp AS (SELECT header.request_id AS request_id, prod_type, country, dt, hour FROM ad_tracking "
            "WHERE country = 'us' AND action_type = 'AD_IMPRESSION'), "
            "met AS (SELECT header.request_id AS request_id, "
            + CTR + " AS ctr, "
            "CASE WHEN json_valid(science_info.info) AND starts_with(ltrim(science_info.info), '{') THEN "
            "TRY_CAST(json_extract_string(science_info.info, '$.sar') AS DOUBLE) END AS sar, "
            "prod_type, country, dt, hour FROM ad_details WHERE country = 'us' AND science_info IS NOT NULL "
            "AND science_info.info IS NOT NULL), "
            "loc AS (SELECT header.request_id AS request_id, sl_location.location.latitude AS latitude, "
            "sl_location.location.longitude AS longitude, sl_location.location.zip AS zipcode, country, dt "
            "FROM ad_requests WHERE country = 'us' AND fill = 'fill' AND location_score = '95+' "
            "AND sl_location IS NOT NULL AND sl_location.location IS NOT NULL), "
            "facts AS (SELECT loc.latitude, loc.longitude, loc.zipcode, imp.request_id, met.ctr, met.sar, "
            "imp.country, imp.dt, imp.hour FROM imp JOIN met ON imp.country = met.country AND imp.dt = met.dt "
            "AND imp.hour = met.hour AND imp.prod_type = met.prod_type AND imp.request_id = met.request_id "
            "JOIN loc ON loc.request_id = imp.request_id AND loc.country = imp.country AND loc.dt = imp.dt), "
            "zoned AS (SELECT f.*, z.timezone FROM facts f JOIN zip_zones z ON f.zipcode = z.zipcode "
            "WHERE z.timezone IN (SELECT name FROM pg_timezone_names())), "
            "lt AS MATERIALIZED (SELECT row_number() OVER () AS rid, *, longitude AS px, latitude AS py, "
            "timezone(timezone, timezone('UTC', CAST(dt AS TIMESTAMP) + hour * INTERVAL 1 HOUR)) AS lts "
            "FROM zoned), "
            + layer("landuse_shapes", "lu", ", cat") + ", " + hits("lt", "lu", "lh", ", g.cat") + ", "
            "firstlu AS (SELECT rid, min(polygon_id) AS pid FROM lh GROUP BY rid), "
            "lucat AS (SELECT lh.rid, min(lh.cat) AS cat FROM lh JOIN firstlu f ON lh.rid = f.rid "
            "AND lh.polygon_id = f.pid GROUP BY lh.rid), "
            "tagged AS (SELECT lt.request_id, lt.ctr, lt.sar, lt.country, lt.dt, lt.hour, CAST(lts AS DATE) AS "
            "local_dt, hour(lts) AS local_hour, lucat.cat FROM lt JOIN lucat USING (rid) "
            "WHERE lucat.cat IS NOT NULL)")
