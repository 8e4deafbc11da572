"""Sharding by balanced label propagation: linked documents share a shard, and shards stay even.

Documents start in an order that keeps neighbours together, cut into even shards,
so only the few groups at the borders are split.  Each of those then takes the
shard that leaves the fewest of its links cut, as far as there is room, until no
cut link can be saved that way.  Room is made by documents without links, which
go the other way, so that every move is an exchange and the row counts never
change.  Everything here is built of DataFrame operations over a few numbers per
document; texts aren't shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.shared import save
from placelens.sources.tables import read_table

SHARDS = 16
BUCKETS = 256


def numbered(rows: DataFrame, within: list[str], order: list[str], name: str, bucket: Column | None = None) -> DataFrame:
    """Add column ``name``: the rows of each ``within`` numbered from 0 without gaps.

    The numbers come from buckets, by a hash of the first column of ``order`` if
    no other ``bucket`` is given, each counted on its own, plus the sizes of the
    buckets before it, so no task numbers a whole group.
    """
    split = rows.withColumn("_corpus_bucket", F.pmod(F.xxhash64(order[0]), F.lit(BUCKETS)) if bucket is None else bucket)
    keys = [*within, "_corpus_bucket"]
    before = F.sum("count").over(Window.partitionBy(*within).orderBy("_corpus_bucket")) - F.col("count")
    sizes = split.groupBy(*keys).count().select(*keys, before.alias("_corpus_before"))
    return (split.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
            .join(sizes, keys).withColumn(name, F.col(name) + F.col("_corpus_before")).drop("_corpus_bucket", "_corpus_before"))


def _gathered(at: dict[int, int], goal: int, room: int) -> dict[int, int]:
    """A group's rows per shard after up to ``room`` of them moved to ``goal``, from where the fewest are first."""
    after = {goal: 0} | at
    for shard in sorted(at, key=lambda s: (at[s], s)):
        if shard != goal:
            moved = min(room, at[shard])
            after[shard] -= moved
            after[goal] += moved
            room -= moved
    return {shard: n for shard, n in after.items() if n}


def propagate(groups: dict[int, dict[int, int]], spare: dict[int, int]) -> tuple[dict[int, dict[int, int]], dict[int, int]]:
    """The rows per shard of split ``groups``, and of rows without links (``spare``), once no group can save a cut link."""
    groups, spare, falling = dict(groups), dict(spare), True
    while falling:
        falling = False
        for link, at in sorted(groups.items()):
            goals = sorted({*at, max(spare, key=lambda s: (spare[s], s))})
            after = max((_gathered(at, goal, spare[goal]) for goal in goals), key=lambda x: sum(n * n for n in x.values()))
            if sum(n * n for n in after.values()) > sum(n * n for n in at.values()):
                for shard in {*at, *after}:
                    spare[shard] += at.get(shard, 0) - after.get(shard, 0)
                groups[link], falling = after, True
    return groups, spare


def _moves(link: int, before: dict[int, int], after: dict[int, int]) -> list[dict[str, int]]:
    """Which rows of a group, by their number ``low`` to ``high - 1`` in ``shard``, go ``to`` another."""
    wanted = [[shard, n - before.get(shard, 0)] for shard, n in sorted(after.items()) if n > before.get(shard, 0)]
    found = []
    for shard, n in sorted(before.items()):
        low, left = 0, n - after.get(shard, 0)
        while left > 0:
            moved = min(left, wanted[0][1])
            found.append({"link": link, "shard": shard, "low": low, "high": low + moved, "to": wanted[0][0]})
            low, left, wanted[0][1] = low + moved, left - moved, wanted[0][1] - moved
            if not wanted[0][1]:
                wanted.pop(0)
    return found


def _exchange(placed: DataFrame, shards: int) -> DataFrame:
    """Bring split groups together in ``placed`` (row, link, mate, shard), where link 0 has no neighbours.

    Only the groups at the borders of shards are split, so their counts are few.
    """
    here = placed.groupBy("link", "shard").count()
    split = here.groupBy("link").agg(F.collect_list(F.struct("shard", "count")).alias("at")).where("link = 0 or size(at) > 1")
    groups = {r["link"]: {x["shard"]: x["count"] for x in r["at"]} for r in split.collect()}
    spare = dict.fromkeys(range(shards), 0) | groups.pop(0, {})
    after, left = propagate(groups, spare)
    moves = [x for link in groups for x in _moves(link, groups[link], after[link])] + _moves(0, spare, left)
    if not moves:
        return placed
    table = placed.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(moves)), "array<struct<link: bigint, shard: int, low: bigint, high: bigint, to: int>>")))
    movable = F.col("link").isin([0, *groups])
    turns = numbered(placed.where(movable), ["link", "shard"], ["mate", "row"], "turn")
    moved = (turns.alias("r").join(F.broadcast(table.alias("m")), F.expr("r.link = m.link and r.shard = m.shard and turn >= low and turn < high"), "left")
             .select("row", "r.link", "mate", F.coalesce("to", "r.shard").alias("shard")))
    return placed.where(~movable).unionByName(moved)


def assign_shards(rows: DataFrame, link: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps) to ``rows``.

    Rows with an equal value of ``link`` are neighbours; null has none.  Shards
    differ by one row at most.  A group of neighbours larger than a shard fills
    as few shards as there is room for.  Repeated rows are rows of their own.
    ``rows`` is saved once, as several steps come back to it.
    """
    named = save(rows.withColumn("_corpus_row", F.monotonically_increasing_id()), "shard-rows")
    total = named.count()
    most = max(1, total // (4 * shards))
    links = named.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("_corpus_link")).agg(F.count("*").alias("_corpus_size")).where("_corpus_size > 1")
    # Large groups are numbered in parts, in buckets that follow each other.
    part = F.when(F.col("_corpus_size") > most, F.pmod(F.xxhash64("_corpus_row"), F.ceil(F.col("_corpus_size") / most)) + 1).otherwise(0)
    start = (named.join(links, F.col(link) == F.col("_corpus_link"), "left")
             .select(F.col("_corpus_row").alias("row"), part.alias("part"),
                     F.when(F.col("_corpus_size") > 1, F.xxhash64("_corpus_link").bitwiseOR(F.lit(1))).otherwise(0).alias("link"))
             .withColumn("mate", F.when(F.col("link") == 0, F.xxhash64("row")).otherwise(F.xxhash64("link", "part"))))
    bucket = F.pmod(F.when(F.col("link") == 0, F.col("mate")).otherwise(F.xxhash64("link")), F.lit(BUCKETS)) * F.lit(1 << 40) + F.col("part")
    placed = save(numbered(start, [], ["mate", "row"], "place", bucket).select(
        "row", "link", "mate", F.expr(f"cast(place * {shards} div {max(1, total)} as int)").alias("shard")), "shard-places")
    placed = _exchange(placed, shards)
    placed = numbered(placed.select(F.col("row").alias("_corpus_id"), "shard"), ["shard"], ["_corpus_id"], "slot")
    return named.join(placed, F.col("_corpus_row") == F.col("_corpus_id")).drop("_corpus_row", "_corpus_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document; documents of equal text are neighbours."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text"))
    return assign_shards(rows, "same_text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
