"""Choosing the blocks that reach the most of a brand's visitors within a budget.

A block costs its requests, and a visitor counts once however many chosen blocks see
the device.  The plan always adds the affordable block with the most new visitors per
request.  Visitors are first reduced to their sets of blocks, and equal sets counted.

One pass over the sets finds many blocks of every brand's plan.  New visitors of a
block only get fewer as others are added, so the best blocks of a brand can be compared
among themselves for as long as the best of them beats what the next block had at the
start.  For that, one task gets the visitors' sets cut down to these blocks.  A pass
takes as many blocks as together stand in ``MOST_ENTRIES`` sets, and at least ``BATCH``,
which differ in at most ``2 ** BATCH`` ways; so what one brand sends to a task is
bounded, whatever its number of visitors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH = 16
MOST_ENTRIES = 1_000_000
_PLAN = "brandid long, geoblkid long, rank int, reqcnt long, reached long"
_ARROW_PLAN = pa.schema([("brandid", pa.int64()), ("geoblkid", pa.int64()), ("rank", pa.int32()), ("reqcnt", pa.int64()), ("reached", pa.int64())])


def visitor_blocks(brand_visitors: DataFrame, snapshot: DataFrame, supply: DataFrame) -> DataFrame:
    """How many visitors (``n``) of a brand were seen in exactly the ``blocks``, of those that ``supply`` has."""
    seen = (snapshot.where(F.col("uid").isNotNull()).join(supply.select("geoblkid"), "geoblkid", "left_semi")
            .groupBy("uid").agg(F.array_sort(F.collect_set("geoblkid")).alias("blocks")))
    visitors = brand_visitors.where(F.col("brandid").isNotNull() & F.col("uid").isNotNull()).select("brandid", "uid").distinct()
    return visitors.join(seen, "uid").groupBy("brandid", "blocks").agg(F.count("*").alias("n"))


def _add_best(shared: pa.Table, candidates: pa.Table) -> pa.Table:
    """The next blocks of one brand's plan, from its best candidates and the visitors (``n``) that each set of them reaches."""
    rows = candidates.sort_by("geoblkid").to_pylist()
    bound = next(((-r["n"] / r["reqcnt"], r["geoblkid"]) for r in rows if not r["listed"]), None)
    rows = [r for r in rows if r["listed"]]
    ids, cost = (np.array([r[c] for r in rows], np.int64) for c in ("geoblkid", "reqcnt"))
    sets, n = pa.concat_arrays(shared["blocks"].chunks), shared["n"].to_numpy()
    sizes, blocks = np.diff(sets.offsets.to_numpy()), np.searchsorted(ids, sets.flatten().to_numpy())
    firsts = np.cumsum(sizes) - sizes
    by_block = np.argsort(blocks, kind="stable")
    holders, bounds = np.repeat(np.arange(len(n)), sizes)[by_block], np.searchsorted(blocks[by_block], np.arange(len(ids) + 1))

    def visitors(some: np.ndarray) -> np.ndarray:
        """How many visitors of some sets each block reaches."""
        many = sizes[some]
        entries = np.repeat(firsts[some] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.bincount(blocks[entries], np.repeat(n[some], many), len(ids)).astype(np.int64)

    new, left = visitors(np.arange(len(n))), np.ones(len(n), bool)
    budget, rank, reached, plan = rows[0]["budget"], rows[0]["ranked"], rows[0]["reached"], []
    while True:
        rates = np.where(cost <= budget, new / cost, 0)
        best = int(rates.argmax())  # the lowest id among equals
        if rates[best] == 0 or (bound is not None and (-rates[best], ids[best]) > bound):
            return pa.Table.from_pylist(plan, _ARROW_PLAN)
        budget, rank, reached = budget - int(cost[best]), rank + 1, reached + int(new[best])
        plan.append({"brandid": rows[best]["brandid"], "geoblkid": int(ids[best]), "rank": rank, "reqcnt": int(cost[best]), "reached": reached})
        added = holders[bounds[best]:bounds[best + 1]]
        added = added[left[added]]
        left[added] = False
        new -= visitors(added)


def brand_reach_plan(sets: DataFrame, supply: DataFrame, save: Callable[[DataFrame, str], DataFrame], share: float = 0.05,
                     most_entries: int = MOST_ENTRIES) -> DataFrame:
    """Each brand's plan: its blocks in the order chosen, and the visitors ``reached`` so far.

    The blocks of a brand cost together at most ``share`` of all requests in ``supply``.
    ``sets`` are :func:`visitor_blocks`, read from a written table.  ``save`` writes a table
    under a name and scans it back; every pass over the sets writes the blocks that it adds.
    """
    budget = F.floor(supply.agg(F.sum("reqcnt")).scalar() * F.lit(share))
    plan = sets.sparkSession.createDataFrame([], _PLAN)
    best_first = Window.partitionBy("brandid").orderBy(F.desc(F.col("n") / F.col("reqcnt")), "geoblkid")
    up_to = F.sum("sets").over(best_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turn = 0
    while True:
        so_far = plan.groupBy("brandid").agg(F.collect_list("geoblkid").alias("chosen"), F.sum("reqcnt").alias("spent"),
                                             F.max("rank").alias("ranked"), F.max("reached").alias("reached"))
        open_sets = sets.join(so_far, "brandid", "left").where(F.col("chosen").isNull() | ~F.arrays_overlap("blocks", "chosen"))
        state = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("spent", "ranked", "reached")]
        gains = (open_sets.select("brandid", "n", "spent", "ranked", "reached", F.explode("blocks").alias("geoblkid"))
                 .groupBy("brandid", "geoblkid").agg(F.sum("n").alias("n"), F.count("*").alias("sets"), *state)
                 .join(supply.select("geoblkid", "reqcnt"), "geoblkid").withColumn("budget", budget - F.col("spent"))
                 .where("reqcnt <= budget").withColumns({"place": F.row_number().over(best_first), "up_to": up_to})
                 .withColumn("listed", (F.col("place") <= BATCH) | (F.col("up_to") <= most_entries))
                 # The first block that isn't listed stays as the bound.
                 .where(F.col("listed") | (F.col("place") == BATCH + 1) | ((F.col("place") > BATCH) & (F.col("up_to") - F.col("sets") <= most_entries))))
        candidates = save(gains.select("brandid", "geoblkid", "n", "reqcnt", "budget", "ranked", "reached", "listed"), f"candidates_{turn}")
        if candidates.isEmpty():
            return plan
        shared = (open_sets.select("brandid", "n", "blocks", F.monotonically_increasing_id().alias("id"))
                  .select("brandid", "n", "id", F.explode("blocks").alias("geoblkid"))
                  .join(candidates.where("listed").select("brandid", "geoblkid"), ["brandid", "geoblkid"])
                  .groupBy("brandid", "id").agg(F.sort_array(F.collect_list("geoblkid")).alias("blocks"), F.first("n").alias("n"))
                  .groupBy("brandid", "blocks").agg(F.sum("n").alias("n")))
        added = shared.groupBy("brandid").cogroup(candidates.groupBy("brandid")).applyInArrow(_add_best, _PLAN)
        plan = plan.unionByName(save(added, f"plan_{turn}"))
        if candidates.where("not listed").isEmpty():
            return plan
        turn += 1
