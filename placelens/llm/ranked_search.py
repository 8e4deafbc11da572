"""Exact ranked search of texts by weighted terms, with ball trees.

A document's score for an item is an inner product of integer vectors: how often the
item has each term, and what the term is worth in the document by its rarity, its
number there and the document's length.  Each task arranges some thousand documents in
a tree of balls.  No document in a ball can score more than its centre does plus
the item's length times the radius, so subtrees whose bound is below an item's
last place are left out, the most promising ones being searched first.  Bounds are
floating-point numbers rounded up; scores are computed as integers.

Only the terms of the items matter, so a document is reduced to them when it is read.
Items are taken in blocks of a fixed number, each searched in all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.shared import LOWER, Piece, pieces, save, span_hashes, words
from placelens.sources.tables import read_table

PLACES = 20
ITEMS_PER_BLOCK = 1000
TREE_ROWS = 4096
TREE_ENTRIES = 1 << 20
LEAF_ROWS = 64

_LAST = np.iinfo(np.int64).max  # stands for a null key, which comes after all others

# Terms are runs of ASCII letters and digits and of all other characters from U+0080 on.
_TERM_BYTES = LOWER.copy()
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece of a column its first row, the hashes of its terms, and where each text's terms begin."""
    for piece in pieces(column):
        piece = Piece(piece.first, piece.offsets, _TERM_BYTES[piece.data])
        found = words(piece)
        yield piece.first, span_hashes(piece.data, found.starts, found.ends), found.bounds


@dataclass
class Rows:
    """Sparse integer vectors: row ``i`` has ``values`` in ``columns`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    keys: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, chosen: np.ndarray) -> "Rows":
        sizes = np.diff(self.bounds)[chosen]
        bounds = np.append(0, np.cumsum(sizes))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[chosen] - bounds[:-1], sizes)
        return Rows(self.keys[chosen], bounds, self.columns[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row with ``vector``, in the vector's type."""
        sums = np.append(vector.dtype.type(0), np.cumsum(self.values * vector[self.columns], dtype=vector.dtype))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@dataclass
class Ball:
    """A node of the tree: all its documents lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: Rows | None = None
    parts: tuple["Ball", "Ball"] | None = None


def ball_tree(rows: Rows, width: int) -> Ball:
    """Split documents in halves along the line between two that lie far apart, down to leaves of a few."""
    def far(from_: np.ndarray) -> np.ndarray:
        return norms - 2 * rows.times(from_) + from_ @ from_

    norms = np.add.reduceat(np.append(rows.values.astype(float) ** 2, 0.0), np.minimum(rows.bounds[:-1], len(rows.values)))
    norms[np.diff(rows.bounds) == 0] = 0
    centre = np.bincount(rows.columns, rows.values, width) / len(rows)
    away = far(centre)
    # Rounding errs by far less than this share of the numbers that are added up.
    radius = float(np.sqrt(max(away.max(), 0) + 1e-9 * (norms.max() + centre @ centre)))
    if len(rows) <= LEAF_ROWS:
        return Ball(centre, radius, rows)

    def dense(i: int) -> np.ndarray:
        at = slice(rows.bounds[i], rows.bounds[i + 1])
        return np.bincount(rows.columns[at], rows.values[at], width).astype(float)
    one = dense(int(away.argmax()))
    other = dense(int(far(one).argmax()))
    order = np.argsort(rows.times(one - other), kind="stable")
    half = len(rows) // 2
    return Ball(centre, radius, None, (ball_tree(rows.take(order[:half]), width), ball_tree(rows.take(order[half:]), width)))


class Best:
    """The best scores of one item so far, equal ones in the order of their keys."""

    def __init__(self, places: int):
        self.places = places
        self.scores, self.keys = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document below this score has no place any more."""
        return int(self.scores[-1]) if len(self.scores) == self.places else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, keys = np.append(self.scores, scores[good]), np.append(self.keys, keys[good])
            order = np.lexsort((keys, -scores))[:self.places]
            self.scores, self.keys = scores[order], keys[order]


def search(tree: Ball, item: np.ndarray, best: Best) -> None:
    """Add the documents of ``tree`` that belong among the best of ``item``."""
    wanted = item.astype(float)
    length = float(np.sqrt(wanted @ wanted))

    def bound(ball: Ball) -> float:
        return (float(wanted @ ball.centre) + length * ball.radius) * (1 + 1e-9) + 1

    open_ = [(-bound(tree), 0, tree)]
    pushed = 0
    while open_ and -open_[0][0] >= best.least():
        ball = heapq.heappop(open_)[2]
        if ball.rows is not None:
            best.add(ball.rows.times(item), ball.rows.keys)
        else:
            for part in ball.parts:
                pushed += 1
                heapq.heappush(open_, (-bound(part), pushed, part))


def _search_block(docs: DataFrame, items: list[str], places: int) -> DataFrame:
    """``item`` (its place in ``items``), ``key`` and ``score`` of the best documents that each task found."""
    found = [(i, hashes) for first, hashes, bounds in _terms(pa.array(items, pa.string()))
             for i, hashes in enumerate(np.split(hashes, bounds[1:-1]), first)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)]))
    asked = np.zeros((len(items), len(terms)), np.int64)
    for i, hashes in found:
        np.add.at(asked[i], np.searchsorted(terms, hashes), 1)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, hashes, bounds in _terms(rows.column(1)):
                sizes = np.diff(bounds)
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
                pairs, often = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * max(len(terms), 1) + at[known], return_counts=True)
                text, term = np.divmod(pairs, max(len(terms), 1))
                cuts = np.searchsorted(text, np.arange(len(sizes) + 1))
                columns = [pa.array([x[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (term, often)]
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), *columns],
                                                 ["key", "n", "terms", "often"]).filter(pa.array(sizes > 0))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for rows in batches:
            held = np.frombuffer(b"".join(rows.column(0).to_pylist()), np.uint32)
            counts += np.bincount(held, minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(counts)], ["term", "n"])

    reduced = save(docs.mapInArrow(reduce_texts, "key long, n long, terms binary, often binary"), "item-terms")
    n_docs, n_terms = reduced.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(terms), np.int64)
    for r in reduced.select("terms").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():  # one row per term of the items
        holders[r["term"]] = r["n"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(places) for _ in items]

        def search_all(parts: list[Rows]) -> None:
            sizes = np.concatenate([np.diff(p.bounds) for p in parts])
            rows = Rows(np.concatenate([p.keys for p in parts]), np.append(0, np.cumsum(sizes)),
                        np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]))
            tree = ball_tree(rows, len(terms))
            for item, so_far in zip(asked, best):
                search(tree, item, so_far)
        parts, entries = [], 0
        for rows in batches:
            for first in range(0, len(rows), 256):
                some = rows.slice(first, 256)
                held, often = (some.column(k).to_pylist() for k in (2, 3))
                sizes = np.array([len(x) // 4 for x in held])
                n = np.repeat(some.column(1).to_numpy(), sizes)
                columns, times = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (held, often))
                longer = 100 - 25 + 25 * n * n_docs // n_terms
                values = weights[columns] * (1_000_000_000 * times // (1000 * times + 12 * longer))
                parts.append(Rows(some.column(0).fill_null(_LAST).to_numpy(), np.append(0, np.cumsum(sizes)), columns, values))
                entries += len(columns)
                if len(parts) * 256 >= TREE_ROWS or entries >= TREE_ENTRIES:
                    search_all(parts)
                    parts, entries = [], 0
        if parts:
            search_all(parts)
        item = np.repeat(np.arange(len(items)), [len(b.keys) for b in best])
        keys, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([b.keys for b in best], [b.scores for b in best]))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(keys, mask=keys == _LAST), pa.array(scores)], ["item", "key", "score"])
    return reduced.mapInArrow(best_of_task, "item long, key long, score long")


def rank_texts(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id",
               places: int = PLACES) -> DataFrame:
    """The ``places`` documents with the highest scores above 0 for each item.

    Columns are ``item_key``, ``rank`` from 1, ``key`` (an integer) and ``score``.  Equal
    scores are ranked by ascending key, null keys last.  Null and empty texts have
    no terms and find nothing.  Every row of ``docs`` is a document of its own; rows
    of ``items`` with an equal id are one item, with the text that sorts first.
    """
    documents = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    wanted = items.groupBy(F.col(item_key).alias("id")).agg(F.min(F.col(item_text)).alias("text")).orderBy("id")
    spark, schema = docs.sparkSession, items.select(F.lit(0).cast("long").alias("item"), F.col(item_key)).schema
    found = []
    for block in batched(wanted.toLocalIterator(), ITEMS_PER_BLOCK):
        names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(block)], schema)
        found.append(_search_block(documents, [r["text"] or "" for r in block], places).join(F.broadcast(names), "item"))
    if not found:
        return spark.createDataFrame([], schema).select(item_key, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(key), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy(item_key).orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places).select(
        item_key, "rank", F.col("key").alias(key), "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The documents that each benchmark item finds, best first."""
    return rank_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
