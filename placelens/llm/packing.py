"""Packing documents into training sequences of one size, by cutting-stock column generation.

A document's token ids are cut into whole sequences and a rest.  The rests are
the stock problem: a pattern is a set of lengths that fills one sequence to the
last token, and a linear program over the histogram of lengths finds how often to
use each pattern, so that as many rests as possible stay in one piece.  Patterns are
priced by dynamic programming: the cheapest way to fill a sequence at the current
dual prices of the lengths.  The program sees one number for each length, however
many documents there are.

Rounded down, the patterns take the documents of each length by rank.  The others
are laid end to end and cut where a sequence ends, so that no sequence is padded.
Ranks are counted within each task that writes the ids, plus the documents of
the tasks before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.byte_pairs import BytePairs, read_vocabulary
from placelens.llm.shared import PIECE_BYTES, save
from placelens.sources.tables import read_table

SIZE = 1024
END_OF_TEXT = 0
LEAST_GAIN = 0.01  # ten rounds of pricing that add fewer full sequences than this share end the linear program


def _cheapest_fills(prices: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each total up to ``size``, the least price of lengths that add up to it, and the last length taken."""
    cost, last = np.full(size + 1, np.inf), np.full(size + 1, -1)
    cost[0] = 0
    usable = np.searchsorted(lengths, np.arange(size + 1), "right")
    for total in range(1, size + 1):
        if n := usable[total]:
            options = cost[total - lengths[:n]] + prices[:n]
            best = n - 1 - int(options[::-1].argmin())  # of equal ones the longest
            cost[total], last[total] = options[best], best
    return cost, last


def fill_patterns(counts: np.ndarray, size: int, least_gain: float = LEAST_GAIN) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that fill a sequence, and how often to use each.

    ``counts[n]`` is the number of rests of length ``n``, for ``n`` below ``size``.
    Returns a matrix with one row per pattern (how many rests of each length it
    takes) and the copies of each.  No more rests are taken than there are.
    """
    lengths = np.flatnonzero(counts)
    stock, m = counts[lengths].astype(float), len(lengths)
    taken, inverse, amounts, gains = np.zeros((m, m), np.int64), np.eye(m), stock.copy(), np.zeros(m)
    reached: list[float] = []
    while m:
        prices = np.maximum(gains @ inverse, 0)
        cost, last = _cheapest_fills(prices, lengths, size)
        reached.append(float(gains @ amounts))
        if not cost[size] < 1 - 1e-9 or (len(reached) > 10 and reached[-1] <= (1 + least_gain) * reached[-11]):
            break
        through = prices + cost[size - lengths]  # the cheapest pattern with each length in it
        for first in np.argsort(through, kind="stable"):
            if not through[first] < 1 - 1e-9:
                break
            pattern, total = np.zeros(m, np.int64), size - lengths[first]
            pattern[first] = 1
            while total:
                pattern[last[total]] += 1
                total -= lengths[last[total]]
            used = np.flatnonzero(pattern)
            change = inverse[:, used] @ pattern[used]
            if gains @ change >= 1 - 1e-9:
                continue  # dearer since the last pattern came in
            limits = np.full(m, np.inf)
            np.divide(amounts, change, out=limits, where=change > 1e-9)
            out = int(limits.argmin())
            amounts = np.maximum(amounts - limits[out] * change, 0)
            amounts[out] = limits[out]
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
            taken[out], gains[out] = pattern, 1
    patterns = np.zeros((m, size), np.int64)
    patterns[:, lengths] = taken
    copies, left = np.zeros(m, np.int64), counts.astype(np.int64).copy()
    for part in (np.floor(amounts + 1e-6), None):  # then once more whatever is still in stock
        for p in np.argsort(-(amounts % 1), kind="stable") if part is None else range(m):
            if gains[p]:
                used = patterns[p] > 0
                most = int((left[used] // patterns[p, used]).min())
                more = most if part is None else min(most, int(part[p]))
                copies[p] += more
                left -= more * patterns[p]
    return patterns[copies > 0], copies[copies > 0]


class Plan:
    """Where the rest of each length and rank goes; ``counts[0]`` is the number of whole sequences."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size, whole = size, int(counts[0])
        rests = counts.copy()
        rests[0] = 0
        patterns, copies = fill_patterns(rests, size)
        firsts = np.cumsum(copies) - copies
        self.slots: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.planned = copies @ patterns if len(copies) else np.zeros(size, np.int64)
        before = np.cumsum(patterns * np.arange(size), 1) - patterns * np.arange(size)
        for length in np.flatnonzero(self.planned):
            p = np.repeat(np.arange(len(copies)), patterns[:, length])
            nth = np.arange(len(p)) - np.searchsorted(p, p)
            ends = np.cumsum(copies[p])
            self.slots[int(length)] = ends, firsts[p] - (ends - copies[p]), before[p, length] + nth * length
        self.first_whole = int(copies.sum())
        self.first_cut = self.first_whole + whole
        tokens = (rests - self.planned) * np.arange(size)
        self.start = np.cumsum(tokens) - tokens
        total = int(tokens.sum())
        # The last tokens fill sequences of half the size, a quarter and so on.
        tail = [1 << b for b in range(size.bit_length(), -1, -1) if total % size >> b & 1]
        self.tail = total - total % size + np.cumsum([0, *tail])

    def places(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """The pieces of a rest: length, sequence and offset of each."""
        if rank < self.planned[length]:
            ends, sequences, offsets = self.slots[length]
            k = int(np.searchsorted(ends, rank, "right"))
            yield length, int(sequences[k]) + rank, int(offsets[k])
            return
        at = int(self.start[length]) + (rank - int(self.planned[length])) * length
        end = at + length
        while at < end:
            if at < self.tail[0]:
                number, begin = divmod(at, self.size)[0], at - at % self.size
                stop = begin + self.size
            else:
                k = int(np.searchsorted(self.tail, at, "right"))
                number, begin, stop = int(self.tail[0]) // self.size + k - 1, int(self.tail[k - 1]), int(self.tail[k])
            stop = min(stop, end)
            yield stop - at, self.first_cut + number, at - begin
            at = stop


def _encoded(docs: DataFrame, text: str, key: str, size: int, vocabulary: str) -> DataFrame:
    """The ids of each document, its rank among the rests of its length in its task, and the whole sequences before it."""
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = BytePairs.load(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(size, np.int64)  # seen[0] counts whole sequences

        def batch(keys, ids, places):
            rests, ranks, wholes = (pa.array(x, pa.int64()) for x in (zip(*places)))
            parts = pa.array(np.full(len(ids), part), pa.int32())
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(ids, pa.binary()), parts, rests, ranks, wholes],
                                              ["key", "ids", "part", "rest", "rank", "whole"])
        for rows in batches:
            keys, ids, places, held = [], [], [], 0
            for i, value in enumerate(rows.column(1)):
                found = np.append(encoder.encode(value.as_py() or "", special=True), END_OF_TEXT).astype("<u4")
                whole, rest = divmod(len(found), size)
                keys.append(rows.column(0).slice(i, 1))
                ids.append(found.tobytes())
                places.append((rest, int(seen[rest]) if rest else 0, int(seen[0])))
                seen[0] += whole
                seen[rest] += rest > 0
                held += len(ids[-1])
                if held > 4 * PIECE_BYTES:
                    yield batch(keys, ids, places)
                    keys, ids, places, held = [], [], [], 0
            if ids:
                yield batch(keys, ids, places)
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"key {kind}, ids binary, part int, rest long, rank long, whole long")


def pack(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SIZE, vocabulary: str | None = None) -> DataFrame:
    """Pack the ids of all texts into sequences of ``size`` tokens, a power of two.

    Each text is followed by id 0; null and empty texts have that id alone.  One
    row per piece: ``key``, ``start`` (the ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Every sequence is full; the last
    few are half, a quarter and so on as long.  Every row is a document of its own,
    also with a null or repeated key.  Other columns are left out.
    """
    tokens = save(_encoded(docs, text, key, size, vocabulary or read_vocabulary()), "packed-ids")
    wholes = tokens.groupBy("part").agg(F.sum(F.length("ids") / 4 - F.col("rest")).alias("n")).select(
        "part", F.lit(0).cast("long").alias("rest"), (F.col("n") / size).cast("long").alias("n"))
    counted = save(tokens.where("rest > 0").groupBy("part", "rest").agg(F.count("*").alias("n")).union(wholes), "packed-lengths")
    counts = np.zeros(size, np.int64)
    for r in counted.groupBy("rest").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[r["rest"]] = r["n"]
    plan = Plan(counts, size)
    earlier = F.sum("n").over(Window.partitionBy("rest").orderBy("part")) - F.col("n")
    # One row per task that wrote ids.  Saved, so that its true size decides how it is joined.
    before = save(counted.select("part", F.struct("rest", earlier.alias("n")).alias("x")).groupBy("part").agg(
        F.map_from_entries(F.collect_list("x")).alias("before")), "packed-ranks")
    placed = tokens.join(before, "part").select(
        "key", "ids", "rest", (F.col("rank") + F.col("before")[F.col("rest")]).alias("rank"),
        (F.col("whole") + F.col("before")[F.lit(0).cast("long")]).alias("whole"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            of, found = [], []
            for i, (ids, rest, rank, whole) in enumerate(zip(*(rows.column(k).to_pylist() for k in range(1, 5)))):
                n, start = len(ids) // 4, 0
                pieces = [(size, plan.first_whole + whole + k, 0) for k in range(n // size)]
                for length, sequence, offset in [*pieces, *(plan.places(rest, rank) if rest else ())]:
                    of.append(i)
                    found.append((start, length, ids[4 * start:4 * (start + length)], n, sequence, offset))
                    start += length
            if found:
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(of)), *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds))],
                    ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    kind = docs.schema[key].dataType.simpleString()
    return placed.mapInArrow(cut, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
                             ).withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens stand in the packed sequences, with a checksum of each piece's ids."""
    return pack(read_table(spark, root, "documents")).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
