"""Aligning the tokens of two vocabularies on the same texts.

A byte-level BPE and a SentencePiece model each cut a text into tokens.  Byte
offsets where tokens of both end cut them into groups, found by divide and
conquer: each interval is halved at the common end nearest to its middle, until an
interval has none and is a group.  Two tokens are linked if their bytes overlap.

Links are counted over all texts.  A task reduces some megabytes of text to its
distinct groups and linked id pairs first, so a frequent pair is one row for each
such chunk.  The totals come back to the chunk, where each document adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from placelens.llm.byte_pairs import BytePairs, read_vocabulary
from placelens.llm.shared import PIECE_BYTES, mixed, save
from placelens.llm.subwords import read_model
from placelens.sources.tables import read_table

CHUNK_BYTES = 4 * PIECE_BYTES

_loaded: dict[int, "Pieces"] = {}


class Pieces:
    """A SentencePiece model and the bytes of each of its pieces; its space mark stands for a space."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.vocab_size())
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("\u2581", " ").encode()
                       for i, piece in zip(ids, self.processor.id_to_piece(list(ids)))]

    @classmethod
    def load(cls, model: bytes) -> "Pieces":
        """The model of a file's content, kept between calls in a task."""
        if hash(model) not in _loaded:
            _loaded[hash(model)] = cls(model)
        return _loaded[hash(model)]


def shared_cuts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where in ``first`` the byte offsets stand that ``second`` has too.

    Both are ascending and end at the same offset.  An interval between two known
    cuts is halved at the common end nearest to its middle, found by bisecting
    ``second`` for the ends around the middle, twice as many each time that none is
    common.  An interval without one is a leaf.  All open intervals take a step at once.
    """
    if len(first) < 2:
        return np.arange(len(first))
    low, high = np.array([-1]), np.array([len(first) - 1])
    cuts = [high]
    while len(low):
        middle = (low + high) // 2
        ends = first[middle]
        common = second[np.searchsorted(second, ends)] == ends
        cut, low, high, rest = middle[common], low[common], high[common], (low[~common], high[~common])
        if len(rest[0]):
            found = _around(first, second, *rest)
            order = np.argsort(np.concatenate([cut, found[0]]), kind="stable")
            cut, low, high = (np.concatenate([x, y])[order] for x, y in zip((cut, low, high), found))
        cuts.append(cut)
        # In ascending order, which lets the next search go on from the last.
        low, high = np.stack([low, cut], 1).ravel(), np.stack([cut, high], 1).ravel()
        wide = high - low > 1
        low, high = low[wide], high[wide]
    return np.sort(np.concatenate(cuts))


def _around(first: np.ndarray, second: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The common end nearest to the middle of each interval, with the interval; those without one are left out."""
    width, out = 2, []
    while len(low):
        middle = (low + high) // 2
        start, end = np.maximum(low + 1, middle - width + 1), np.minimum(high, middle + width)
        counts = end - start
        bounds = np.cumsum(counts) - counts
        tried = np.arange(int(counts.sum())) + np.repeat(start - bounds, counts)
        ends = first[tried]
        common = second[np.searchsorted(second, ends)] == ends
        away = np.where(common, np.abs(tried - np.repeat(middle, counts)), len(first))
        nearest = np.minimum.reduceat(away, bounds) if len(counts) else counts
        found = nearest < len(first)
        before = middle[found] - nearest[found]
        is_before = (before >= start[found]) & common[np.maximum(bounds[found] + before - start[found], 0)]
        out.append((np.where(is_before, before, middle[found] + nearest[found]), low[found], high[found]))
        more = ~found & ((start > low + 1) | (end < high))
        low, high, width = low[more], high[more], 2 * width
    return tuple(np.concatenate(x) for x in zip(*out))


@dataclass
class Aligned:
    """The tokens of some texts, joined, and where groups and texts end in them.

    Group ``g`` has tokens ``a[a_cuts[g]:a_cuts[g + 1]]`` and ``b[b_cuts[g]:b_cuts[g + 1]]``;
    text ``t`` has groups ``bounds[t]`` to ``bounds[t + 1]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    bounds: np.ndarray


def align(texts: list[str], first: BytePairs, second: Pieces) -> Aligned:
    """Cut the tokens of each text into groups; a text that a model's tokens don't spell has none."""
    ids: tuple[list, list] = ([], [])
    sizes = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        if text:
            spaced = (" " + text).encode()
            pieces = second.processor.encode(text)
            if b"".join(map(second.tokens.__getitem__, pieces)) == spaced:
                ids[0].append(first.encode(" " + text))
                ids[1].append(np.array(pieces))
                sizes[i + 1] = len(spaced)
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in ids)
    a_ends, b_ends = (np.cumsum(np.array(list(map(len, v.tokens)))[x]) for v, x in ((first, a), (second, b)))
    cuts = shared_cuts(a_ends, b_ends)
    return Aligned(a, b, a_ends, b_ends, np.append(0, cuts + 1), np.append(0, np.searchsorted(b_ends, a_ends[cuts]) + 1),
                   np.searchsorted(a_ends[cuts], np.cumsum(sizes), "right"))


def align_texts(docs: DataFrame, text: str = "text", name: str = "groups", vocabulary: str | None = None, model: bytes | None = None) -> DataFrame:
    """Add column ``name``: the groups of each text, as arrays ``a`` and ``b`` of token ids.

    Null and empty texts have no groups, nor has a text that the SentencePiece
    model changes before it encodes it.  Rows and other columns stay as they are.
    """
    vocabulary, model = vocabulary or read_vocabulary(), model or read_model()
    ids = ArrayType(IntegerType())

    @F.arrow_udf(ArrayType(StructType([StructField("a", ids), StructField("b", ids)])))
    def groups(texts: pa.Array) -> pa.Array:
        x = align(texts.to_pylist(), BytePairs.load(vocabulary), Pieces.load(model))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32())) for cuts, found in ((x.a_cuts, x.a), (x.b_cuts, x.b))]
        return pa.ListArray.from_arrays(pa.array(x.bounds, pa.int32()), pa.StructArray.from_arrays(lists, ["a", "b"]))
    return docs.withColumn(name, groups(F.col(text).cast("string")))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    sizes = ends - starts
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _group_hashes(x: Aligned) -> np.ndarray:
    """A hash of each group's ids, in their order."""
    sides = []
    for ids, cuts in ((x.a, x.a_cuts), (x.b, x.b_cuts)):
        place = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
        sides.append(np.add.reduceat(mixed((ids + (place << 32) + 1).astype(np.uint64)), cuts[:-1]) if len(ids) else np.zeros(0, np.uint64))
    return mixed(sides[0]) + sides[1]


def _summary(x: Aligned) -> tuple[dict[str, list], dict[str, np.ndarray]]:
    """Figures of each text, and the distinct groups of all of them with the id pairs that they link."""
    _, shown, group = np.unique(_group_hashes(x), return_index=True, return_inverse=True)
    # The b tokens that overlap an a token lie next to each other.
    starts, ends = x.a_cuts[shown], x.a_cuts[shown + 1]
    token = _ranges(starts, ends)
    low = np.searchsorted(x.b_ends, np.where(token > 0, x.a_ends[token - 1], 0), "right")
    high = np.searchsorted(x.b_ends, x.a_ends[token]) + 1
    pairs, pair = np.unique(np.repeat(x.a[token], high - low) << 32 | x.b[_ranges(low, high)], return_inverse=True)
    owner = np.repeat(np.repeat(np.arange(len(shown)), ends - starts), high - low)
    links = np.bincount(owner, minlength=len(shown))
    often = np.bincount(group, minlength=len(shown))

    spelled = np.array([",".join(map(str, x.a[x.a_cuts[g]:x.a_cuts[g + 1]])) + "|" + ",".join(map(str, x.b[x.b_cuts[g]:x.b_cuts[g + 1]]))
                        for g in shown], object)
    of_text = [group[a:b].astype(np.uint16 if len(shown) < 1 << 16 else np.uint32) for a, b in zip(x.bounds[:-1], x.bounds[1:])]
    texts = {"n_a": np.diff(x.a_cuts[x.bounds]), "n_b": np.diff(x.b_cuts[x.bounds]), "n_groups": np.diff(x.bounds),
             "n_links": [int(links[g].sum()) for g in of_text],
             "groups_sha256": [hashlib.sha256(";".join(spelled[g]).encode()).hexdigest() if len(g) else "" for g in of_text],
             "groups": [g.tobytes() for g in of_text]}
    return texts, {"pairs": pairs, "counts": np.bincount(pair, often[owner], len(pairs)).astype(np.int64), "owner": owner, "pair": pair}


_FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def link_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str | None = None, model: bytes | None = None) -> DataFrame:
    """How the tokens of each text are linked, measured by the links of all texts.

    One row per row of ``docs``: ``key``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links to the first vocabulary's id that the
    second's is linked with most often in all texts, ties included), ``count_sum``
    (over its links, how often their id pair is linked in all texts) and
    ``groups_sha256`` (of the ids, as in ``1,2|3;4|5,6``).  Texts without groups have
    zeros and an empty string.  Repeated rows count each time; keys may be null.
    """
    vocabulary, model = vocabulary or read_vocabulary(), model or read_model()
    kind = docs.schema[key].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def chunk(keys: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
            figures, links = _summary(align(texts, BytePairs.load(vocabulary), Pieces.load(model)))
            n = len(texts)
            # The last row holds what the chunk's groups link.
            of_chunk = [pa.array([None] * n + [links[c].tolist()], pa.list_(pa.int64())) for c in ("pairs", "counts")]
            packed = [pa.array([None] * n + [links[c].astype(np.uint32).tobytes()], pa.binary()) for c in ("owner", "pair")]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n + 1, number)), pa.concat_arrays([*keys, pa.nulls(1, keys[0].type)]),
                 *(pa.array([*values, None], t) for values, t in zip(figures.values(), [pa.int64()] * 4 + [pa.string(), pa.binary()])), *of_chunk, *packed],
                ["chunk", "key", *figures, "pairs", "counts", "owner", "pair"])
        keys, texts, held = [], [], 0
        for rows in batches:
            for i, value in enumerate(rows.column(1)):
                keys.append(rows.column(0).slice(i, 1))
                texts.append(value.as_py() or "")
                held += len(texts[-1])
                if held >= CHUNK_BYTES:
                    yield chunk(keys, texts)
                    keys, texts, held, number = [], [], 0, number + 1
        if texts:
            yield chunk(keys, texts)

    chunks = save(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        summarise, f"chunk long, key {kind}, {_FIGURES}, groups binary, pairs array<long>, counts array<long>, owner binary, pair binary"), "aligned-chunks")
    found = chunks.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x")).select(
        "chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    totals = found.groupBy("pair").agg(F.sum("n").alias("total")).withColumn(
        "best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))))
    counted = found.join(totals, "pair").select(F.col("chunk").alias("of"), "place", "total", "best")

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        places = pairs["place"].to_numpy()
        total, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        total[places], best[places] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        is_chunk = texts["pairs"].is_valid()
        (owner, pair), = ((np.frombuffer(x["owner"], np.uint32), np.frombuffer(x["pair"], np.uint32))
                          for x in texts.filter(is_chunk).select(["owner", "pair"]).to_pylist())
        n = int(owner[-1]) + 1 if len(owner) else 0
        sums, bests = np.zeros(n, np.int64), np.zeros(n, np.int64)
        np.add.at(sums, owner, total[pair])
        np.add.at(bests, owner, best[pair])
        texts = texts.filter(pc.invert(is_chunk))
        groups = [np.frombuffer(g, np.uint16 if n < 1 << 16 else np.uint32) for g in texts["groups"].to_pylist()]
        out = texts.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return out.append_column("n_best", pa.array([int(bests[g].sum()) for g in groups], pa.int64())).append_column(
            "count_sum", pa.array([int(sums[g].sum()) for g in groups], pa.int64()))

    return chunks.groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(
        add_up, f"key {kind}, {_FIGURES}, n_best long, count_sum long").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The token groups and links of every document between the two vocabularies."""
    return link_statistics(read_table(spark, root, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
