"""Near-duplicate documents by one-permutation MinHash and star-shaped candidate edges.

A document is the set of its shingles (runs of lower-cased words).  One hash
function deals the shingles into bins, the smallest hash of a bin is its value,
and an empty bin borrows the value of another bin that a fixed random sequence
names, which keeps the estimate unbiased.  A few bins make a band, and documents
with an equal band meet in a bucket.

Documents with equal sets are merged first.  A bucket first
only offers the edges of a star around one of its members.  Every edge is
confirmed on the full sets.  A bucket whose members still belong to several
components gets more stars, each around another member of its largest component.

What the last star leaves open isn't compared pair by pair either.  Two sets differ
from each other exactly where their differences from the hub differ.  A set that the hub isn't
linked with differs from it so much that another can only be similar if it
shares part of that difference.  So members meet on the rare elements of their
differences, which loses no link, and a large group of copies never becomes
all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from placelens.llm.shared import LOWER, Piece, mixed, pieces, save, span_hashes, words
from placelens.sources.tables import read_table

SIMILARITY_PERCENT = 80
BANDS = 32
BINS_PER_BAND = 5
STARS = 3  # of each bucket, before its other members meet on their differences from the last hub
_STEP = 1.25  # sizes of differences in one class differ by less than this factor

_BINS = BANDS * BINS_PER_BAND
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shingles(column: pa.Array, length: int):
    """The sorted distinct shingle hashes of each text in turn."""
    for piece in pieces(column):
        piece = Piece(piece.first, piece.offsets, LOWER[piece.data])
        found = words(piece)
        hashes = span_hashes(piece.data, found.starts, found.ends)
        n = max(0, len(hashes) - length + 1)
        runs = hashes[:n].copy()
        for k in range(1, length):
            runs = mixed(runs) + hashes[k:n + k]
        runs = mixed(runs)
        for low, high in zip(found.bounds[:-1], found.bounds[1:]):
            if high - low >= length:
                yield np.unique(runs[low:high - length + 1])
            elif high > low:
                whole = np.full(1, high - low, np.uint64)
                for k in range(low, high):
                    whole = mixed(whole) + hashes[k:k + 1]
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _donors() -> np.ndarray:
    """For each bin a random sequence of bins that it may borrow from."""
    return np.random.default_rng(11).integers(0, _BINS, (_BINS, 64))


def _signature(shingles: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """One value per bin: its smallest hash, or that of the first full bin in its sequence."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    values = np.full(_BINS, _EMPTY)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted shingles are sorted by bin too
    values[bins[first]] = mixed(np.minimum.reduceat(mixed(shingles + np.uint64(1)), first))
    full = values != _EMPTY
    if not full.all():
        empty = np.flatnonzero(~full)
        usable = full[donors[empty]]
        source = donors[empty, usable.argmax(1)]
        source[~usable.any(1)] = np.flatnonzero(full)[0]
        values[empty] = values[source]
    return values


def sketches(length: int):
    """A column function: size of the shingle set, a 128-bit key of the set, and the band values."""
    @F.arrow_udf(StructType([StructField("n", LongType()), StructField("set", BinaryType()), StructField("bands", ArrayType(LongType()))]))
    def sketch(text: pa.Array) -> pa.Array:
        donors, sizes, keys, bands = _donors(), [], [], []
        place = np.arange(1, BANDS + 1, dtype=np.uint64)
        for s in _shingles(text, length):
            sizes.append(len(s))
            keys.append(np.array([s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)]).tobytes())
            if len(s):
                values = _signature(s, donors).reshape(BANDS, BINS_PER_BAND)
                band = place
                for k in range(BINS_PER_BAND):
                    band = mixed(band) + values[:, k]
                bands.append(mixed(band).view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), flat)], ["n", "set", "bands"])
    return sketch


def shingle_sets(length: int):
    """A column function: the whole shingle set as sorted hashes."""
    @F.arrow_udf(ArrayType(LongType()))
    def sets(text: pa.Array) -> pa.Array:
        found = list(_shingles(text, length))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array((np.concatenate(found) if found else np.zeros(0, np.uint64)).view(np.int64)))
    return sets


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: rows of ``node``, ``root``.

    Each round hooks every node to the smallest root next to it and then jumps
    to the root's root, so long chains take a number of rounds that grows with
    the logarithm of their length.
    """
    both = save(links.union(links.select("b", "a")).toDF("node", "next"), "links")
    roots = save(both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("root")), "roots")
    while True:
        near = both.join(roots.toDF("next", "near"), "next").groupBy("node").agg(F.min("near").alias("near"))
        hooked = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        # What a node has learned is passed on to its old root as well.
        told = hooked.groupBy(F.col("old").alias("node")).agg(F.min("root").alias("told"))
        hooked = hooked.join(told, "node", "left").select("node", "old", F.least("root", "told").alias("root"))
        jumped = hooked.join(hooked.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
        new = save(jumped.select("node", "old", F.least("root", "top").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return roots


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    alike = both * 100 >= (F.size("set_a") + F.size("set_b") - both) * SIMILARITY_PERCENT
    return pairs.join(right, "b").join(left, "a").where(alike).select("a", "b")


def _star(buckets: DataFrame, hubs: DataFrame) -> DataFrame:
    """Edges from each bucket's hub (band, hub, hub_root) to its members in other components."""
    return (buckets.join(hubs, "band").where("root <> hub_root")
            .select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct())


def _rare_meetings(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that may be similar among ``members`` (hub, id, root, hub_root) of different components.

    For similar sets x and y, with differences dx and dy from their hub's set, dx and dy have at
    least ``(|dx| + |dy| - (|x| + |y|) / 9) / 2`` elements in common, and that is above 0 if x isn't linked with
    the hub.  With elements in one order, they then share one among the first of each,
    all but that many less one.  How many these are depends on the other's size, so a set is
    entered once for every class of sizes that the other difference may have.
    """
    hub, own = sets.toDF("hub", "hub_set"), sets.toDF("id", "set")
    apart = F.concat(F.array_except("set", "hub_set"), F.array_except("hub_set", "set"))
    elements = save(members.where("id <> hub").join(own, "id").join(hub, "hub").select(
        "hub", "id", "root", (F.col("root") != F.col("hub_root")).alias("outside"), F.size("set").alias("n"), F.explode(apart).alias("element")), "differences")
    often = elements.groupBy("hub", "element").agg(F.count("*").alias("often")).where("often > 1")
    slack = F.col("n") * (100 / SIMILARITY_PERCENT - 1)  # similar sets don't differ by more
    step = float(np.log(_STEP))
    size, other = F.size("apart"), F.exp(F.col("other") * step)
    found = (elements.join(often, ["hub", "element"], "left").groupBy("hub", "id", "root", "outside", "n")
             .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "element"))).alias("apart"))
             .withColumn("class", F.floor(F.log(size) / step + 1e-9))
             .withColumn("other", F.explode(F.sequence(F.floor(F.log(F.greatest(F.lit(1.0), size - slack)) / step), F.floor(F.log(size + slack) / step + 1e-9)))))
    shared = F.greatest(F.lit(1), F.ceil((size + other - slack) / 2 - 1e-6).cast("int"))
    # An element that no other member of the group has can't be met.
    entered = save(found.select("hub", "id", "root", "outside", "n", "class", "other", size.alias("size"),
                                F.posexplode(F.slice("apart", 1, F.greatest(F.lit(0), size - shared + 1))).alias("place", "x"))
                   .where("x.often > 1").withColumn("element", F.col("x.element")).drop("x"), "entries")
    left = entered.where("outside").select("hub", "element", F.col("class").alias("other"), F.col("other").alias("class"),
                                           *[F.col(c).alias(f"_{c}") for c in ("id", "root", "n", "size", "place")])
    least = (F.col("size") + F.col("_size") - (F.col("n") + F.col("_n")) * ((100 - SIMILARITY_PERCENT) / (100 + SIMILARITY_PERCENT))) / 2 - 1e-6
    early = (F.col("place") <= F.col("size") - least) & (F.col("_place") <= F.col("_size") - least)
    once = (F.col("root") != F.col("_root")) & (~F.col("outside") | (F.col("_id") < F.col("id")))
    pairs = left.join(entered, ["hub", "element", "class", "other"]).where(once & early)
    return pairs.select(F.least("_id", "id").alias("a"), F.greatest("_id", "id").alias("b")).distinct()


def _linked_sets(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all sets with a similar set among the members (band, id) of their buckets."""
    def with_roots(rows: DataFrame) -> DataFrame:
        return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    links = roots = None
    for turn in range(STARS):
        members = buckets.withColumn("root", F.col("id")) if roots is None else with_roots(buckets)
        parts = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("hub"))
        bands = parts.groupBy("band").agg(
            F.count("*").alias("parts"), F.max_by(F.struct("hub", "root"), F.struct("n", "hub")).alias("main")).where("parts > 1")
        hubs = save(bands.select("band", F.col("main.hub").alias("hub"), F.col("main.root").alias("hub_root")), "hubs")
        found = save(_confirmed(_star(members, hubs), sets), "confirmed")
        links = found if links is None else links.union(found)
        roots = components(links)
        left = save(members.join(hubs, "band").select("band", "hub", "id"), "buckets")
        buckets = left.where("id <> hub").select("band", "id")  # a hub has met all others of its bucket
    # Buckets with the same hub are one group from here on.
    grouped = with_roots(left.select("hub", "id").distinct()).join(roots.toDF("hub", "hub_root"), "hub", "left").withColumn("hub_root", F.coalesce("hub_root", "hub"))
    found = save(_confirmed(_rare_meetings(grouped, sets), sets), "confirmed")
    return roots if found.isEmpty() else components(links.union(found))


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``length``-word shingles have at
    least 80 % of their union in common; ``component_id`` is the smallest key that
    can be reached over links, and only that document is ``kept``.  A text with
    fewer words than a shingle is one shingle.  Null, empty and blank texts are
    linked with nothing.  Rows with an equal key count as one document that has
    the links of each.  Rows with a null key are linked with nothing and kept.
    """
    sketch = sketches(length)(F.col(text))
    ids = save(docs.select(F.col(key).alias("id"), sketch.alias("s")).select("id", "s.*"), "sketches")
    firsts = save(ids.where("id is not null and n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands")), "distinct-sets")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    buckets = save(banded.join(shared, "band").select("band", "id").distinct(), "buckets")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(buckets.select("id").distinct(), "id", "left_semi")
    sets = save(texts.select("id", shingle_sets(length)(F.col("text")).alias("set")), "sets")
    roots = _linked_sets(buckets, sets)
    found = firsts.select("set", F.col("id").alias("node")).join(roots, "node", "left").select("set", F.coalesce("root", "node").alias("root"))
    own = F.col("id")
    return (ids.select("id", "n", F.when((F.col("n") > 0) & own.isNotNull(), F.col("set")).alias("set")).join(found, "set", "left")
            .select(own.alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5) -> DataFrame:
    """The documents without those that nearly repeat one of a smaller key."""
    dropped = group_near_duplicates(docs, text, key, length).where("not kept").select(F.col(key).alias("_corpus_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_corpus_dropped"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return group_near_duplicates(read_table(spark, root, "documents"), length=2)
