"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight, but no more than a stated
number of copies of itself.  Within a source, the expected copies of its
documents are summed in a fixed order, one random offset is added, and a
document is taken once for every whole number that its own part of the sum
crosses.  So its copies differ from the expected number by less than one.  The
order goes from short to long texts, which spreads the taken documents evenly
over all lengths and brings the taken words close to the target.

The running sums are made from buckets of a source: numbers within a bucket,
plus the totals of the buckets before it.  A source that holds most of all
documents is thereby numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
VOLUME = 1.5
MAX_COPIES = 2.0
SPLITS = 32
_STEPS_PER_DOUBLING = 4


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target``, the words each source should give, to a table of ``source`` and ``source_size``.

    Sources in the order of their names, null last, take the weights in turn.
    Together they give ``volume`` times all words.  A source is full at
    ``max_copies`` times its own size; what it can't give is shared among the
    others by weight until no source is above.  Filling them in the order of
    their room per weight finds that state at once: the first ones are full,
    the rest share what is left.  The table has one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.col("source_size") * F.lit(float(max_copies))
    level = (F.sum("source_size").over(everything) * F.lit(float(volume))
             - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sources
            .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(named) - 1) % len(weights)])
            .withColumn("full", full).withColumn("room", F.col("full") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
            .drop("weight", "full", "room", "level"))


def sampled_copies(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                   seed: int = 7, splits: int = SPLITS, carried: str | None = None, **shares) -> DataFrame:
    """The mix: ``key``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of each document.

    Every document keeps its row, with 0 copies if it isn't taken.  A null text
    has no words; a null source is a source of its own.  Repeated rows are
    documents of their own, as are rows with a null key or the key of another,
    and ties are broken by hashes of key and text, so reruns agree.  If ``carried``
    is given, a column of that name holds all columns of the document as they
    were.  ``shares`` are passed to ``source_targets``.
    """
    whole = [carried] if carried else []
    sized = docs.select(*[F.struct("*").alias(x) for x in whole], F.xxhash64(F.col(text)).alias("_corpus_text"), F.col(key), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("step", F.floor(F.log2(F.col("size") + 1) * _STEPS_PER_DOUBLING)).withColumn(
        "split", F.pmod(F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col("_corpus_text"))), F.lit(splits)))
    bucket = ["source", "step", "split"]
    counted = sized.groupBy(*bucket).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    ordered = Window.partitionBy("source").orderBy("step", "split")
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    buckets = (counted.withColumn("before", F.sum("rows").over(ordered) - F.col("rows")).drop("rows", "words")
               .withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
               .withColumnRenamed("step", "of_step").withColumnRenamed("split", "of_split"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    return (sized.withColumn("place", F.row_number().over(
                Window.partitionBy(*bucket).orderBy("size", F.xxhash64(F.col(key)), F.col(key), "_corpus_text")))
            .join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("of_step")) & (F.col("split") == F.col("of_split")))
            .withColumn("end", F.col("before") + F.col("place"))
            .withColumn("copies", F.floor(F.col("end") * rate + offset) - F.floor((F.col("end") - 1) * rate + offset))
            .select(key, "source", "size", "source_size", "target", "copies", *whole))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **how) -> DataFrame:
    """The documents of the mix with their columns as they were, one row for each copy taken.

    Documents with a null key or the key of another are taken like all others.
    """
    taken = sampled_copies(docs, text, source, key, carried="_corpus_document", **how).where("copies > 0")
    return taken.select("_corpus_document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_corpus_document.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, against its source's target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return sampled_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
