"""Removing lines and sentences that already stood in an earlier document.

A text is cut at line breaks and after sentence ends.  Every unit that has a word
is normalised (case and white space don't count) and digested.  The digests are
grouped over all documents; the occurrence of the smallest key and position stays,
the others go.  The removed spans are returned with their offsets in the original
text, so the cut can be traced and undone.

Two documents can share a short sentence by chance.  So a caller may ask that only
runs of repeated units go that have some length together.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from placelens.llm.shared import pieces
from placelens.sources.tables import read_table

MIN_WORDS = 1
PASSAGE_BYTES = 100

_BREAK = re.compile(r"(?<=[.!?…])[ \t](?![ \t]*(?:\n|\Z))|\n")  # one character, which belongs to the unit before it


def units(min_words: int):
    """A column function: number and digest of each line or sentence with at least ``min_words`` words."""
    kind = ArrayType(StructType([StructField("line", LongType()), StructField("digest", BinaryType())]))

    @F.arrow_udf(kind)
    def lines(text: pa.Array) -> pa.Array:
        numbers, digests, ends = [], [], [0]
        for piece in pieces(text):
            for i in range(len(piece)):
                for k, unit in enumerate(_BREAK.split(piece.text(i).decode("utf-8", "replace").lower())):
                    words = unit.encode().split()
                    if len(words) >= min_words:
                        numbers.append(k)
                        digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                ends.append(len(numbers))
        found = pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), pa.array(digests, pa.binary())], ["line", "digest"])
        return pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), found)
    return lines


def long_runs(parts: list[str], repeated: set[int], min_bytes: int) -> set[int]:
    """Those of the ``repeated`` units that stand in runs of ``min_bytes`` or more; blank units don't end a run."""
    chosen, run, size = set(), [], 0
    for k, unit in enumerate([*parts, "end"]):
        if k in repeated:
            run.append(k)
            size += len(unit.encode())
        elif unit.strip():
            if size >= min_bytes:
                chosen.update(run)
            run, size = [], 0
    return chosen


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))


def _without(min_bytes: int):
    """A column function: each text without its repeated units, and where those stood."""
    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed", _SPANS)]))
    def cut(text: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, removed = [], []
        for whole, numbers in zip(text, repeated):
            whole, numbers = whole.as_py(), numbers.as_py()
            parts = _BREAK.split(whole) if whole and numbers else []
            gone = long_runs(parts, set(numbers or ()), min_bytes)
            left, spans, at = [], [], 0
            for k, unit in enumerate(parts if gone else ()):
                if k in gone:
                    spans.append({"start": at, "length": len(unit)})
                else:
                    left.append(whole[at:at + len(unit) + 1])
                at += len(unit) + 1
            if gone and left and len(parts) - 1 in gone:
                left[-1] = left[-1][:-1]  # the break before a last unit that went
            kept.append("".join(left) if gone else whole)
            removed.append(spans)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                                          ["text", "removed"])
    return cut


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS, min_bytes: int = 1) -> DataFrame:
    """``docs`` without repeated lines and sentences in ``text``, and with ``removed``: their ``start`` and ``length`` in characters.

    Only runs of repeated units with ``min_bytes`` or more go.  The line break or space
    after a removed unit goes with it.  Null texts stay null.
    Rows without a key keep all their lines and take none from others; rows of
    equal key count as one document, whose lines are numbered alike.  A column
    named ``removed`` is replaced.
    """
    lines = (docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_corpus_key"), F.explode(units(min_words)(F.col(text))).alias("u"))
             .select("_corpus_key", "u.line", "u.digest"))
    first = lines.groupBy("digest").agg(F.min(F.struct("_corpus_key", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (lines.join(first.select("digest", "first"), "digest").where(F.struct("_corpus_key", "line") != F.col("first"))
            .groupBy("_corpus_key").agg(F.collect_set("line").alias("_corpus_gone")))
    return (docs.join(gone.hint("shuffle_hash"), F.col(key) == F.col("_corpus_key"), "left")
            .withColumn("_corpus_cut", _without(min_bytes)(F.col(text), F.col("_corpus_gone")))
            .withColumn(text, F.col("_corpus_cut.text")).withColumn("removed", F.col("_corpus_cut.removed")).drop("_corpus_key", "_corpus_gone", "_corpus_cut"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages whose lines or sentences stood in an earlier one, and where they were."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, min_bytes=PASSAGE_BYTES).select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")
