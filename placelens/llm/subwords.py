"""Encoding texts as SentencePiece ids, and decoding them.

Short texts are encoded whole.  A giant text is cut into chunks that tasks encode
on their own, at single spaces between words: no piece of the vocabulary runs over
the start of a word, and the mark that an encoder puts before a text's first word
stands for the space that was cut.  So the joined ids of the chunks are those of
the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from placelens.sources.tables import read_table

CHUNK_CHARS = 50_000
MODEL_FILE = "piece_bpe_32k.model"

_CUT = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")
_loaded: dict[int, sentencepiece.SentencePieceProcessor] = {}


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    if hash(model) not in _loaded:
        _loaded[hash(model)] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _loaded[hash(model)]


def read_model(path: str | None = None) -> bytes:
    """A model file's content; without a path, that of ``MODEL_FILE`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def text_ids(encoder: sentencepiece.SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """The ids of each text, kept as 32-bit numbers from text to text: as Python's own they would take ten times the memory."""
    return pa.array([np.array(encoder.encode(x.as_py()) if x.is_valid else [], np.int32) for x in texts], pa.list_(pa.int32()))


def encode(text: Column, model: bytes) -> Column:
    """The ids of each text as the model's own encoder gives them; null and empty texts have none."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return text_ids(_processor(model), texts)
    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of ids."""
    @F.arrow_udf(StringType())
    def texts(lists: pa.Array) -> pa.Array:
        decoder = _processor(model)
        return pa.array([decoder.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in lists], pa.string())
    return texts(ids)


def chunks(text: str, most: int) -> list[str]:
    """``text`` cut at single spaces between words, each time at the first one after ``most`` characters."""
    out, start = [], 0
    while len(text) - start > most and (cut := _CUT.search(text, start + most)):
        out.append(text[start:cut.start()])
        start = cut.end()
    return [*out, text[start:]]


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", name: str = "ids", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add column ``name`` to ``docs``: the SentencePiece ids of ``text``, an empty list for null and empty texts.

    Texts of over ``chunk_chars`` characters are encoded in chunks by many tasks.
    Rows, repeated ones included, and other columns stay as they are.
    """
    @F.arrow_udf(ArrayType(StringType()))
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([chunks(x.as_py(), chunk_chars) for x in texts], pa.list_(pa.string()))

    giant = F.coalesce(F.char_length(F.col(text)) > chunk_chars, F.lit(False))
    whole = docs.where(~giant).withColumn(name, encode(F.col(text), model))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    parts = (docs.where(giant).select(row.alias("row"), F.monotonically_increasing_id().alias("id"), cut(F.col(text)).alias("chunks"))
             .select("row", "id", F.posexplode("chunks").alias("k", "chunk"))
             .select("id", "k", F.when(F.col("k") == 0, F.col("row")).alias("row"), "chunk").repartition("id", "k")
             .select("id", "k", "row", encode(F.col("chunk"), model).alias("ids")))
    joined = parts.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("all"))
    rest = [F.col(f"row.`{c}`") for c in docs.columns if c != name]
    return whole.unionByName(joined.select(*rest, F.flatten("all.ids").alias(name)))


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its very text."""
    model = read_model()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    back = decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encode_texts(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_ids"), back.alias("decodes"), "ids")
