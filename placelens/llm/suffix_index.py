"""Removing long byte strings that repeat an earlier document, with a logarithmic family of suffix indexes.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in
a document of a smaller key.  What is indexed are the suffixes of all texts, cut
to that length.  To bring equal ones together without sending each on its own,
every window of ``LENGTH`` bytes names the twelve bytes of smallest hash in it as its
anchor.  Neighbouring windows mostly share an anchor, so they travel as one short
piece of text, and equal windows have equal anchors and thus meet in one part of
the index, wherever they stand.

Each part takes its suffixes in batches of ascending keys.  A new batch is sorted
and merge-scanned against the levels of sorted suffixes before it; then it
becomes a level itself, and levels of like size merge, so that there are only
logarithmically many.  As only equality counts, suffixes are sorted by a 64-bit
fingerprint of their text.  Pieces that repeat within one task are settled there
and not sent, so a passage that most documents share reaches its part of the
index once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from placelens.llm.shared import _BASE, _BYTE_VALUES, _INVERSE, mixed, pieces, powers, span_hashes
from placelens.sources.tables import read_table

LENGTH = 50
ANCHOR = 12  # bytes, from 9 to 16
BATCH = 1 << 18
FLUSH_BYTES = 48 << 20

_PARTS = {"ids": np.int64, "starts": np.uint32, "windows": np.uint8, "anchors": np.uint8}


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy()


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on; at the end of ``data`` it is of no use."""
    eights = _eights(data)
    later = np.zeros(len(data), np.uint64)
    later[:8 - ANCHOR] = eights[ANCHOR - 8:]
    return mixed(eights * np.uint64(_BASE) + later)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first window, number of windows, anchor, anchor's hash."""
    empty = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return empty
    hashes = _anchor_hashes(data)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    reach, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (reach - span)], low[reach - span:])[:len(data) - LENGTH + 1]
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.zeros(len(data) + 1, np.int64)
    whole = np.flatnonzero(np.diff(offsets) >= LENGTH)
    np.add.at(edge, offsets[whole], 1)
    np.add.at(edge, offsets[whole + 1] - LENGTH + 1, -1)
    inside = np.cumsum(edge)[:len(anchor)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return empty
    count = np.add.reduceat(inside.astype(np.int64), first)
    anchor = anchor[first]
    return np.searchsorted(offsets, first, "right") - 1, first, count, anchor, hashes[anchor]


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``data``, one after the other."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _pack(columns: dict[str, np.ndarray], text: np.ndarray, settled: np.ndarray) -> bytes:
    """The pieces of one part as bytes: their numbers, their texts, and settled spans (id, start, end)."""
    head = np.array([len(columns["ids"]), len(text), len(settled)], np.int64)
    return zstandard.compress(b"".join([head.tobytes(), *[np.diff(columns[k].astype(t), prepend=t(0)).tobytes() for k, t in _PARTS.items()], text.tobytes(), settled.tobytes()]), 6)


def _unpack(packed: bytes) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    raw = zstandard.decompress(packed)
    n, size, done = np.frombuffer(raw, np.int64, 3)
    at, columns = 24, {}
    for k, t in _PARTS.items():
        columns[k] = np.cumsum(np.frombuffer(raw, t, n, at), dtype=t)
        at += n * np.dtype(t).itemsize
    return columns, np.frombuffer(raw, np.uint8, size, at), np.frombuffer(raw, np.int64, 3 * done, at + size).reshape(-1, 3)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Spans (id, start, end) with those that touch or overlap in the same text made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    _, text = np.unique(spans[:, 0], return_inverse=True)
    reach = np.maximum.accumulate(spans[:, 2] + text * (1 << 32)) - text * (1 << 32)
    new = np.ones(len(spans), bool)
    new[1:] = (text[1:] != text[:-1]) | (spans[1:, 1] > reach[:-1])
    first = np.flatnonzero(new)
    return np.column_stack([spans[first, 0], spans[first, 1], np.maximum.reduceat(spans[:, 2], first)])


def _split(parts: int):
    """A map over (id, text) that deals the pieces of text out to the parts of the index."""
    def flush(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        ids, start, count, anchor, part, same, text = (np.concatenate(x) for x in zip(*found))
        length = count + LENGTH - 1
        at = np.cumsum(length) - length
        # Of equal pieces, those of larger keys than the smallest are settled here.
        order = np.lexsort((ids, same))
        new = np.ones(len(order), bool)
        new[1:] = same[order[1:]] != same[order[:-1]]
        smallest = np.empty(len(ids), np.int64)
        smallest[order] = ids[order[new]][np.cumsum(new) - 1]
        done = ids > smallest
        settled = _merged(np.column_stack([ids, start, start + length])[done])
        home = settled[:, 0] % parts
        settled = settled[np.argsort(home, kind="stable")]
        ends = np.searchsorted(np.sort(home), np.arange(parts + 1))
        left = np.flatnonzero(~done)
        left = left[np.argsort(part[left], kind="stable")]
        bounds = np.searchsorted(part[left], np.arange(parts + 1))
        for k in range(parts):
            own = left[bounds[k]:bounds[k + 1]]
            if len(own) or ends[k] < ends[k + 1]:
                columns = {"ids": ids[own], "starts": start[own], "windows": count[own], "anchors": anchor[own]}
                packed = _pack(columns, _gather(text, at[own], length[own]), settled[ends[k]:ends[k + 1]])
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([packed], pa.binary())], ["part", "packed"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column(1)):
                row, first, count, anchor, hashes = _runs(piece.data, piece.offsets)
                if len(first):
                    ends = first + count + LENGTH - 1
                    text = _gather(piece.data, first, ends - first)
                    found.append((keys[piece.first + row], first - piece.offsets[row], count, anchor - first, (mixed(hashes) % np.uint64(parts)).astype(np.int64),
                                  span_hashes(piece.data, first, ends), text))
                    size += len(text)
                if size >= FLUSH_BYTES:
                    yield from flush(found)
                    found, size = [], 0
        if found:
            yield from flush(found)
    return split


class Levels:
    """Sorted suffixes of earlier texts, in levels that at least halve in size from one to the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def scan(self, prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which suffixes of a new batch also start in a text of a smaller key; then index the batch.

        ``prints`` are the suffixes' fingerprints; no key is smaller than those of the batches before.
        """
        place = np.argsort(prints)
        prints, ids = prints[place], ids[place]
        new = np.ones(len(prints), bool)
        new[1:] = prints[1:] != prints[:-1]
        first = np.flatnonzero(new)
        owners = np.minimum.reduceat(ids, first) if len(first) else ids
        repeated = ids > owners[np.cumsum(new) - 1]
        for known, owner in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            repeated |= (known[at] == prints) & (owner[at] < ids)
        level = prints[first], owners
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            known, owner = self.levels.pop()
            both, keys = np.concatenate([known, level[0]]), np.concatenate([owner, level[1]])
            order = np.argsort(both, kind="stable")  # the older level, and so the smaller key, comes first
            both, keys = both[order], keys[order]
            new = np.ones(len(both), bool)
            new[1:] = both[1:] != both[:-1]
            level = both[new], keys[new]
        self.levels.append(level)
        answer = np.empty(len(repeated), bool)
        answer[place] = repeated
        return answer


def _repeats(table: pa.Table) -> pa.Table:
    """The repeated spans of one part of the index: their ids, and start and end as one number."""
    columns, texts, settled = zip(*(_unpack(p) for p in table.column("packed").to_pylist()))
    ids, starts, windows, anchors = (np.concatenate([c[k] for c in columns]).astype(np.int64) for k in _PARTS)
    text, spans = np.concatenate(texts), list(settled)
    length = windows + LENGTH - 1
    at = np.cumsum(length) - length
    # A piece whose anchor stands in no other text can't hold a repeat.
    keys = span_hashes(_gather(text, at + anchors, np.full(len(at), ANCHOR)), np.arange(len(at)) * ANCHOR, np.arange(1, len(at) + 1) * ANCHOR)
    order = np.lexsort((ids, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    group = np.cumsum(new) - 1
    several = np.zeros(group[-1] + 1 if len(group) else 0, bool)
    several[group[1:][~new[1:] & (ids[order[1:]] != ids[order[:-1]])]] = True
    left = order[several[group]]
    left = left[np.argsort(ids[left], kind="stable")]
    levels = Levels()
    cuts = np.searchsorted(np.cumsum(windows[left]), np.arange(BATCH, windows[left].sum() + BATCH, BATCH))
    for low, high in zip([0, *cuts + 1], cuts + 1):
        own = left[low:high]
        if not len(own):
            continue
        piece = _gather(text, at[own], length[own])
        first = np.cumsum(length[own]) - length[own]
        count = windows[own]
        before = np.cumsum(count) - count
        window = np.repeat(first - before, count) + np.arange(count.sum())
        owner = np.repeat(own, count)
        repeated = levels.scan(span_hashes(piece, window, window + LENGTH), ids[owner])
        start = starts[owner] + window - np.repeat(first, count)
        spans.append(_merged(np.column_stack([ids[owner], start, start + LENGTH])[repeated]))
    found = _merged(np.concatenate(spans))
    return pa.table({"id": found[:, 0], "span": (found[:, 1] << 31) | found[:, 2]})


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", parts: int | None = None) -> DataFrame:
    """For each key with repeats: ``_corpus_key`` and ``_corpus_spans``, a list of byte spans, each as start * 2**31 + end.

    Spans may overlap.  ``parts`` of the index, twice the shuffle partitions if
    not given, should grow with the data, as a task holds one of them at a time.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text))
    packed = whole.mapInArrow(_split(parts), StructType([StructField("part", LongType()), StructField("packed", BinaryType())]))
    spans = packed.groupBy("part").applyInArrow(_repeats, StructType([StructField("id", LongType()), StructField("span", LongType())]))
    return spans.groupBy(F.col("id").alias("_corpus_key")).agg(F.collect_list("span").alias("_corpus_spans"))


def _kept(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate runs are gone."""
    if spans is None or not len(spans):
        return text, 0
    spans = _merged(np.column_stack([np.zeros(len(spans), np.int64), spans >> 31, spans & 0x7FFFFFFF]))
    spans = spans[spans[:, 1] < len(text)]
    edges = [0, *spans[:, 1:].ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(spans)


def _cut(text: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, bytes, int]]:
    """Each text as it was, what is left of it, and the number of removed runs."""
    lists = spans.to_numpy(zero_copy_only=False)
    for piece in pieces(text):
        for i in range(len(piece)):
            whole = piece.text(i)
            yield whole, *_kept(whole, lists[piece.first + i])


@F.arrow_udf(StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                         StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]))
def _digest(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [(len(whole), len(whole) - len(left), n, hashlib.sha256(left).hexdigest()) for whole, left, n in _cut(text, spans)]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


@F.arrow_udf(StringType())
def _cleaned(text: pa.Array, spans: pa.Array) -> pa.Array:
    # A removed span may begin or end within a character of several bytes.
    return pa.array([left.decode("utf-8", "ignore") for _, left, _ in _cut(text, spans)], pa.string())


def _with_spans(docs: DataFrame, text: str, key: str) -> DataFrame:
    spans = repeated_spans(docs, text, key)
    return docs.join(spans.hint("shuffle_hash"), F.col(key) == F.col("_corpus_key"), "left")


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the bytes that repeat a text of a smaller ``key`` cut out of ``text``.

    ``key`` is an integer.  Null texts stay null, and texts shorter than 50 bytes
    stay as they are; a text that is all repeats becomes empty.  Rows without a
    key keep their text and take none from others.  Rows of equal key don't
    remove from each other, but share what the others remove.  The halves of a
    character that a cut goes through are dropped.
    """
    cut = F.when(F.col("_corpus_spans").isNull(), F.col(text)).otherwise(_cleaned(F.col(text), F.col("_corpus_spans")))
    return _with_spans(docs, text, key).withColumn(text, cut).select(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return _with_spans(docs, "text", "doc_id").select("doc_id", _digest("text", "_corpus_spans").alias("d")).select("doc_id", "d.*")
