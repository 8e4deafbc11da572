"""Helpers shared by the corpus operators: written stages and vectorised text scanning.

The scanning functions work on the raw UTF-8 bytes of an Arrow string column.
They go through a column in pieces of about one megabyte, so that a task's
memory depends on its longest single text and not on the size of a batch.
A word is a run of characters other than space and ``\\x09``-``\\x0D``.

Operators name the columns that they add for a while with ``_corpus_`` in front,
so tables may have any other columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placelens.session import new_run_dir

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20160502).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and scan it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that their order is random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        if len(known) <= 2 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; equal spans have equal hashes."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Piece:
    """Some rows of a column: the bytes of their texts, one after the other.

    Text ``i`` of the piece is ``data[offsets[i]:offsets[i + 1]]``; ``first`` is
    the row of the column that its text 0 stands in.
    """

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """A string column in pieces of at most ``most`` bytes, or of one longer text; null counts as empty."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = filled.buffers()
    offsets = np.frombuffer(ends, np.int64, len(filled) + 1, 8 * filled.offset) if len(filled) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(filled):
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Piece(first, offsets[first:after + 1] - offsets[first], data[offsets[first]:offsets[after]])
        first = after


@dataclass
class Words:
    """The words of a piece: byte spans, and ``bounds``, where each text's words begin in them."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def words(piece: Piece) -> Words:
    """Find the words of each text; no word runs on into the next text."""
    inside = ~SPACE[piece.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = piece.offsets[(piece.offsets > 0) & (piece.offsets < len(piece.data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, piece.offsets))
