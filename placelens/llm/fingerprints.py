"""Document fingerprints from prefix polynomial hashes.

The running sums of a text's code points, each times a power of a base, modulo a
prime, answer whether any two spans are equal, and a binary search over them
finds how far two texts run on alike.  A fingerprint is made of the same span
hashes: a hash of the whole text, and of every span of ``SPAN`` code points the
smallest hash in each of ``BINS`` bins, cut to a byte.  The share of equal bytes
tells how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from placelens.llm.shared import mixed, pieces, save
from placelens.sources.tables import read_table

SPAN = 12
BINS = 64

_PRIMES = ((2147483647, 911382323), (2147483629, 972663749))  # (modulus, base)
_powers = {p: (np.ones(1, np.int64), np.ones(1, np.int64)) for p, _ in _PRIMES}


def _powers_of(prime: int, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse."""
    up, down = _powers[prime]
    while len(up) < n:
        k = len(up)
        up = np.concatenate([up, up * pow(base, k, prime) % prime])
        down = np.concatenate([down, down * pow(base, -k, prime) % prime])
        _powers[prime] = up, down
    return up[:n], down[:n]


class Prefixes:
    """Prefix hashes of one text."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.length, self.sums, self.inverse = len(points), [], []
        for prime, base in _PRIMES:
            up, down = _powers_of(prime, base, self.length + 1)
            sums = np.zeros(self.length + 1, np.int64)
            np.cumsum(points * up[:-1] % prime, out=sums[1:])
            self.sums.append(sums % prime)
            self.inverse.append(down)

    def spans(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """A 62-bit hash of each span; equal spans have equal hashes, in whatever text they are."""
        one, two = ((s[end] - s[start]) % prime * down[start] % prime for (prime, _), s, down in zip(_PRIMES, self.sums, self.inverse))
        return np.asarray((one << 31) | two).astype(np.uint64)

    def common_extension(self, start: int, other: "Prefixes", other_start: int) -> int:
        """How many code points are alike from ``start`` here and ``other_start`` there on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """16 digits for the whole text, then two for each bin; ``ff`` marks an empty bin."""
        span = min(SPAN, self.length)
        starts = np.arange(self.length - span + 1) if self.length else np.zeros(0, np.int64)
        hashes = mixed(self.spans(starts, starts + span))
        least = np.full(BINS, 0xFFFFFFFFFFFFFFFF, np.uint64)
        np.minimum.at(least, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
        values = np.where(least == 0xFFFFFFFFFFFFFFFF, 255, (least >> np.uint64(8)) % np.uint64(255)).astype(np.uint8)
        return f"{int(self.spans(0, self.length)):016x}" + values.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """From 0 to 1, the share of their spans that two fingerprinted texts have in common."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), np.uint8) for f in (a, b))
    used = np.count_nonzero((x != 255) | (y != 255))
    common = np.count_nonzero((x == y) & (x != 255)) / used if used else 0.0
    return 2 * common / (1 + common)


_RESULT = StructType([
    StructField("n_chars", LongType()), StructField("edited_sha256", StringType()), StructField("fingerprint", StringType()),
    StructField("edited_fingerprint", StringType()), StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
    StructField("shared_prefix", LongType())])


def _compared(text: str, own: Prefixes, following: str, after: Prefixes) -> tuple:
    """What ``_RESULT`` holds for a text and the one that follows it."""
    tail = own.length // 4
    edited = text[:own.length - tail] + following[:tail]
    mark, changed = own.fingerprint(), Prefixes(edited).fingerprint()
    return (own.length, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark, changed,
            likeness(mark, changed), likeness(mark, after.fingerprint()), own.common_extension(0, after, 0))


def _texts(column: pa.Array) -> Iterator[str]:
    for piece in pieces(column):
        for i in range(len(piece)):
            yield piece.text(i).decode("utf-8", "replace")


def _table(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    kinds = {LongType(): pa.int64(), StringType(): pa.string(), DoubleType(): pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[f.dataType]) for k, f in enumerate(schema)], schema.names)


_EDGES = StructType([StructField("key", LongType()), *_RESULT, StructField("part", LongType()), StructField("edge", StringType()), StructField("text", StringType())])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next; its first and last text are passed on."""
    part, last, nothing = TaskContext.get().partitionId(), None, (None,) * len(_RESULT)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
            own = Prefixes(text)
            if last is None:
                rows.append((key, *nothing, part, "first", text))
            else:
                rows.append((last[0], *_compared(last[1], last[2], text, own), part, None, None))
            last = key, text, own
        yield _table(rows, _EDGES)
    if last:
        yield _table([(last[0], *nothing, part, "last", last[1])], _EDGES)


@F.arrow_udf(_RESULT)
def _pairs(text: pa.Array, following: pa.Array) -> pa.Array:
    rows = [_compared(a, Prefixes(a), b, Prefixes(b)) for a, b in zip(_texts(text), _texts(following))]
    return _table(rows, _RESULT).to_struct_array()


def fingerprint_neighbours(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness to each other and to the next text.

    The texts follow each other by ``key``, an integer, null first and equal keys
    by their texts; after the last comes the first.  The edited copy has its last
    quarter replaced by the beginning of the next text.  Null counts as empty.
    Texts are sorted in ranges, and only the first and last text of each range are
    compared across ranges afterwards.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = save(rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(_neighbours, _EDGES), "fingerprints")
    first = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    order = Window.orderBy("part")  # one row per range
    follows = found.where("edge = 'first'").select("part", F.coalesce(
        F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next_part"))
    edges = (found.where("edge = 'last'").select("key", "part", "text").join(follows, "part").join(first, "next_part")
             .select("key", _pairs("text", "following").alias("r")).select("key", "r.*"))
    return found.where("edge is null").select("key", *_RESULT.names).union(edges).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return fingerprint_neighbours(read_table(spark, root, "documents"))
