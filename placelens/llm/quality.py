"""Quality filtering by weak supervision: rules vote, their accuracies are estimated, a posterior decides.

Every rule looks at a few counts of a document and votes that it is good
prose, votes that it is junk, or abstains.  No rule is trusted as it stands:
expectation-maximisation over all documents finds how often each rule agrees
with the consensus, and a document is kept if its posterior probability of
being good is at least one half.  Documents share few vote patterns (at most
three to the power of the number of rules), so only the counted patterns reach
the driver, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from placelens.llm.shared import SPACE, mixed, pieces, span_hashes, words
from placelens.sources.tables import read_table

WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_distinct_words", "n_capitals", "n_letters", "n_marks")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of each code point


def _measure(piece) -> np.ndarray:
    """The counts of ``_FIELDS`` for each text of a piece, one row per text."""
    found = words(piece)
    text = found.texts()
    hashes = span_hashes(piece.data, found.starts, found.ends)
    salted = mixed(text.astype(np.uint64) + np.uint64(1))
    repeated = np.zeros(len(found) + 1, np.int64)
    n = len(found) - WINDOW + 1
    if n > 0:
        window = salted[:n].copy()
        for k in range(WINDOW):
            window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n + k]
        at = np.flatnonzero(text[:n] == text[WINDOW - 1:])
        _, group, size = np.unique(window[at], return_inverse=True, return_counts=True)
        at = at[size[group] > 1]
        repeated[at] += 1
        repeated[at + WINDOW] -= 1
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    distinct = np.unique(hashes ^ salted, return_index=True)[1]
    lines = [[line for line in piece.text(i).split(b"\n") if line.strip()] for i in range(len(piece))]
    return np.column_stack([
        found.counts(),
        piece.per_text(_CHARACTER[piece.data] & ~SPACE[piece.data]),
        piece.per_text(_SYMBOL[piece.data]),
        [len(x) - len(set(x)) for x in lines],
        np.diff(repeated[found.bounds]),
        [len(x) for x in lines],
        np.bincount(text[distinct], minlength=len(piece)),
        piece.per_text(_CAPITAL[piece.data]),
        piece.per_text(_LETTER[piece.data]),
        piece.per_text(_MARK[piece.data]),
    ]).astype(np.int64)


@F.arrow_udf(StructType([StructField(f, LongType()) for f in _FIELDS]))
def measures(text: pa.Array) -> pa.Array:
    """Counts over a whole text: words, repeats, symbols, capitals; null counts as empty."""
    rows = [_measure(p) for p in pieces(text)]
    table = np.concatenate(rows) if rows else np.zeros((0, len(_FIELDS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=list(_FIELDS))


def rules(m: Column) -> dict[str, Column]:
    """The voting rules over a column of ``measures``: -1 for junk, 1 for good, 0 to abstain.

    Most rules know one kind of junk and abstain elsewhere; ``prose`` votes
    for texts whose words, case and punctuation are those of running text.
    """
    n = m["n_words"]
    junk = {
        "length": n < MIN_WORDS,
        "symbols": m["n_symbols"] * 10 > n,
        "repeated_phrases": m["n_repeat_words"] * 100 > n * MAX_REPEAT_PERCENT,
        "repeated_lines": (m["n_dup_lines"] >= 3) & (m["n_dup_lines"] * 10 > m["n_lines"] * 3),
        "capitals": m["n_capitals"] * 2 > m["n_letters"],
        "marks": m["n_marks"] * 4 > n,
        "word_length": (m["word_chars"] < n * 2) | (m["word_chars"] > n * 20),
        "vocabulary": m["n_distinct_words"] < F.sqrt(n) * 2,
    }
    prose = ((m["n_symbols"] * 50 <= n) & (m["n_capitals"] * 5 <= m["n_letters"]) & (m["n_marks"] * 20 <= n)
             & m["word_chars"].between(n * 3, n * 12))
    return {k: F.when(v, -1).otherwise(0) for k, v in junk.items()} | {"prose": F.when(prose, 1).otherwise(0)}


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The log-odds that each rule's vote is worth.

    ``patterns`` holds distinct votes and how many documents cast them.  The
    votes are all that speaks for or against a document.  Expectation-maximisation
    finds how often each rule is right where it votes: it starts from 0.9, and
    stays between 0.55 and 0.99 so that no rule is turned round or beyond doubt.
    """
    if not patterns:
        return []
    votes = np.array([p for p, _ in patterns], float)
    count = np.array([c for _, c in patterns], float)[:, None]
    right = np.full(votes.shape[1], 0.9)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-votes @ np.log(right / (1 - right))))[:, None]
        agree = np.where(votes > 0, good, 1 - good) * (votes != 0) * count
        right = np.clip((agree.sum(0) + 9) / (((votes != 0) * count).sum(0) + 10), 0.55, 0.99)
    return np.log(right / (1 - right)).tolist()


def judge(docs: DataFrame, text: str = "text", verdict: str = "quality") -> DataFrame:
    """Add column ``verdict`` to ``docs``: the counts, ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` marks documents under 20 words or with over 30 % of their
    words in repeated phrases of eight; they are never kept.  Null and empty
    texts have no words and so fail.  All other columns and all rows stay,
    repeated rows included, and equal texts get equal verdicts.  An existing
    column of the name ``verdict`` is replaced.
    """
    m = measures(F.col(text))
    cast = docs.select(m.alias("m")).select(*[v.alias(k) for k, v in rules(F.col("m")).items()])
    names = cast.columns
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in cast.groupBy(*names).count().collect()]
    weights = estimate(patterns)
    out = docs.withColumn(verdict, m)
    m = F.col(verdict)
    odds = sum((F.lit(w) * vote for w, vote in zip(weights, rules(m).values())), F.lit(0.0))
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)
    return out.withColumn(verdict, F.struct(
        *[m[f].alias(f) for f in _FIELDS], failed.alias("base_failed"),
        (1 / (1 + F.exp(-odds))).alias("probability"), (~failed & (odds >= 0)).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules judge to be good prose, with their columns as they were."""
    name = "_corpus_verdict_of_rules"
    return judge(docs, text, name).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"quality.{f}" for f in (*_FIELDS[:5], "base_failed", "kept", "probability")])
