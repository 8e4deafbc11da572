"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are first read as symbols: insult, threat, target, negation, reported
speech.  Small transducers then rewrite the symbols of a clause.  One turns an
insult or threat after a negation into a denied one, one marks what stands in
reported speech as quoted, and one joins an insult or threat with the person it
is aimed at.  They are composed into a single machine that reads each clause
once.  A document's score depends on how many clauses of each kind it has, not on
single words.

Insults and the weights of the patterns are learned from labelled documents; the
short lists of function words are given.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from placelens.llm.shared import pieces
from placelens.sources.tables import read_table

SAMPLE_ROWS = 20000
MOST_INSULTS = 500

# Words that aim, deny or report, and words that threaten.
TARGETS = "you your yours he him his she her they them their people everyone du ihr dich euch tu vous ustedes"
NEGATIONS = "not never isn aren wasn nobody neither nicht nie kein keine jamais nunca"
REPORTS = "said says wrote writes called claims quote quoted alleged sagte dit dijo"
THREATS = "kill hurt beat stab shoot burn destroy punish"

# What a rewritten clause can hold, and the weights that the fit starts from.
PATTERNS = {"insult": 2.0, "aimed": 3.0, "threat": 0.0, "aimed_threat": 1.0, "denied": 0.5, "quoted": 0.5}
_WORD = re.compile(r"[^\W\d_]+")
_WORD_OR_END = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_REACH = 3  # words after a negation

Machine = dict[tuple[int, str], tuple[int, str]]


def _denial() -> Machine:
    """What follows within a few words of a negation is denied."""
    machine = {}
    for state in range(_REACH + 1):
        machine[state, "negation"] = _REACH, "other"
        for symbol in ("other", "target", "report"):
            machine[state, symbol] = max(0, state - 1), symbol
        for symbol in ("insult", "threat"):
            machine[state, symbol] = max(0, state - 1), "denied" if state else symbol
    return machine


def _quotation() -> Machine:
    """What follows a verb of saying in its clause is quoted."""
    machine = {}
    for state in (0, 1):
        machine[state, "report"] = 1, "other"
        for symbol in ("other", "target", "denied"):
            machine[state, symbol] = state, symbol
        for symbol in ("insult", "threat"):
            machine[state, symbol] = state, "quoted" if state else symbol
    return machine


def _aim() -> Machine:
    """An insult or threat is aimed if its clause names a person, before (state 1) or after it (2, 3)."""
    machine = {}
    for state in range(4):
        for symbol in ("other", "denied", "quoted"):
            machine[state, symbol] = state, symbol
        machine[state, "target"] = 1, {2: "aimed", 3: "aimed_threat"}.get(state, "other")
        machine[state, "insult"] = (1, "aimed") if state == 1 else (2, "insult")
        machine[state, "threat"] = (1, "aimed_threat") if state == 1 else (3, "threat")
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that does at once what ``second`` does with the output of ``first``."""
    names, machine, waiting = {(0, 0): 0}, {}, [(0, 0)]
    while waiting:
        a, b = state = waiting.pop()
        for (at, symbol), (next_a, between) in first.items():
            if at == a:
                next_b, out = second[b, between]
                if (next_a, next_b) not in names:
                    names[next_a, next_b] = len(names)
                    waiting.append((next_a, next_b))
                machine[names[state], symbol] = names[next_a, next_b], out
    return machine


def pattern_counts(insults: list[str]):
    """A column function: for each text, how often its clauses hold each of ``PATTERNS``."""
    symbols = {w: kind for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for w in words.split()}
    symbols |= dict.fromkeys(insults, "insult")
    machine = compose(compose(_denial(), _quotation()), _aim())
    place, struck = {name: k for k, name in enumerate(PATTERNS)}, frozenset(w for w, kind in symbols.items() if kind in ("insult", "threat"))
    ends = frozenset(".!?;:\n")

    @F.arrow_udf(ArrayType(LongType()))
    def counts(text: pa.Array) -> pa.Array:
        found = []
        for piece in pieces(text):
            for i in range(len(piece)):
                count = [0] * len(place)
                words = _WORD_OR_END.findall(piece.text(i).decode("utf-8", "replace").lower())
                done = 0
                for k, word in enumerate(words):
                    if k < done or word not in struck:
                        continue
                    start = k
                    while start > done and words[start - 1] not in ends:
                        start -= 1
                    state, done = 0, start
                    while done < len(words) and words[done] not in ends:
                        state, out = machine[state, symbols.get(words[done], "other")]
                        if out in place:
                            count[place[out]] += 1
                        done += 1
                found.append(count)
        return pa.array(found, pa.list_(pa.int64()))
    return counts


@F.arrow_udf(ArrayType(StringType()))
def _places(text: pa.Array) -> pa.Array:
    """The distinct pairs of a word and the one after it in each text."""
    found = []
    for piece in pieces(text):
        for i in range(len(piece)):
            words = _WORD.findall(piece.text(i).decode("utf-8", "replace").lower())
            found.append(sorted({f"{a} {b}" for a, b in zip(words, [*words[1:], ""])}))
    return pa.array(found, pa.list_(pa.string()))


def learn_insults(labelled: DataFrame, most: int = MOST_INSULTS) -> list[str]:
    """Words that stand in many different places of toxic texts and hardly in others.

    ``labelled`` has ``text`` and ``toxic``.  A word counts once for each word that
    follows it, so the words of a text that was copied many times don't pass.
    """
    pairs = labelled.select("toxic", F.explode(_places("text")).alias("pair")).groupBy("pair").agg(
        F.max("toxic").alias("in_toxic"), F.max(1 - F.col("toxic")).alias("in_clean"))
    places = pairs.groupBy(F.substring_index("pair", " ", 1).alias("word")).agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    n = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    telling = (F.col("in_toxic") + 0.5) * (n["clean"] + 1) > (F.col("in_clean") + 0.5) * 20 * (n["toxic"] + 1)
    often = F.col("in_toxic") >= max(3, n["toxic"] // 250)
    return [r["word"] for r in places.where(telling & often).orderBy(F.desc("in_toxic"), "word").limit(most).collect()]


def fit(counts: np.ndarray, toxic: np.ndarray, strength: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model of the log counts, the constant last; few labels leave them near ``PATTERNS``."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    start = np.array([*PATTERNS.values(), -2.0])
    weights = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + strength * (weights - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(start)), slope)
        weights = weights - np.clip(step, -1, 1)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", name: str = "toxicity",
                   sample: int = SAMPLE_ROWS) -> DataFrame:
    """Add column ``name`` to ``docs``: a score from 0 to 1, higher for texts more likely to be toxic.

    ``labels`` has ``key`` and ``toxic`` (1 or 0; others are ignored).  At most
    ``sample`` labelled documents, chosen by a hash of their keys, teach the insults
    and weights.  Null and empty texts hold no clause and get the lowest score of
    the model; without labels, the weights are those of ``PATTERNS`` and no insult
    is known.  Rows and other columns stay as they are.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_corpus_key"), "toxic")
              .orderBy(F.xxhash64("_corpus_key"), "_corpus_key").limit(sample))
    taught = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), F.col(key) == F.col("_corpus_key")).select("text", "toxic")
    insults = learn_insults(taught)
    counts = pattern_counts(insults)
    seen = taught.select(counts("text").alias("c"), "toxic").groupBy("c", "toxic").count().collect()
    rows = np.repeat(np.array([[*r["c"], r["toxic"]] for r in seen], float).reshape(-1, len(PATTERNS) + 1), [r["count"] for r in seen], axis=0)
    *weights, constant = fit(rows[:, :-1], rows[:, -1]).tolist()
    found = docs.withColumn(name, counts(F.col(text)))
    odds = sum((F.lit(w) * F.log1p(F.col(name)[k]) for k, w in enumerate(weights)), F.lit(constant))
    return found.withColumn(name, 1 / (1 + F.exp(-odds)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
