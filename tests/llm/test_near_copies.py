"""Large groups of near copies, most of which aren't similar to the text that they come from."""

from __future__ import annotations

import random
from collections import defaultdict

from placelens.llm import near_duplicates


def family(seed: int, n: int, words: int, edits: int) -> list[str]:
    """Invented texts that come from one by replacing words, some of them from each other."""
    chosen, out = random.Random(seed), []
    base = [f"w{chosen.randrange(3000)}" for _ in range(words)]
    for _ in range(n):
        text = list(chosen.choice(out) if out and chosen.random() < 0.3 else base)
        for _ in range(chosen.randrange(edits)):
            text[chosen.randrange(words)] = f"e{chosen.randrange(100000)}"
        out.append(text)
    return [" ".join(text) for text in out]


def test_no_link_is_lost_in_large_groups(spark, monkeypatch):
    texts = dict(enumerate(t for k in range(3) for t in family(k, 200, 60 + 40 * k, 14 + 8 * k)))
    sets = {i: frozenset(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    compared = []
    meet = near_duplicates._rare_meetings

    def counted(members, sets):
        pairs = meet(members, sets).cache()
        compared.append((members.count(), pairs.count()))
        return pairs
    monkeypatch.setattr(near_duplicates, "_rare_meetings", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = defaultdict(set)
    for r in near_duplicates.group_near_duplicates(docs, length=2).collect():
        found[r["component_id"]].add(r["doc_id"])
    want = defaultdict(set)
    for i in texts:
        want[find(i)].add(i)
    assert found == want
    (members, pairs), = compared
    assert members > 100 and pairs < members
