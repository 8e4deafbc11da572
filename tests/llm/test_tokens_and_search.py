"""Packing, alignment and ranked search against plain Python, on small invented texts with odd rows among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from placelens.llm import packing, ranked_search, token_alignment
from placelens.llm.byte_pairs import BytePairs, read_vocabulary
from placelens.llm.subwords import read_model

SCHEMA = "doc_id long, text string, rank string, key int, ids int"
WORDS = "river stone Walks under bright morning light while birds sing naïve Größe 日本語 it's 1234 — x".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chosen = random.Random(5)
    found = {i: " ".join(chosen.choices(WORDS, k=chosen.choice([3, 40, 90]))) for i in range(60)}
    # Repeated, null, empty and blank texts, the names of special tokens, a character that stands for a space in one
    # vocabulary, and a long text without spaces.
    return found | {60: found[1], 61: found[1], 62: None, 63: "", 64: " \n\t ", 65: "a <|endoftext|> b <s>", 66: "a▁b", 67: "ab\x00c" * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "r", 1, 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(text: str, special_names: bool) -> list[int]:
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = not special_names
    return encoder.encode(text, add_special_tokens=False).ids


def test_every_id_is_packed_once_and_sequences_are_full(docs, texts, none):
    size = 64
    rows = packing.pack(docs, size=size).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append(r)
    for i, text in texts.items():
        parts = sorted(of_doc[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist()
        assert ids == [*library_ids(text or "", True), 0] and parts[0]["doc_tokens"] == len(ids)
        assert [r["start"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
    lengths = []
    for parts in of_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
        lengths.append(sum(r["length"] for r in parts))
    short = [n for n in lengths if n < size]
    assert max(lengths) == size and len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
    assert packing.pack(none).count() == 0


def test_patterns_keep_documents_whole_where_they_fit():
    counts = np.zeros(64, np.int64)
    counts[[40, 24, 16, 8]] = [30, 20, 20, 25]  # 30 sequences: 20 of 40 + 24, 10 of 40 + 16 + 8
    patterns, copies = packing.fill_patterns(counts, 64)
    assert set(patterns @ np.arange(64)) == {64}
    taken = copies @ patterns
    assert (taken <= counts).all() and copies.sum() >= 30
    assert len(packing.fill_patterns(np.eye(64, dtype=np.int64)[40] * 5, 64)[1]) == 0  # 40 alone never fills 64


def test_cuts_are_the_common_ends():
    chosen = np.random.default_rng(3)
    for n in chosen.integers(1, 200, 200):
        a, b = (np.unique(np.append(chosen.integers(1, n + 1, chosen.integers(1, n + 1)), n)) for _ in range(2))
        assert a[token_alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_links_are_all_overlapping_tokens(docs, texts, none):
    first, second = BytePairs.load(read_vocabulary()), token_alignment.Pieces.load(read_model())
    links, groups = {}, {}
    for i, text in texts.items():
        links[i], groups[i] = [], 0
        a, b = library_ids(" " + (text or ""), False), second.processor.encode(text or "")
        if not text or b"".join(second.tokens[x] for x in b) != (" " + text).encode():
            continue
        owner_a = [k for k, x in enumerate(a) for _ in first.tokens[x]]
        owner_b = [k for k, x in enumerate(b) for _ in second.tokens[x]]
        assert len(owner_a) == len((" " + text).encode())
        links[i] = [(a[x], b[y]) for x, y in dict.fromkeys(zip(owner_a, owner_b))]
        groups[i] = sum(k + 1 == len(owner_a) or owner_a[k] != owner_a[k + 1] and owner_b[k] != owner_b[k + 1] for k in range(len(owner_a)))
    total = Counter(x for found in links.values() for x in found)
    most = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    rows = {r["doc_id"]: r for r in token_alignment.link_statistics(docs).collect()}
    assert set(rows) == set(texts) and rows[66]["n_a"] == 0 and rows[62]["groups_sha256"] == ""
    for i, r in rows.items():
        assert (r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) == (
            groups[i], len(links[i]), sum(total[x] == most[x[1]] for x in links[i]), sum(total[x] for x in links[i])), i
    assert token_alignment.link_statistics(none).count() == 0
    shown = {r["doc_id"]: r["groups"] for r in token_alignment.align_texts(docs).collect()}
    assert shown[62] == [] and [x for g in shown[0] for x in g["a"]] == library_ids(" " + texts[0], False)


def test_ranking_matches_scoring_every_document(spark, docs, texts, none):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    items = [(1, "River birds birds größe"), (2, "日本語 1234 nowhere"), (3, None), (4, "the nowhere"), (5, texts[1]), (5, texts[1])]
    found = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, everything = len(found), sum(sum(c.values()) for c in found.values())
    holders = Counter(t for c in found.values() for t in c)
    want = []
    for item, text in dict(items).items():
        scores = []
        for i, c in found.items():
            longer = 75 + 25 * sum(c.values()) * n // everything
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * longer)) for t in terms(text))
            scores += [(-score, i)] if score > 0 else []
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.rank_texts(docs, asked).collect())) == want
    assert ranked_search.rank_texts(none, asked).count() == 0 and ranked_search.rank_texts(docs, asked.limit(0)).count() == 0


def test_trees_leave_out_no_better_document():
    chosen = np.random.default_rng(8)
    columns = np.concatenate([np.sort(chosen.choice(50, 6, replace=False)) for _ in range(700)])
    rows = ranked_search.Rows(np.arange(700), np.arange(0, 4201, 6), columns, chosen.integers(1, 10**9, 4200))
    tree = ranked_search.ball_tree(rows, 50)
    for _ in range(30):
        item, best = chosen.integers(0, 2, 50), ranked_search.Best(5)
        ranked_search.search(tree, item, best)
        scores = rows.times(item)
        assert best.keys.tolist() == np.lexsort((rows.keys, -scores))[:5].tolist()
