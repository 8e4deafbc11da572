"""Corpus operators against plain Python on small invented texts, with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placelens.llm import (fingerprints, mixing, near_duplicates, page_text, quality, repeated_lines, sharding, subwords,
                           suffix_index, toxicity)

SCHEMA = "doc_id long, text string, source string, row string, size int, _key int"
WORDS = "river stone walks under bright morning light while birds sing over quiet fields and people talk about bread".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented documents: copies, near copies, a shared passage, non-Latin text, and empty, null and long ones."""
    passage = prose(99, 30)
    found = {i: prose(i, 60) for i in range(1, 13)}
    found |= {20: found[3], 21: found[3], 22: found[4] + " one more end", 23: found[5][:200] + passage + found[6][:90],
              24: "Größe " * 3 + passage, 25: None, 26: "", 27: " \n\t", 28: "word", 29: "Word", 30: prose(30, 20000),
              31: "日本語の文章です。" * 12, 32: "日本語の文章です。" * 12 + "終", 33: "same line of five words\n" * 9}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "kept", 5, 6) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_plain_python(docs, texts):
    for r in quality.judge(docs).select("doc_id", "row", "quality.*").collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"]) and r["row"] == "kept"


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())

    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.group_near_duplicates(docs, length=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_suffix_index_matches_brute_force(docs, texts):
    found = {r["doc_id"]: r["text"] for r in suffix_index.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, x in enumerate(strings) if x in seen for j in range(50)}
        seen |= set(strings)
        left = bytes(b for k, b in enumerate(raw) if k not in gone).decode("utf-8", "ignore")
        assert found[i] == (None if text is None else left), i


def test_repeated_lines_can_be_put_back(docs, texts):
    for r in repeated_lines.remove_repeated_lines(docs).select("doc_id", "text", "removed").collect():
        text = texts[r["doc_id"]]
        left, at = "", 0
        for start, length in r["removed"]:
            left, at = left + text[at:start], start + length + 1
        assert r["text"] == (text if text is None or not r["removed"] else (left + text[at:]).removesuffix("\n" if at > len(text) else ""))


def test_short_repeated_lines_go(spark):
    rows = [(1, "Yes.\n\n日本語の文章です。\nfirst"), (2, "yes. \n\nsecond\n日本語の文章です。"), (3, "second\nfirst\nthird")]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "\nsecond", 3: "third"}


def test_repeated_sentences_equal_a_plain_scan(spark):
    chosen = random.Random(5)
    sentences = [" ".join(chosen.choice(WORDS) for _ in range(chosen.choice((1, 4, 12)))) + chosen.choice(".!?") for _ in range(60)]
    rows = [(i, "".join(chosen.choice(sentences).title() + chosen.choice((" ", "\n", "\n\n")) for _ in range(chosen.randrange(9))).rstrip()) for i in range(40)]
    for least in (1, 60):
        seen, want = set(), {}
        for i, text in rows:
            spans, run = [], []
            for m in [*re.finditer(r"[^.!?]*[.!?]", text), None]:
                unit = m and " ".join(m[0].lower().split())
                if m and unit in seen:
                    run.append((m.end() - len(m[0].lstrip()), len(m[0].lstrip())))
                    continue
                spans += run if sum(n for _, n in run) >= least else []
                run = []
                seen.add(unit)
            want[i] = spans
        found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_bytes=least).collect()
        assert {r["doc_id"]: [tuple(s) for s in r["removed"]] for r in found} == want


def test_fingerprints(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_neighbours(docs).collect()}
    order = sorted(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = texts[i] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_edited"] <= 1 and rows[i]["n_chars"] == len(text)
    assert rows[3]["fingerprint"] == rows[20]["fingerprint"] != rows[4]["fingerprint"] and rows[20]["near_next"] == 1
    a, b = fingerprints.Prefixes("xxabcdef"), fingerprints.Prefixes("abcdxy")
    assert a.common_extension(2, b, 0) == 4 and a.spans(2, 6) == b.spans(0, 4)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.assign_shards(docs.withColumn("link", F.xxhash64("text")), "link", shards=4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]


def test_shards_cut_few_links(spark):
    """A third of all rows are copies of one text, a third are in small groups, and the others are alone."""
    link = F.when(F.col("id") < 2000, -1).when(F.col("id") < 4000, F.col("id") % 400).otherwise(F.col("id"))
    rows = sharding.assign_shards(spark.range(6000).withColumn("link", link), "link").collect()
    sizes, spread = Counter(r["shard"] for r in rows), {}
    for r in rows:
        spread.setdefault(r["link"], set()).add(r["shard"])
    assert len(sizes) == 16 and sizes.total() == 6000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len(spread.pop(-1)) == 6 and {len(x) for x in spread.values()} == {1}


def test_mix_meets_targets(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, "a").otherwise("b")).alias("source"))
    rows = mixing.sampled_copies(many).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert max(r["copies"] for r in own) <= 2
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    assert mixing.mix(docs).columns == docs.columns


def test_mix_takes_documents_without_a_key_of_their_own(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, prose(i, 20), "a") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(map(tuple, mixing.mix(docs, volume=2.0).collect()))
    assert taken == dict.fromkeys(rows, 2)


def test_page_text(spark):
    page = """<html><head><title>No</title><script>"</p>"</script></head><body><nav>Home</nav><div class="cookie-notice">We</div>
        <article><h1>A &amp; b</h1><p>One <b>bo</b>ld.<p>Two<br>lines<div class=ad>Buy</div></article><footer>End</footer>"""
    pages = spark.createDataFrame([(1, "http://a/x", page), (2, None, None), (3, "x", ""), (4, "http://b", "plain")], "page_id int, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()} == {1: "A & b One bold. Two lines", 2: "", 3: "", 4: "plain"}
    a, b = ([("", "p", 1), ("", "div", 2)], [("", "p", 1), ("", "p", 3), ("", "div", 2), ("", "ul", 4)])
    assert page_text.align(a, page_text.fold(b)) == [("+", "p", 0), ("", "div", 2), ("?", "ul", 4)]


def test_page_text_keeps_rare_blocks(spark):
    """Invented pages: one has a block of its own, copies of another share one, and all have the same notice."""
    rows = [(i, f"http://a/{i}", f"<div><p>{prose(i, 9)}</p><h4>Read our terms</h4>{'<b>Only here</b>' if i == 5 else ''}</div>") for i in range(24)]
    rows += [(i, f"http://a/{i}", f"<div><p>{prose(99, 9)}</p><h4>Read our terms</h4><ul><li>Copied</ul></div>") for i in range(24, 40)]
    found = {r["id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert found == {i: prose(i, 9) + (" Only here" if i == 5 else "") if i < 24 else prose(99, 9) + " Copied" for i in range(40)}


def test_articles_keep_their_own_words(spark):
    """Invented recipe pages share a heading in the article and a notice outside; classes tell topics, and comments are left out."""
    rows = [(i, f"http://a/{i}", f"<article class='post {c}'><h1>{prose(i, 3)}</h1><h2>Ingredients</h2><p>{prose(i, 9)}</p><article class='comment'>No</article></article>")
            for i, c in enumerate(["tag-social", "ad-free", "comments-open"] * 5)]
    rows += [(i, f"http://b/{i}", f"<div><i>x</i><p>{prose(i, 9)}</p></div><div><h4>Shop now</h4></div>") for i in range(20, 40)]
    found = {r["id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert found == {i: f"{prose(i, 3)} Ingredients {prose(i, 9)}" if i < 15 else prose(i, 9) for i, _, _ in rows}


def test_stray_end_tags_take_no_time():
    started = time.process_time()
    assert page_text.main_text("<div>" * 30000 + "text" + "</section>" * 30000) == "text"
    assert time.process_time() - started < 5


def test_subword_ids_of_chunks_are_those_of_the_whole(docs, texts):
    model = subwords.read_model()
    whole = subwords._processor(model)
    rows = subwords.encode_texts(docs, model, chunk_chars=100).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: whole.encode(t) if t else [] for i, t in texts.items()}


def test_toxicity_learns_insults(spark):
    """The insults are invented words."""
    rows = [(i, prose(i, 30) + (f" you are a {'grumf blarg'.split()[i % 2]} {prose(-i, 3)}." if i % 5 == 0 else "."), int(i % 5 == 0)) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "You grumf are here."), (2, "Nothing at all."), (3, None), (4, "")], "doc_id long, text string")
    asked = known.drop("toxic").union(new.selectExpr("doc_id + 1000", "text"))
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(asked, known).collect()}
    assert all((score[i] >= 0.5) == bool(t) for i, _, t in rows)
    assert score[1001] > 0.5 > score[1002] == score[1003] == score[1004]


def test_empty_tables(none, spark):
    assert quality.judge(none).count() == near_duplicates.group_near_duplicates(none).count() == 0
    assert suffix_index.remove_repeats(none).count() == repeated_lines.remove_repeated_lines(none).count() == 0
    assert fingerprints.fingerprint_neighbours(none).count() == mixing.mix(none).count() == 0
    assert sharding.assign_shards(none.withColumn("link", F.lit(1)), "link").count() == 0
    assert subwords.encode_texts(none, subwords.read_model()).count() == 0
    assert page_text.extract_text(none.selectExpr("text html", "source url")).count() == 0
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_ids_of_a_batch_take_little_memory():
    encoder = subwords._processor(subwords.read_model())
    texts = pa.array([f"{i} river stones under bright morning light " * 100 for i in range(300)] + [None, ""])
    tracemalloc.start()
    found = subwords.text_ids(encoder, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[5].as_py() == encoder.encode(texts[5].as_py()) and found[300].as_py() == found[301].as_py() == []
    assert peak < 10 * len(found.flatten())
