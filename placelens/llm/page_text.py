"""The main text of web pages, with wrappers inferred from the pages of a host.

A page is a stream of tags and texts.  The pages of one host come from a few
templates, so a wrapper is inferred for each host: an expression without unions
that all its streams match.  Two streams are aligned; texts that differ become
slots, groups that follow each other become one repeated group, and what only one
side has becomes optional.  Texts that are still literal in the wrapper and stand on
many pages with different articles belong to the template.  The article is then what stands in the page's
article element, or else in none of the elements for menus, adverts and the like
and isn't one of the template's texts.

Wrappers are merged within each task first and then by host, so a host's
pages are never brought together.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from placelens.llm.shared import pieces, save
from placelens.sources.tables import read_table

MIN_PAGES = 10  # with different articles that have a literal text, before it counts as the template's

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
_ASIDE = frozenset("head nav footer aside form button dialog menu".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo cookie cookies consent notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments reply replies disqus share sharing social "
    "related recommended newsletter subscribe signup login search toolbar widget pagination".split())


def _labels(name: str, words: str) -> set[str]:
    """What the names of an element say about it.

    An article's classes often describe its topic or state, as in ``tag-social``, ``ad-free`` or
    ``comments-open``, so only whole names count there.
    """
    if name in ("html", "body"):
        return set()
    return {w.strip("-_") for w in words.split()} if name == "article" else set(re.split(r"[^a-z]+", words))


def read_blocks(page: str) -> Iterator[tuple[str, int, str]]:
    """The blocks of a page: the element they stand in, 0 aside, 1 plain, 2 in main, 3 in an article, and their text."""
    stack, text = [("", 1, "")], []
    opened: Counter[str] = Counter()  # how often each name is in the stack
    for found in _TOKEN.finditer(page):
        if found[8] is not None:
            text.append(found[8])
            continue
        name = (found[3] or found[6] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            if text:
                yield *stack[-1][:2], " ".join(html.unescape("".join(text)).split())
            text = []
        if found[2] or found[5]:
            for k in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[k][2] == name:
                    if name in _INLINE and text and stack[k][1] != stack[k - 1][1]:
                        yield *stack[-1][:2], " ".join(html.unescape("".join(text)).split())
                        text = []
                    opened.subtract(closed for _, _, closed in stack[k:])
                    del stack[k:]
                    break
        elif name not in _VOID:
            attributes = found[4] or found[7] or ""
            words = re.sub(r"\d+", "", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower())
            while name not in _INLINE and len(stack) > 1 and (stack[-1][2] in _INLINE or stack[-1][2] == "p" or stack[-1][2] == name in _ENDS_ITSELF):
                opened[stack.pop()[2]] -= 1
            place = stack[-1][1]
            if name in _ASIDE or name == "header" and place < 3 or _ASIDE_WORDS & _labels(name, words):
                place = 0
            elif place and (name == "article" or "articlebody" in words):
                place = 3
            elif place and (name == "main" or "main" in words.split()):
                place = max(place, 2)
            if place != stack[-1][1] and name in _INLINE and text:
                yield *stack[-1][:2], " ".join(html.unescape("".join(text)).split())
                text = []
            stack.append((f"{name}.{words}" if words else name, place, name))
            opened[name] += 1
    if text:
        yield *stack[-1][:2], " ".join(html.unescape("".join(text)).split())


# An item of a wrapper: "", "?" (optional), "+" (repeated) or "?+"; its element; a hash of its text, or 0 for a slot.
Item = tuple[str, str, int]
# For each literal text of a wrapper (element, hash): hashes of the articles it stood beside, the smallest MIN_PAGES of them.
Seen = dict[tuple[str, int], list[int]]


def _joined(a: Item, b: Item, extra: str = "") -> Item:
    kinds = a[0] + b[0] + extra
    return ("?" if "?" in kinds else "") + ("+" if "+" in kinds else ""), a[1], a[2] if a[2] == b[2] else 0


def fold(items: list[Item]) -> list[Item]:
    """Groups of up to four elements that follow each other more than once become one repeated group."""
    out: list[Item] = []
    for item in items:
        out.append(item)
        for size in range(1, 5):
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and [x[1] for x in last] == [x[1] for x in before]:
                out[-2 * size:] = [_joined(a, b, "+") for a, b in zip(before, last)]
                break
    return out


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper that matches what either of two wrappers matches."""
    left, right = [x[1] for x in a], [x[1] for x in b]
    if left == right:
        return [_joined(x, y) for x, y in zip(a, b)]
    out: list[Item] = []
    for kind, i, k, j, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y) for x, y in zip(a[i:k], b[j:m])]
        else:
            out += [_joined(x, x, "?") for x in (*a[i:k], *b[j:m])]
    return fold(out)


def _merged(a: Seen, b: Seen, wrapper: list[Item]) -> Seen:
    """What is known of the texts that are still literal in ``wrapper``."""
    literal = {(element, text) for _, element, text in wrapper if text}
    return {x: sorted({*a.get(x, ()), *b.get(x, ())})[:MIN_PAGES] for x in literal}


def _article(blocks: list[tuple[int, str]]) -> str:
    """The texts in the best place that a page has, joined by one space."""
    best = max((place for place, _ in blocks if place), default=None)
    return " ".join(text for place, text in blocks if place == best)


def _stream(page: str) -> tuple[list[Item], Seen]:
    blocks = [x for x in read_blocks(page) if x[2]]
    items = fold([("", element, crc32(text.encode()) or 1) for element, _, text in blocks])
    article = crc32(_article([(place, text) for _, place, text in blocks]).encode())
    return items, {(element, text): [article] for _, element, text in items if text}


def _texts(column: pa.Array) -> Iterator[str]:
    for piece in pieces(column):
        for i in range(len(piece)):
            yield piece.text(i).decode("utf-8", "replace")


_WRAPPER = StructType([StructField("host", StringType()), StructField("pages", LongType()), StructField("wrapper", StringType()), StructField("seen", StringType())])


def _wrapper_rows(found: dict[str, tuple[int, list[Item], Seen]]) -> pa.Table:
    return pa.table({"host": pa.array(found, pa.string()), "pages": pa.array([n for n, _, _ in found.values()], pa.int64()),
                     "wrapper": pa.array([json.dumps(w) for _, w, _ in found.values()], pa.string()),
                     "seen": pa.array([json.dumps([(*x, articles) for x, articles in sorted(s.items())]) for _, _, s in found.values()], pa.string())})


def _read_seen(text: str) -> Seen:
    return {(element, digest): articles for element, digest, articles in json.loads(text)}


def _from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host in each batch of pages."""
    for batch in batches:
        found: dict[str, tuple[int, list[Item], Seen]] = {}
        for host, page in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
            items, own = _stream(page)
            n, wrapper, seen = found.get(host, (0, items, own))
            if n:
                wrapper = align(wrapper, items)
                seen = _merged(seen, own, wrapper)
            found[host] = n + 1, wrapper, seen
        yield from _wrapper_rows(found).to_batches()


def _from_wrappers(table: pa.Table) -> pa.Table:
    """One wrapper for a host from those of its batches."""
    rows = sorted(table.to_pylist(), key=lambda r: (-r["pages"], r["wrapper"]))
    wrapper, seen = [tuple(x) for x in json.loads(rows[0]["wrapper"])], _read_seen(rows[0]["seen"])
    for row in rows[1:]:
        wrapper = align(wrapper, [tuple(x) for x in json.loads(row["wrapper"])])
        seen = _merged(seen, _read_seen(row["seen"]), wrapper)
    return _wrapper_rows({rows[0]["host"]: (sum(r["pages"] for r in rows), wrapper, seen)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """For the hosts of ``pages`` (host, html): ``host``, number of ``pages``, and as JSON ``wrapper`` and what is ``seen`` of its texts."""
    parts = pages.where("host is not null").select("host", "html").mapInArrow(_from_pages, _WRAPPER)
    return parts.groupBy("host").applyInArrow(_from_wrappers, _WRAPPER)


def main_text(page: str, template: frozenset[tuple[str, int]] = frozenset()) -> str:
    """The article of a page: its blocks joined by one space.

    Blocks of the template (element, hash) go, except in an article element: pages of one
    kind share headings such as "Ingredients", which belong to each article.
    """
    blocks = [(place, text) for element, place, text in read_blocks(page)
              if text and place and (place == 3 or (element, crc32(text.encode()) or 1) not in template)]
    return _article(blocks)


@F.arrow_udf(StringType())
def _template(seen: pa.Array) -> pa.Array:
    """The texts (element, hash) of each wrapper that belong to the template, as JSON."""
    return pa.array([json.dumps([x for x, articles in _read_seen(s).items() if len(articles) >= MIN_PAGES]) for s in seen.to_pylist()], pa.string())


@F.arrow_udf(StringType())
def _extracted(page: pa.Array, template: pa.Array) -> pa.Array:
    templates: dict[str | None, frozenset] = {None: frozenset()}
    found = []
    for text, known in zip(_texts(page), template.to_pylist()):
        if known not in templates:
            templates[known] = frozenset(map(tuple, json.loads(known)))
        found.append(main_text(text, templates[known]))
    return pa.array(found, pa.string())


def extract_text(pages: DataFrame, page: str = "html", url: str = "url", name: str = "text") -> DataFrame:
    """Add column ``name`` to ``pages``: the main text of each page, empty if there is none.

    Null and empty pages have an empty text.  Pages without a host in their
    ``url`` are read without a wrapper, as are those of hosts with under ten
    pages.  A text that fewer than ten different articles of a host stand beside
    is never taken for the template's.  Rows, repeated ones included, and other
    columns stay as they are.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]+)", 1))
    host = F.when(host != "", host)
    wrappers = infer_wrappers(pages.select(host.alias("host"), F.col(page).alias("html"))).where(F.col("pages") >= MIN_PAGES)
    known = save(wrappers.select(F.col("host").alias("_corpus_host"), _template(F.col("seen")).alias("_corpus_template")), "page-templates")
    return pages.join(known, host == F.col("_corpus_host"), "left").withColumn(name, _extracted(F.col(page), F.col("_corpus_template"))).drop("_corpus_host", "_corpus_template")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page and its length."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
