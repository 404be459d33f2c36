"""Main text of web pages, compared over each host.

Text that a page marks as its article stays, and elements that declare another
role (navigation, footer, advert, form, comments) go. What a page leaves unmarked
is boilerplate where it is repeated: every run of ``RUN`` words has a hash, and the
hashes that several pages of a host have outside their articles show which text
they share, however many pages the host has. Pages whose text is equal but for
such elements count as one, so an article that is published twice stays whole.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import stored
from fleetscope.llm.words import joined, mix, word_hashes

#: Words of a run.
RUN = 8

#: A quote opens a value only after an equals sign; elsewhere it is a letter like any other.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is plain text up to their closing tag.
_RAW = {"script", "style", "iframe", "textarea"}
_UNSEEN = _RAW | {"head", "noscript", "template", "svg", "select", "button"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
_MAIN = {"article", "main"}
_HOLDERS = _ASIDE | _MAIN | {"body", "header", "section", "div", "ul", "ol", "dl", "table", "figure", "blockquote"}
_BLOCKS = _HOLDERS | {"p", "li", "dt", "dd", "tr", "td", "th", "pre", "hr", "figcaption", "address",
                      "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id and role attributes that name something beside the article.
_ROLES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
          "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
          "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}


#: Words that make a class name tell a state of the page, such as ``no-sidebar`` or ``comments-open``.
_STATES = {"no", "has", "with", "without", "open", "closed", "enabled", "disabled"}


def _role(name: str, attributes: str, in_article: bool) -> str:
    """``aside``, ``maybe`` (by a part of a class name) or nothing."""
    if name in _MAIN or name in ("html", "body"):
        return ""
    if name in _ASIDE or name == "header" and not in_article:
        return "aside"
    names = {n for m in _NAMES.finditer(attributes) for n in m[1].strip("\"'").lower().split()}
    if not _ROLES.isdisjoint(names):
        return "aside"
    if in_article:  # names such as social-history or ad-hoc
        return ""
    parts = [set(re.split(r"[^a-z]+", n)) for n in names]
    return "maybe" if any(p & _ROLES and not p & _STATES for p in parts) else ""


def _end_of(page: str, at: int, name: str, opened: Counter[str], stop: int, closings: dict[str, int]) -> int:
    """Where the unseen element that begins before ``at`` ends.

    Without its closing tag it ends at the first block inside it, or else where its parent ends. ``stop`` is
    the end of the page's last tag; ``closings`` remembers where the last closing tag of a name begins.
    """
    if name not in closings:
        found = re.compile(rf"</{re.escape(name)}(?![^\s/>])", re.I).finditer(page)
        closings[name] = max((m.start() for m in found), default=-1)
    closes = closings[name] >= at
    if name in _RAW or name == "head":
        end = re.compile(rf"</{name}\s*>", re.I).search(page, at) if closes else None
        return end.end() if end else at if name == "head" else len(page)
    inside, block = [], None
    while tag := _TAG.search(page, at, stop):
        if block is not None and not closes:
            return block
        at, other = tag.end(), (tag[2] or "").lower()
        if not other or other in _VOID or not tag[1] and tag[3].endswith("/"):
            continue
        if not tag[1]:
            if other == name and name in ("button", "select"):  # these never nest
                return tag.start() if block is None else block
            if other in _RAW:
                at = _end_of(page, at, other, opened, stop, closings)
                continue
            if block is None and other in _BLOCKS:
                block = tag.start()
            inside.append(other)
        elif other in inside:
            del inside[len(inside) - 1 - inside[::-1].index(other):]
        elif other == name:
            return at
        elif opened[other] > 0:
            return tag.start() if block is None else block
    return len(page) if block is None else block


def page_blocks(page: str) -> list[tuple[list[str], str]]:
    """Words of each block of a page with its kind: ``main``, ``aside`` or ``open`` (not marked)."""
    blocks, words, holders, at = [], [], [0], 0
    opened: Counter[str] = Counter()
    elements = [("", -1, "")]  # name, parent and role of each holder; the first is the page
    stop, closings = page.rfind(">") + 1, {}
    if "<!--" in page[stop:]:
        stop = len(page)

    def close() -> None:
        if words and (text := html.unescape("".join(words)).split()):
            blocks.append((text, holders[-1]))
        words.clear()

    while tag := _TAG.search(page, at, stop):
        words.append(page[at: tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _UNSEEN and not tag[1]:
            if name in _RAW or not tag[3].endswith("/"):
                at = _end_of(page, at, name, opened, stop, closings)
            words.append(" ")
            continue
        if name not in _VOID:
            opened[name] = max(opened[name] + (-1 if tag[1] else 1), 0)
        if name not in _BLOCKS:
            if name == "br":
                words.append(" ")
            continue
        close()
        if name not in _HOLDERS:
            continue
        if tag[1]:
            names = [elements[h][0] for h in holders]
            if name in names:
                del holders[len(names) - 1 - names[::-1].index(name):]
        elif not tag[3].endswith("/"):
            in_article = any(elements[h][0] in _MAIN for h in holders)
            elements.append((name, holders[-1], _role(name, tag[3], in_article)))
            holders.append(len(elements) - 1)
    words.append(page[at:])
    close()
    kinds = _kinds(elements, blocks)
    return [(text, kinds[h]) for text, h in blocks]


def _kinds(elements: list[tuple[str, int, str]], blocks: list[tuple[list[str], int]]) -> list[str]:
    """Kind of each element. One that may be an aside is none if it holds the page's article."""
    aside = [False] * len(elements)
    size = [0] * len(elements)
    for k, (_, parent, role) in enumerate(elements):
        aside[k] = role == "aside" or parent >= 0 and aside[parent]
    for text, k in blocks:
        size[k] += 0 if aside[k] else len(text)
    for k in range(len(elements) - 1, 0, -1):  # parents stand before their children
        size[elements[k][1]] += size[k]
    # the largest marked article, or else every element with most of the page's words
    article = max((k for k, e in enumerate(elements) if e[0] in _MAIN and size[k]), key=size.__getitem__, default=None)
    if article is None:
        holds = {k for k in range(len(elements)) if 2 * size[k] > size[0]}
    else:
        holds = set()
        while article >= 0:
            holds.add(article)
            article = elements[article][1]
    kinds = []
    for k, (name, parent, role) in enumerate(elements):
        above = kinds[parent] if parent >= 0 else "open"
        beside = above == "aside" or role == "aside" or role == "maybe" and k not in holds
        kinds.append("aside" if beside else "main" if name in _MAIN else above)
    return kinds


def run_hashes(blocks: list[tuple[list[str], str]], kind: str, host: int) -> np.ndarray:
    """Hashes of all runs of a page's words of one kind on its host, in order; runs may span blocks."""
    text = " ".join(w for words, k in blocks if k == kind for w in words)
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words, _ = word_hashes(data, np.array([0, len(data)]))
    runs = joined(words, RUN) if len(words) >= RUN else words[:0]
    return mix(runs ^ np.array(host, dtype=np.int64).view(np.uint64)).view(np.int64)


def _main_text(blocks: list[tuple[list[str], str]], runs: np.ndarray, repeated: np.ndarray) -> tuple[str, int]:
    """Main text of a page and how many of its unmarked words stand in repeated runs."""
    change = np.zeros(sum(len(words) for words, kind in blocks if kind == "open") + RUN + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(runs, repeated))
    change[starts] += 1
    change[starts + RUN] -= 1
    covered = np.cumsum(change) > 0
    texts, at = [], 0
    for words, kind in blocks:
        if kind == "open":
            own = covered[at: at + len(words)]
            at += len(words)
            words = [w for w, gone in zip(words, own) if not gone]
        if kind != "aside" and words:
            texts.append(" ".join(words))
    return "\n".join(texts), int(covered.sum())


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns per row ``page_id``, ``url``, ``text`` (one line per
    block, empty if there is none), ``n_chars`` and ``n_repeated`` (unmarked words
    of the page that other pages of its host have in the same run outside their
    articles, A-Z in either case). A null page is empty; pages without a host are
    compared with each other.
    """
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, host, source in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html"))):
                blocks = page_blocks(source or "")
                plain, beside = (np.unique(run_hashes(blocks, kind, host)) for kind in ("open", "aside"))
                text = " ".join(w for words, kind in blocks if kind != "aside" for w in words)
                content = zlib.crc32(text.encode("utf-8", "replace")) + (len(text) << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page] * len(plain) + [None] * len(beside), pa.int64()),
                     pa.array(np.full(len(plain) + len(beside), content)), pa.array(np.concatenate([plain, beside]))],
                    names=["page", "content", "run"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            repeated = batch.column("repeated")
            for k, (host, text) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
                blocks = page_blocks(text or "")
                known = repeated[k].values.to_numpy() if repeated[k].is_valid else np.zeros(0, dtype=np.int64)
                found.append(_main_text(blocks, run_hashes(blocks, "open", host) if len(known) else known, known))
            texts, counts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                names=["page_id", "url", "text", "n_chars", "n_repeated"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.\-]*://([^/?#]*)", 1))
    rows = pages.select(F.xxhash64("page_id", "url", "html").alias("page"), F.xxhash64(host).alias("host"),
                        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    runs = stored(rows.select("page", "host", "html").mapInArrow(runs_of, "page long, content long, run long"), "page-runs")
    shared = stored(runs.groupBy("run").agg(F.min("content").alias("a"), F.max("content").alias("b"), F.count("page").alias("unmarked"))
                    .filter("a <> b AND unmarked > 0").select("run"), "page-shared-runs")
    repeated = stored(runs.filter("page IS NOT NULL").join(shared, "run").groupBy("page")
                      .agg(F.collect_set("run").alias("repeated")), "page-repeated")
    return rows.join(repeated, "page", "left").select("host", "page_id", "url", "html", "repeated").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long, n_repeated long")
