"""Main text of web pages by line-block distribution.

Markup is stripped into blocks, one line each. A line weighs as many characters as it has outside
links, and a paragraph with any at least ``SURGE``. Weights are summed over sliding windows of
``WINDOW`` lines. The text surges at the first line of its own where the sum reaches ``SURGE``, and
dives where the sum falls to zero, as in a menu. The lines between each surge and its dive are
the main text, in page order. In a marked article any length is a surge, headings may be
links, and only ``WINDOW`` or more lines of nothing but links are a dive.

Some lines are left out before: those outside the article, if the page marks one, and those in
menus, page headers, footers, sidebars, notices, adverts, forms and reader comments. These parts
are known by their element, or by a name made up of nothing but words for such parts. Headings
and paragraphs are never judged by their names. Words that an article can be about, such as
cookies, count only as a class, and in a section or as an id only if most of the part's text is
links. An element that holds most of the article's text outside links is never removed, whatever
its name; without a marked article, most of the page's.

Null or empty html gives an empty text. Every row gives one row, repeated rows too.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.textscan import map_texts

WINDOW = 3
SURGE = 80
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
_BESIDE = frozenset("nav header footer aside form button dialog menu".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("div section ul ol dl table span figure details".split())
_NAMED = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words that name the parts of a page beside its article
_PARTS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent disqus footer gdpr masthead menu nav navbar navigation"
    " newsletter popup promoted respond sidebar sponsored subscribe toolbar widget widgets".split())
# The same, but an article can be about them
_TOPICS = frozenset("banner cookie cookies notice notices promo related replies share sharing social".split())
# Words that go with them in a name and say nothing of the content
_NEUTRAL = frozenset(
    "area articles bar block body box buttons column container content group holder inner item items left links list main outer page panel posts"
    " primary right row secondary section site slot thread top bottom unit wrap wrapper".split())


def _beside(name: str, attributes: str, in_article: bool) -> str:
    """Whether an element is a part beside the article: "yes", "if linked" or ""."""
    if name in _BESIDE:
        return "" if name == "header" and in_article else "yes"
    if name not in _CONTAINERS or "=" not in attributes:
        return ""
    found = ""
    for kind, *values in _NAMED.findall(attributes):
        for token in "".join(values).lower().split():
            parts = set(re.split(r"[\W_\d]+", token)) - {""}
            if parts <= _PARTS | _TOPICS | _NEUTRAL and parts & (_PARTS | _TOPICS):
                if parts & _PARTS or (name != "section" and kind.lower() != "id"):
                    return "yes"
                found = "if linked"
    return found


class Line(NamedTuple):
    text: str
    linked: int  # characters inside links
    beside: bool  # part of a menu, advert, form or the like
    marked: bool  # inside an element that marks the article
    paragraph: bool


class _Part:
    """An open element that looks like a part of the page beside its article."""

    def __init__(self, name: str, number: int, articles: list[int]):
        self.name, self.number, self.articles, self.depth = name, number, articles, 1


def _wrappers(found: list[tuple[str, int, tuple[int, ...], int, bool]]) -> set[int]:
    """Parts that hold most of the unlinked text of the article, or of a page that marks none."""
    articles: Counter[int | None] = Counter()
    for text, linked, _, article, _ in found:
        articles[article] += len(text) - linked
    marked = [a for a in articles if a and articles[a]]
    main = max(marked, key=lambda a: (articles[a], -a)) if marked else None
    around = {p for _, _, parts, article, _ in found if article == main for p in parts}
    # A comment may be marked as an article too; then the text beside it is longer
    if sum(len(text) - linked for text, linked, parts, article, _ in found if not article and around.issuperset(parts)) > articles[main]:
        main = None
    held: Counter[int] = Counter()
    for text, linked, parts, article, _ in found:
        if main is None or article == main:
            held.update(dict.fromkeys(parts, len(text) - linked))
    total = sum(articles.values()) if main is None else articles[main]
    return {p for p, n in held.items() if 2 * n > total}


def lines_of(page: str) -> list[Line]:
    """The lines of a page, in page order, with white space reduced and references decoded."""
    page = _HIDDEN.sub("", page)
    found: list[tuple[str, int, tuple[int, ...], int, bool]] = []  # text, linked characters, parts and article around it, paragraph
    words: list[str] = []
    linked = position = number = 0
    link = paragraph = heading = False
    unsure: Counter[int] = Counter()  # by part that goes only if it is linked: linked characters, less the others
    parts: list[_Part] = []
    articles: list[int] = []

    def end_line() -> None:
        nonlocal linked
        text = " ".join(references.unescape("".join(words)).split())
        if text:
            linked = 0 if heading and articles else linked
            found.append((text, min(linked, len(text)), tuple(p.number for p in parts), articles[-1] if articles else 0, paragraph))
            for p in parts:
                if p.number in unsure:
                    unsure[p.number] += 2 * min(linked, len(text)) - len(text)
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        words.append(text)
        linked += len(text) if link else 0

    for tag in _TAG.finditer(page):
        if tag.start() > position:
            add(page[position : tag.start()])
        position = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "br":
            words.append(" ")
        elif name == "a":
            link = not closing
        if name in _BLOCKS:
            end_line()
            paragraph, heading = name == "p" and not closing, name in _HEADINGS and not closing
        if parts and not tag[3].endswith("/"):
            for k, part in enumerate(parts):
                if part.name == name:
                    part.depth += -1 if closing else 1
                    if not part.depth:
                        end_line()
                        articles = part.articles
                        del parts[k:]
                        break
        if closing:
            if name in ("article", "main") and articles:
                articles = articles[:-1]
        elif name in ("article", "main"):
            number += 1
            articles = [*articles, number]
        elif name not in _VOID and (beside := _beside(name, tag[3], bool(articles))):
            end_line()
            number += 1
            parts.append(_Part(name, number, articles))
            if beside == "if linked":
                unsure[number] = 0
    if position < len(page):
        add(page[position:])
    end_line()
    kept = _wrappers(found) | {p for p, more in unsure.items() if more <= 0}
    return [Line(text, linked, any(p not in kept for p in around), article > 0, own) for text, linked, around, article, own in found]


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The lines between each surge and its dive."""
    lines = [x for x in lines_of(page or "") if not x.beside]
    marked = any(x.marked for x in lines)
    if marked:
        lines, surge = [x for x in lines if x.marked], 1
    own = [len(x.text) - x.linked for x in lines]
    weights = [max(n, surge) if n and x.paragraph else n for n, x in zip(own, lines)]
    total = np.concatenate([[0], np.cumsum(weights + [int(marked)] * window)])
    sums = total[window:] - total[:-window]  # weight of the window that begins at each line
    kept: list[Line] = []
    start = None
    for i in range(len(lines) + 1):
        if start is None and i < len(lines) and (weights[i] or marked and not i) and sums[i] >= surge:
            start = i
        elif start is not None and (i == len(lines) or sums[i] == 0):
            kept += lines[start:i]
            start = None
    if not kept and surge > 1:
        return main_text(page, window, 1)
    return "\n".join(x.text for x in kept)


def _extract_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [main_text(page) for page in batch.column("html").to_pylist()]
    return pa.record_batch({
        "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
        "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and its length in code points."""
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_texts(rows, _extract_rows, "page_id long, url string, text string, n_chars long", "html")
