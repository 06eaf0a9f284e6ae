"""The main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table

# Lines whose text is summed; text needed in a window to begin and to go on.
WINDOW_LINES = 3
SURGE_CHARS = 20
DIVE_CHARS = 1

# Elements whose content is never text (a head holds no other, and its end tag
# may be missing, so it is read like the rest of the page), elements around the main text, and
# words in a class, id or role that mark the same.
UNREAD = ("script", "style", "noscript", "template", "iframe", "svg", "canvas", "object", "select", "textarea", "title", "math")
AROUND = frozenset(("nav", "header", "footer", "aside", "form", "menu", "button", "dialog"))
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice alert popup modal newsletter subscribe"
    " comment comments reply replies disqus respond share sharing social related recommended widget pagination pager login signup search".split()
)
# Words that say nothing about the content when they stand beside those.
LAYOUT_WORDS = frozenset("area bar block box btn button container content form inner items link links list main outer panel post posts section site slot top bottom left right wrap wrapper".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements in which a link is part of the text; elsewhere it may be one of a menu.
PROSE = HEADINGS | {"p", "blockquote", "figcaption"}
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(UNREAD)})\b[^<>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _is_around(tag: str, attributes: str) -> bool:
    if tag in AROUND:
        return True
    if tag in HEADINGS or tag in ("html", "head", "body", "article", "main"):
        return False
    # A name with any other word, such as "related-work", can be that of a part of the text.
    for mark in " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", mark))
        if words & AROUND_WORDS and words <= AROUND_WORDS | LAYOUT_WORDS:
            return True
    return False


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """The text blocks of a page: text, characters outside links of menus, whether in an article.

    A block ends where a block element begins or ends.  Content of elements
    that stand around the main text is left out; one that is never closed
    ends with the element that holds it, or with the page.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    open_tags: list[str] = []
    opened: Counter[str] = Counter()
    plain = links = articles = 0
    skip_from = None  # depth of the element that is being left out

    def end_line() -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append((text, plain, articles > 0))
        parts.clear()
        plain = 0

    def read(text: str) -> None:
        nonlocal plain
        if text and skip_from is None:
            parts.append(text)
            plain += len(text.strip()) if not links or any(opened[tag] for tag in PROSE) else 0

    at = 0
    for found in _MARKUP.finditer(html):
        read(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            read(" ")
        if tag in VOID or found[4].endswith("/"):
            continue
        if not found[2]:
            open_tags.append(tag)
            opened[tag] += 1
            links += tag == "a"
            articles += tag in ("article", "main")
            if skip_from is None and _is_around(tag, found[4]):
                skip_from = len(open_tags)
        elif opened[tag]:
            while True:
                closed = open_tags.pop()
                opened[closed] -= 1
                links -= closed == "a"
                articles -= closed in ("article", "main")
                if closed == tag:
                    break
            if skip_from is not None and len(open_tags) < skip_from:
                skip_from = None
    read(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The text between the points where text surges and dives, blocks joined by an empty line.

    Text outside menus is summed over windows of ``WINDOW_LINES`` lines.  Text
    begins at a line whose window reaches ``SURGE_CHARS``, or the most that any
    window of a short page has, and ends where a window has less than
    ``DIVE_CHARS``, as in a run of links.  If the page
    marks an article, only lines inside it count.
    """
    lines = page_lines(html or "")
    if any(inside for *_, inside in lines):
        lines = [line for line in lines if line[2]]
    windows = [sum(n for _, n, _ in lines[i : i + WINDOW_LINES]) for i in range(len(lines))]
    surge = min(SURGE_CHARS, max(windows, default=0))
    kept, inside = [], False
    for (text, plain, _), ahead in zip(lines, windows):
        if not inside:
            inside = ahead >= surge and plain > 0
        elif ahead < DIVE_CHARS:
            inside = False
        if inside:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, in place of ``html``.

    A null or empty page, or one without text, gives an empty text.  Other
    columns, null ids and repeated rows pass through.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, extract("html").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
