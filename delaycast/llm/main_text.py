"""Main text of web pages by line-block distribution.

Markup is stripped to one line per text block. Text lengths are summed over
sliding windows of lines; the text kept starts at the line where the sums surge
and ends where they last dive, short blocks between included. Navigation, notices,
adverts, forms, comments and the like are left out before, and blocks that are
mostly links count as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import slices

#: Elements whose content is never part of the article.
DROPPED = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "head", "title", "nav",
           "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
#: Elements that start and end a line; others, br included, only separate words.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *DROPPED}
#: Elements that may stand in a head; any other starts the body, as ``</head>`` may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|comments?|disqus|reply|replies|respond|cookies?|consent|"
    r"notice|alert|popup|modal|overlay|newsletter|subscribe|signup|share|social|related|recommended|breadcrumbs?|"
    r"menu|nav|navbar|navigation|footer|masthead|pagination|pager|toolbar|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
#: Article elements hold the story unless text outside them runs on for more than this many times the longest of them.
TEASERS = 4
WINDOW = 3
SURGE = 60
SPACE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Text blocks of a page in order, without those of dropped elements."""

    def __init__(self, spared: tuple[int, ...] = ()):
        super().__init__(convert_charrefs=True)
        # Text, characters outside links, number of the outermost article or main element or 0, the same for article elements alone.
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.unlinked = 0
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is dropped, its number
        self.spared, self.elements = spared, 0  # numbers of elements that are kept whatever their marks say
        #: Characters of each article element that its own marks or those around it drop, by the numbers of it and the marked ones.
        self.hidden: Counter[tuple[int, ...]] = Counter()
        self.dropped = self.links = self.articles = self.seen = 0
        self.entries: list[int] = []  # numbers of the open article elements

    def flush(self) -> None:
        line = SPACE.sub(" ", "".join(self.text)).strip()
        if line:
            self.lines.append((line, self.unlinked, self.seen if self.articles else 0, self.entries[0] if self.entries else 0))
        self.text, self.unlinked = [], 0

    def close_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.close_head()
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.elements += 1
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        drop = (tag in DROPPED or tag == "header" and not self.articles
                or tag not in ("html", "body", "main") and self.elements not in self.spared and bool(FURNITURE.search(marks)))
        self.open.append((tag, drop, self.elements))
        self.dropped += drop
        self.links += tag == "a"
        if tag in ARTICLE and not drop:
            self.seen += not self.articles
            self.articles += 1
            if tag == "article":
                self.entries.append(self.elements)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        if all(tag != name for name, _, _ in self.open):
            return
        while True:  # elements left open inside end with it
            name, drop, number = self.open.pop()
            self.dropped -= drop
            self.links -= name == "a"
            self.articles -= name in ARTICLE and not drop
            if self.entries and self.entries[-1] == number:
                self.entries.pop()
            if name == tag:
                return

    def handle_data(self, data):
        if not data.isspace():
            self.close_head()
        if not self.dropped:
            self.text.append(data)
            if not self.links:
                self.unlinked += len(data.strip())
        elif any(e[0] in ARTICLE for e in self.open):
            article = max(i for i, e in enumerate(self.open) if e[0] in ARTICLE)
            around = [(name, number) for name, drop, number in self.open[:article + 1] if drop]
            # Only marks are doubted, and only where nothing inside the article element is dropped.
            if len(around) == self.dropped and not any(name in DROPPED or name == "header" for name, _ in around):
                self.hidden[(self.open[article][2], *(number for _, number in around))] += len(data.strip())


def parsed(html: str, spared: tuple[int, ...] = ()) -> Lines:
    page = Lines(spared)
    page.feed(html)
    page.close()
    page.flush()
    return page


def story(lines: list[tuple[str, int, int, int]]) -> list[str]:
    """Lines from the first surge of the block distribution to its last dive; the densest run if none is long enough.

    Article elements correct these borders: if they hold the story, it is all that
    is inside them, but for those much shorter than the longest, which are teasers;
    if it lies outside, those before and after it are teasers.
    """
    # Blocks that are mostly links count as empty.
    lengths = [len(text) if 2 * unlinked >= len(text) else 0 for text, unlinked, *_ in lines]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    runs, start = [], None
    for i in range(len(lines) + 1):
        if i < len(lines) and sums[i]:
            start = i if start is None else start
        elif start is not None:
            runs.append((max(sums[start:i]), start, min(i + WINDOW - 1, len(lines))))
            start = None
    surge = min(SURGE, max(runs)[0]) if runs else 0
    dense = [(a, b) for peak, a, b in runs if peak >= surge]
    kept = [i for i in range(dense[0][0], dense[-1][1]) if lengths[i]] if dense else []
    longest = {True: 0, False: 0}
    for article, part in groupby(kept, lambda i: lines[i][2]):
        longest[article > 0] = max(longest[article > 0], sum(lengths[i] for i in part))
    if TEASERS * longest[True] >= longest[False]:
        entries = Counter()
        for size, (_, _, article, entry) in zip(lengths, lines):
            entries[entry] += size if article else 0
        least = max(entries.values(), default=0) / TEASERS
        return [text for text, _, article, entry in lines if article and (not entry or entries[entry] >= least)]
    outside = [i for i in kept if not lines[i][2]]
    return [lines[i][0] for i in kept if outside[0] <= i <= outside[-1]]


def main_text(html: str) -> str:
    """The page's article: blocks joined by newlines, white space inside a block as single spaces.

    Marks of page furniture do not count on elements around an article element that
    has more text than all the page shows without it, as in ``class="has-sidebar"``.
    """
    page = parsed(html)
    while page.hidden:
        (_, *marked), size = page.hidden.most_common(1)[0]
        if size <= sum(len(text) for text, *_ in page.lines):
            break
        page = parsed(html, (*page.spared, *marked))
    return "\n".join(story(page.lines))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: id, URL, ``text`` and ``n_chars`` (code points).

    A NULL or empty page, or one without an article, has an empty text. One row per
    input row, repeated rows included; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(h) if h else "" for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
