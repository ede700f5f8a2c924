"""Main text of web pages by the ratios of their tag paths.

A page is read as text blocks, each under its root-to-leaf path of tags. Text length, link text
and punctuation are summed per path, so that one short paragraph counts as much as its long
siblings. The ratios are smoothed along the page, fused into one score, and the paths that pass a
threshold relative to the best one mark the content. The article is the element around their common
ancestor that the page declares as one, or else the nearest one with a heading of the page beside the
ancestor, or else the ancestor. All of its blocks are returned, but for those under tags or class
names that never hold an article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from tessera.sources.tables import read_table

# Elements without an end tag, and those whose start or end separates blocks of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details",
          "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "head", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "noscript",
          "ol", "p", "pre", "section", "select", "summary", "table", "tbody", "td", "template", "textarea", "tfoot",
          "th", "thead", "title", "tr", "ul"}
# A start tag of the key ends an open element of the values, up to the nearest of ``SCOPES``.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "menu", "dl", "table", "select", "body", "html"}
# Blocks of running text, never a whole article.
SINGLE = {"address", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5",
          "h6", "hgroup", "li", "ol", "p", "pre", "ul"}
# Parts of a page that are never the article.
OTHER_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
              "script", "select", "style", "svg", "template", "textarea"}
OTHER_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)($|[\s_-])", re.IGNORECASE)
OTHER_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# Inside an article only a whole class name counts, as words such as "share-price" may name its content.
WHOLE_NAMES = re.compile(OTHER_NAMES.pattern.replace(r"[\s_-]", r"\s"), re.IGNORECASE)
# Elements nested deeper than this belong to the last one that isn't, as in browsers.
DEPTH = 512
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
THRESHOLD = 0.2


class BlockReader(HTMLParser):
    """Collects text blocks with the elements around them; unclosed tags are ended as browsers do.

    Text in parts that are never the article is left out.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.elements = 0
        self.too_deep: Counter[str] = Counter()
        self.blocks: list[tuple[tuple[tuple[str, int], ...], str, int]] = []
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple((tag, number) for tag, number, _ in self.open if tag in BLOCKS)
            self.blocks.append((path, text, self.linked))
        self.text, self.linked = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as <![if x]>, known or not, up to the next >."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self.end_block()

    def leave(self, tags: set[str], scopes: set[str]) -> None:
        """End the nearest open element with one of ``tags``, and all inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                if any(tag in BLOCKS for tag, _, _ in self.open[at:]):
                    self.end_block()
                del self.open[at:]
                return
            if self.open[at][0] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.leave({"p"}, BLOCKS - {"p"})
            self.end_block()
        if tag in ENDS:
            self.leave(ENDS[tag], SCOPES)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if len(self.open) > DEPTH:
            self.too_deep[tag] += 1
            return
        given = dict(attrs)
        in_article = any(t == "article" for t, _, _ in self.open)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        other = (self.open[-1][2] or tag in OTHER_TAGS or given.get("role") in OTHER_ROLES or "hidden" in given
                 or tag not in ("html", "body", "article", "main") and bool((WHOLE_NAMES if in_article else OTHER_NAMES).search(names))
                 or tag == "header" and not in_article)
        self.elements += 1
        self.open.append((tag, self.elements, other))

    def handle_endtag(self, tag: str) -> None:
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
            if tag in BLOCKS:
                self.end_block()
        elif tag not in VOID:
            self.leave({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.open[-1][2]:
            return
        self.text.append(data)
        if any(tag == "a" for tag, _, _ in self.open):
            self.linked += len(data)


def main_text(html: str | None) -> str:
    """The article of a page, one block per line; empty for null, empty or text-free pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    if not blocks:
        return ""
    names = ["/".join(tag for tag, _ in path) for path, _, _ in blocks]
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for name, (_, text, linked) in zip(names, blocks):
        sums[name] += (max(len(text) - linked, 0), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([sums[name][:2] / sums[name][2] for name in names])
    around = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (around[:-2] + 2 * around[1:-1] + around[2:]) / 4
    score = smooth[:, 0] * (1 + smooth[:, 1])
    content = [path for (path, _, _), passed in zip(blocks, score >= THRESHOLD * score.max()) if passed]
    article = whole_article(common_path(content), [path for path, _, _ in blocks])
    return "\n".join(text for path, text, _ in blocks if path[:len(article)] == article)


def common_path(paths: list[tuple]) -> tuple:
    """The elements that all paths share from the root on, without those that hold one block only."""
    low, high = min(paths), max(paths)
    shared = 0
    while shared < min(len(low), len(high)) and low[shared] == high[shared]:
        shared += 1
    while shared and low[shared - 1][0] in SINGLE:
        shared -= 1
    return low[:shared]


def whole_article(inner: tuple, paths: list[tuple]) -> tuple:
    """The path of the article that ``inner`` is part of, so that titles and bylines beside it stay."""
    for name in ("article", "main"):
        for end in range(len(inner), 0, -1):
            if inner[end - 1][0] == name:
                return inner[:end]
    if any(path[:len(inner)] == inner and has_title(path[len(inner):]) for path in paths):
        return inner
    for end in range(len(inner) - 1, 0, -1):
        if inner[end - 1][0] in ("body", "html"):
            break
        if any(path[:end] == inner[:end] and has_title(path[end:]) for path in paths):
            return inner[:end]
    return inner


def has_title(path: tuple) -> bool:
    return any(tag == "h1" for tag, _ in path)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the markup.

    Null and empty pages have an empty text. A column ``text`` of ``pages`` is replaced.
    """
    pages = pages.select(*(c for c in pages.columns if c == html or c != "text"))
    kept = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    return pages.mapInArrow(extract, StructType([*pages.select(*kept).schema]).add("text", StringType()))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and main text of every page, with its number of characters."""
    return page_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
