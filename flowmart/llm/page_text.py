"""Main text of web pages, by comparison with the nearest pages and by page structure.

Templates repeat on the pages of a host, articles don't. Each page is compared with the pages of its
host whose URL paths come next to its own in order. Their text lines are aligned by their longest
common subsequence, and lines that both have are deleted.

Two things can't be told by comparison, and the page's markup decides them: adverts, footers and
menus whose words change from page to page, and articles that quote each other or are published
twice. So lines in elements that are named for such a purpose always go, and where a page has an
`article` or `main` element, so do lines outside it. Articles may quote each other, so the comparison
deletes no single lines of theirs, only whole articles that a nearest page has too, such as teasers,
and only if another one remains. On other pages it decides each line.

Articles inside menus, comments and the like are teasers or comments, unless they hold more text than
the rest of the page: then the element around them is the frame of the page. So is a form that holds
most of the text.

A line is the text of one block element, character references decoded and white space turned into
single spaces.

Defined results: null and empty pages have an empty text. Null URLs belong to one host. Repeated
pages, also with equal URLs, are compared like others; pages that share most of their text are copies and
delete nothing. An empty table gives an empty result. Columns
named `text` or `n_chars` are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.llm.rows import digest, packed, unpacked

# Elements whose content isn't text to read, taken out with all they hold.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|iframe|object|textarea|select)\b"
                    r".*?(?:</\1\s*>|\Z)", re.S | re.I)
TOKENS = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where one of the given elements begins, unless one of the last ones is between.
_BLOCKS = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
_ROWS = {"tr", "tbody", "thead", "tfoot"}
ENDED_BY = {"p": _BLOCKS | {"li", "dt", "dd"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "td": {"td", "th"} | _ROWS, "th": {"td", "th"} | _ROWS, "tr": _ROWS, "tbody": _ROWS - {"tr"},
            "thead": _ROWS - {"tr"}, "tfoot": _ROWS - {"tr"}, "caption": _ROWS | {"colgroup"}}
ENDING = set().union(*ENDED_BY.values())
LISTS = {"ul", "ol", "menu", "dl", "table"}
CELLS = {"td", "th", "caption", "table"}
SIDE = {"nav", "footer", "aside", "button", "menu", "dialog"}
ARTICLE = {"article", "main"}
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Whole classes, ids and roles of elements around the article.
SIDE_NAMES = re.compile(
    r"ads?(?:[-_].+)?|(?:(?:site|main|top|bottom|global|primary|secondary|left|right|page|cookie|social|user)[-_]?)?"
    r"(?:advert\w*|sponsor(?:ed)?|promo(?:tion)?s?|banner|nav|navbar|navigation|menu|breadcrumbs?|side-?bar|footer|"
    r"cookies?|consent|notice|alert|popup|modal|comments?|disqus|replies|share|sharing|social|related|newsletter|"
    r"subscribe|login|search|complementary|contentinfo)"
    r"(?:[-_](?:ads?|area|banner|bar|block|box|buttons?|content|form|icons?|items?|links?|list|menu|notice|posts?|"
    r"articles?|section|thread|widget))*", re.I)
# These hold the title when they are in an article.
HEADER_NAMES = re.compile(r"(?:(?:site|main|top|global)[-_]?)?(?:header|masthead)(?:[-_](?:bar|menu|links?))?", re.I)


class Element(NamedTuple):
    """An open element and what holds for the text in it."""

    name: str
    skipped: bool = False
    article: int = 0
    sides: int = 0
    form: bool = False


def _inside(around: Element, name: str, attributes: str, at: int) -> Element:
    """The element `name` that begins in `around`. An article is known by the place `at` which it begins."""
    if name == "main":
        return Element(name, article=at)
    if name == "article":
        return Element(name, article=at, sides=around.sides)
    if name in ("html", "body"):
        return around._replace(name=name)
    names = [x for found in NAMES.findall(attributes) for x in "".join(found).split()] if "=" in attributes else []
    if name in SIDE or any(map(SIDE_NAMES.fullmatch, names)) or not around.article and (
            name == "header" or any(map(HEADER_NAMES.fullmatch, names))):
        return around._replace(name=name, skipped=True, sides=around.sides + 1)
    return around._replace(name=name, form=around.form or name == "form")


def _end(stack: list[Element], name: str) -> None:
    """Closes the element `name` with all that is open in it. Stray end tags close nothing."""
    for i in range(len(stack) - 1, 0, -1):
        at = stack[i].name
        if at == name:
            del stack[i:]
            return
        if name in INLINE and at not in INLINE or at == "table" or at in CELLS and name not in CELLS | _ROWS:
            return


def _begin(stack: list[Element], name: str) -> None:
    """Closes the elements whose end tag may be missing before an element `name`."""
    i = len(stack) - 1
    while i > 0 and stack[i].name not in LISTS:
        at = stack[i].name
        if name in ENDED_BY.get(at, ()):
            del stack[i:]
        elif at in CELLS and name not in CELLS | _ROWS:
            return
        i -= 1


def _size(found: list[tuple[str, Element]]) -> int:
    return sum(len(text) for text, _ in found)


def lines(html: str) -> list[tuple[str, int]]:
    """The text lines of a page that can be main text, and the number of the article that holds them or 0."""
    html = HIDDEN.sub(" ", html)
    found: list[tuple[str, Element]] = []
    parts: list[str] = []
    stack = [Element("")]
    place, at = stack[0], 0

    def close() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((text, place))
        parts.clear()

    for token in TOKENS.finditer(html):
        if not stack[-1].skipped:
            parts.append(html[at:token.start()])
            place = stack[-1]
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name not in INLINE:
            close()
        if token[1]:
            _end(stack, name)
            continue
        if name in ENDING:
            _begin(stack, name)
        if name not in EMPTY:
            element = _inside(stack[-1], name, token[3], at)
            if element.skipped or name not in INLINE:
                stack.append(element)
    if not stack[-1].skipped:
        parts.append(html[at:])
        place = stack[-1]
    close()
    framed = [x for x in found if x[1].form]
    if framed and 2 * _size(framed) <= _size(found):
        found = [x for x in found if not x[1].form]
    least = min((x.sides for _, x in found if x.article), default=0)
    first = [x for x in found if x[1].article and x[1].sides == least]
    others = [x for x in found if not x[1].article]
    if least and _size(first) <= _size(others):
        first = []
    return [(text, x.article) for text, x in found if not x.article or first and x.sides == least]


def shared_lines(page: list[str], other: list[str]) -> set[str]:
    """The lines of the longest common subsequence. Runs of one line count once."""
    both = set(page) & set(other)
    one, two = ([line for line, _ in groupby(x for x in lines if x in both)] for lines in (page, other))
    blocks = SequenceMatcher(None, one, two, autojunk=False).get_matching_blocks()
    return {line for a, _, n in blocks for line in one[a:a + n]}


@dataclass
class Page:
    """The lines of a page, each with the number of its article, and those that nearest pages have too."""

    host: str
    found: list[tuple[str, int]]
    shared: set[str] = field(default_factory=set)

    def main_text(self) -> str:
        own = {article for text, article in self.found if text not in self.shared}
        return "\n".join(text for text, article in self.found if (article in own or not own if article else text not in self.shared))


def parsed(host: str, html: str | None) -> Page:
    found = lines(html) if html else []
    return Page(host, [x for x in found if x[1]] or found)


def compare(page: Page, other: Page) -> None:
    """Notes in both pages which lines they share, unless they are copies."""
    texts = [[text for text, _ in one.found] for one in (page, other)]
    shared = shared_lines(*texts)
    if all(2 * sum(len(x) for x in one if x in shared) <= sum(map(len, one)) for one in texts):
        page.shared |= shared
        other.shared |= shared


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of host and path to their main texts. A page waits for the one after it."""
    waiting: tuple[pa.Array, Page] | None = None

    def done(found: list[tuple[pa.Array, Page]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([row for row, _ in found]), pa.array([page.main_text() for _, page in found], pa.string())],
            ["row", "text"])

    for batch in batches:
        found = []
        for i, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            at = batch.column("row").slice(i, 1), parsed(host, html)
            if not at[1].found:
                found.append(at)
                continue
            if waiting:
                if waiting[1].host == host:
                    compare(waiting[1], at[1])
                found.append(waiting)
            waiting = at
        if found:
            yield done(found)
    if waiting:
        yield done([waiting])


# Host and path of a URL, which may be malformed.
ADDRESS = r"^(?:[^:/?#]+:)?(?://([^/?#]*))?([^?#]*)"


def main_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with their main `text` and its length `n_chars`, without the column of markup."""
    address = F.coalesce(pages[f"`{url}`"].cast("string"), F.lit(""))
    rows = packed(pages, host=F.lower(F.regexp_extract(address, ADDRESS, 1)),
                  path=F.regexp_extract(address, ADDRESS, 2), html=pages[f"`{html}`"].cast("string"),
                  key=digest(*[pages[f"`{c}`"] for c in pages.columns]))
    # A range of paths for each task, so that a host with very many pages is split.
    ordered = rows.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    slim = F.struct(*[F.col("row").getField(c).alias(c) for c in pages.drop(html).columns])
    given = ordered.select(slim.alias("row"), "host", "html")
    schema = T.StructType([given.schema["row"], T.StructField("text", T.StringType())])
    found = given.mapInArrow(_main_text, schema)
    return unpacked(found.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages)
