"""Extract the article from web pages by scoring the tree of their elements.

Each paragraph earns points for its length and its commas, less its share of link text, and passes
them to the elements above it. The element with the most points is the article; neighbours that
read like it are kept too. Elements that by their tag or name hold menus, adverts, forms, comments
and the like earn nothing and are left out, unless they turn out to wrap the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import IntEnum
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = frozenset("""html body article main section div p pre blockquote ul ol li dl dt dd table thead tbody tfoot
    tr td th caption figure figcaption h1 h2 h3 h4 h5 h6 header address details summary center""".split())
SILENT = frozenset("""head title script style noscript template button select textarea iframe object svg
    canvas""".split())
BESIDE = frozenset("nav footer aside form dialog menu".split())
PARAGRAPHS = frozenset("p pre blockquote li dt dd td th h1 h2 h3 h4 h5 h6 figcaption caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}}
ARTICLE = frozenset(("article", "main"))

# What the class, id or role of an element says about it. A name such as with-sidebar or no-comments tells of
# the page's layout, not of the element.
LAYOUT = re.compile(r"(?:^|[_-])(?:with|without|has|no|is|show|hide|toggle)[_-]|[_-](?:open|closed|enabled|disabled|none)$", re.IGNORECASE)
HEADLINE = re.compile(r"^(?:entry|post|article|story)[_-]?(?:header|head|title)$", re.IGNORECASE)
HEADER = re.compile(r"(?:^|[_-])(?:header|masthead)(?:$|[_-])", re.IGNORECASE)
REPLIES = re.compile(r"(?:^|[_-])(?:comments?|disqus|respond)(?:$|[_-])", re.IGNORECASE)
UNLIKELY = re.compile(r"""(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|footer|menu|nav\w*|
    breadcrumbs?|notices?|cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscribe|signup|related|recommend\w*|
    share|sharing|social|pagination|pager|widget|toolbar)(?:$|[_-])""", re.IGNORECASE | re.VERBOSE)


class Role(IntEnum):
    """What an element is by its tag and names."""

    TEXT = 0
    HEADLINE = 1   # the head of an article
    HEADER = 2     # the head of the page, or of the article if it stands inside it
    UNLIKELY = 3   # beside the article, unless the article itself is in it
    REPLIES = 4    # reader comments
    SILENT = 5     # never text of the page


def role(tag: str, attrs: list[tuple[str, str | None]]) -> Role:
    if tag in SILENT or any(k == "hidden" for k, _ in attrs):
        return Role.SILENT
    if tag in ("html", "body"):
        return Role.TEXT
    names = [n for k, v in attrs if v and k in ("class", "id", "role") for n in v.split() if not LAYOUT.search(n)]
    for found, pattern in ((Role.HEADLINE, HEADLINE), (Role.REPLIES, REPLIES), (Role.UNLIKELY, UNLIKELY), (Role.HEADER, HEADER)):
        if any(map(pattern.search, names)):
            return found
    return Role.UNLIKELY if tag in BESIDE else Role.HEADER if tag == "header" else Role.TEXT


class _Page(HTMLParser):
    """Block elements in page order, parents first, and the text between their boundaries."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.roles, self.silent = ["page"], [0], [Role.TEXT], [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.text: list[str] = []
        self.link, self.linked = False, 0

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
            self.text.clear()
        self.link, self.linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS or tag in SILENT or tag in BESIDE:
            self.end_block()
            while tag in CLOSED_BY.get(self.tags[self.open[-1]], ()):
                self.open.pop()
            above = self.open[-1]
            self.open.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(above)
            self.roles.append(role(tag, attrs))
            self.silent.append(self.silent[above] or self.roles[-1] == Role.SILENT)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT or tag in BESIDE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS or tag in SILENT or tag in BESIDE:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent[self.open[-1]]:
            self.text.append(data)
            if self.link:
                self.linked += len(data)


def _beside_article(page: _Page) -> tuple[list[bool], list[bool]]:
    """For each element whether it lies beside the article, and whether it lies in a header.

    A form or a promo box can wrap the whole page. So an unlikely element counts as text after all if the
    page's articles are in such elements only, and one of them in it. On a page without article elements it
    does if it holds most of the text and little is left outside such elements.
    """
    n = len(page.tags)

    def left_out(kept: list[bool]) -> list[bool]:
        out = [False] * n
        for i in range(1, n):
            out[i] = out[page.parents[i]] or page.roles[i] >= Role.REPLIES or page.roles[i] == Role.UNLIKELY and not kept[i]
        return out

    out = left_out([False] * n)
    replies = left_out([True] * n)
    articles = [i for i, tag in enumerate(page.tags) if tag in ARTICLE and page.roles[i] < Role.UNLIKELY and not replies[i]]
    kept = [False] * n
    if articles and all(out[i] for i in articles):
        for i in articles:
            while i and not kept[i]:
                kept[i], i = True, page.parents[i]
    elif not articles:
        sizes = [0] * n
        for element, text, linked in page.blocks:
            sizes[element] += 0 if replies[element] else len(text) - linked
        left = sum(size for size, gone in zip(sizes, out) if not gone)
        for i in range(n - 1, 0, -1):
            sizes[page.parents[i]] += sizes[i]
        kept = [10 * left < sizes[0] < 2 * size for size in sizes]
    if any(kept):
        out = left_out(kept)
    header = [False] * n
    for i in range(1, n):
        header[i] = header[page.parents[i]] or page.roles[i] == Role.HEADER
    return out, header


def main_text(html: str | None) -> str:
    """The article's text: one line a block, white space within it made one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    out, header = _beside_article(page)
    points = [0.0] * len(page.tags)
    for element, text, linked in page.blocks:
        if out[element] or header[element]:
            continue
        worth = (1 + text.count(",") + text.count("\N{IDEOGRAPHIC COMMA}") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        above = page.parents[element] if page.tags[element] in PARAGRAPHS else element
        for share in (1, 0.5, 0.25):
            points[above] += worth * share
            above = page.parents[above]
    for i, tag in enumerate(page.tags):
        points[i] *= 0 if i == 0 or out[i] else 2 if tag in ARTICLE else 1
    best = max(range(len(points)), key=lambda i: (points[i], -i))
    if points[best] == 0:
        return ""
    whole_page = page.tags[best] in ("body", "html")
    level = page.parents[best] if not whole_page else -1
    chosen = [False] * len(points)
    for i, tag in enumerate(page.tags):
        beside = page.parents[i] == level and level > 0 and (
            points[i] >= 0.2 * points[best] or tag in HEADINGS or page.roles[i] == Role.HEADLINE)
        chosen[i] = i == best or beside or i > 0 and chosen[page.parents[i]]
    own = dict.fromkeys(i for i, tag in enumerate(page.tags) if tag == "p" and page.parents[i] == level > 0)
    return "\n".join(text for element, text, linked in page.blocks
                     if not out[element] and not (whole_page and header[element])
                     and (chosen[element] or element in own and len(text) > 80 and 4 * linked < len(text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Null or empty pages and pages without an article give an empty text. Nothing is cut; other
    columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                 pa.array([len(x) for x in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
