"""Extract the main text of web pages using Chen's line-block distribution algorithm (2010).

Stripping the markup leaves one line per text block, with blank lines in place of layout boundaries and
boilerplate. Text lengths are summed over a sliding window of lines. The article starts where that sum rises
sharply and ends where it drops back to zero. Dense spans in other branches of the layout tree are excluded.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from depotlake.llm.documents import text_or_empty

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header main nav section table".split()
)
BLOCK_TAGS = LAYOUT_TAGS.union(
    HEADING_TAGS,
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary
    td th tr ul""".split(),
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Handles omitted end tags: start tag -> (open elements it implicitly closes, containers that limit its scope).
IMPLICIT_CLOSE_RULES = {
    "a": (("a",), BLOCK_TAGS),
    "li": (("li",), ("menu", "ol", "table", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th", "tr"), ("table",)),
}

# Words in a class, id or role that identify boilerplate, headers and content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset("article body content entry main post story".split())
# Prefixes of modifier classes, such as ``has-sidebar``, which describe an element rather than identify it.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# A passage or article is dropped if its text length is below this fraction of the longest on the page.
MINOR_SHARE = 0.2
MENU_LINKS = 3

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A line of text. ``length`` excludes link text. ``article`` is the id of the enclosing ``<article>``, or 0.

    A ``certain`` line, such as the page title, meets the density threshold regardless of its length.
    ``place`` is the line's node id in the page's ``_Layout``.
    """

    text: str = ""
    length: int = 0
    article: int = 0
    in_main: bool = False
    certain: bool = False
    place: int | None = None


class _Layout:
    """A page's layout tree, rooted at node 0. Siblings with the same tag and first class (or id) share a node."""

    def __init__(self) -> None:
        self.parents = [0]
        self._places: dict[tuple[int, str, str], int] = {}

    def place(self, parent: int, tag: str, attributes: dict[str, str | None]) -> int:
        # Ignore section ids, since they differ between sections of the same article.
        names = (
            attributes.get("class") or tag != "section" and attributes.get("id") or ""
        ).split()
        node = self._places.setdefault(
            (parent, tag, names[0] if names else ""), len(self.parents)
        )
        if node == len(self.parents):
            self.parents.append(parent)
        return node

    def branch(self, node: int) -> set[int]:
        """Return a node together with its descendants and ancestors."""
        nodes = {node}
        for candidate in range(node + 1, len(self.parents)):
            if self.parents[candidate] in nodes:
                nodes.add(candidate)
        while node:
            node = self.parents[node]
            nodes.add(node)
        return nodes


@dataclass(slots=True)
class _Element:
    tag: str
    number: int = 0
    first_line: int = 0
    muted: bool = False
    article: int = 0
    in_main: bool = False
    place: int = 0
    holds_blocks: bool = False


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> bool:
    if (
        tag in NON_TEXT_TAGS
        or tag in BOILERPLATE_TAGS
        or tag == "header"
        and not in_content
    ):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    # Ignore heading ids, which are usually generated from the heading text.
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    labels = " ".join(
        attributes.get(attr_name) or "" for attr_name in attr_names
    ).split()
    label_words = [
        words
        for label in labels
        if (words := [word.lower() for word in _NAME_WORDS.findall(label)])
    ]
    # Sidebars and comments can also be labelled ``content``, so a boilerplate-only label takes precedence.
    if tag != "article" and any(
        BOILERPLATE_WORDS.issuperset(words) for words in label_words
    ):
        return True
    if any(CONTENT_WORDS.issuperset(words) for words in label_words):
        return False
    keywords = BOILERPLATE_WORDS if in_content else BOILERPLATE_WORDS | HEADER_WORDS
    return any(
        words[0] not in MODIFIER_WORDS and not keywords.isdisjoint(words)
        for words in label_words
    )


class _MarkupStripper(HTMLParser):
    """Parse a page into text ``lines`` and ``gaps``, the line indices at which a layout element starts or ends.

    ``around_title`` collects the ids of all ``<h1>`` ancestors. Elements in ``spared`` skip the boilerplate check.
    """

    def __init__(self, spared: Collection[int] = ()) -> None:
        super().__init__()
        self.around_title: set[int] = set()
        self._spared = spared
        self.lines: list[Line] = []
        self.gaps: set[int] = set()
        self.layout = _Layout()
        self._stack = [_Element("")]
        self._parts = self._stack[:]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._elements = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLICIT_CLOSE_RULES:
            self._end_siblings(*IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
            self._stack[-1].holds_blocks = True
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        # Skip named anchors: they are not links and are often left unclosed.
        if tag == "a" and attributes and attributes.keys() <= {"id", "name"}:
            return
        is_main = tag == "main" or attributes.get("role") == "main"
        # Ignore attributes inside code, where syntax highlighting uses classes such as ``comment``.
        checked_attrs = {} if self._open["pre"] or self._open["code"] else attributes
        element_id = self._elements = self._elements + 1
        in_content = bool(parent.article or parent.in_main)
        skip = (
            parent.muted
            and not is_main
            or element_id not in self._spared
            and _is_boilerplate(tag, checked_attrs, in_content)
        )
        article_id = parent.article or (element_id if tag == "article" else 0)
        if tag == "h1":
            ancestors = (element.number for element in reversed(self._stack))
            self.around_title.update(
                list(
                    takewhile(
                        lambda ancestor: ancestor not in self.around_title, ancestors
                    )
                )
            )
        self._stack.append(
            _Element(
                tag,
                element_id,
                len(self.lines),
                skip,
                article_id,
                parent.in_main or is_main,
            )
        )
        self._open[tag].append(element_id)
        if tag in LAYOUT_TAGS:
            self._stack[-1].place = self.layout.place(
                self._parts[-1].place, tag, attributes
            )
            self._parts.append(self._stack[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if tag == "br":
            self.handle_data(" ")
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag].pop()
            if element.tag in LAYOUT_TAGS:
                self._parts.pop()
                if element.holds_blocks and not element.muted:
                    self.gaps.update((element.first_line, len(self.lines)))
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].muted:
            self._pieces.append(data)
            if self._open["a"] and not self._open["h1"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. The base class would rescan it in quadratic time.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _end_siblings(self, tags: Collection[str], containers: Collection[str]) -> None:
        """Close each tag's innermost open element and its descendants, unless a container is open inside it."""
        for tag in tags:
            open_ids = self._open[tag]
            if open_ids and all(
                self._open[other][-1] < open_ids[-1]
                for other in containers
                if self._open[other]
            ):
                self.handle_endtag(tag)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # Give link-heavy lines zero length, so separators between menu links do not count as prose.
            length = (
                0
                if self._link_chars > 0.6 * len(text)
                else len(text) - self._link_chars
            )
            element = self._stack[-1]
            container = self._parts[-1]
            # Treat a text-only ``<div>`` as a paragraph of its parent layout node.
            node = (
                container.place
                if container.holds_blocks
                else self.layout.parents[container.place]
            )
            self.lines.append(
                Line(
                    text,
                    length,
                    element.article,
                    element.in_main,
                    bool(self._open["h1"]),
                    node,
                )
            )
        self._pieces, self._link_chars = [], 0


def _flag_declared_content(lines: list[Line]) -> list[bool]:
    """Flag lines in the page's primary ``<article>``, falling back to ``<main>``. Article teasers are excluded."""
    sizes = Counter()
    for line in lines:
        sizes[line.article] += line.length
    articles = {article for article, size in sizes.items() if article and size}
    titled_articles = {line.article for line in lines if line.certain}
    if len(articles | titled_articles) > 1:
        min_size = MINOR_SHARE * max(sizes.values())
        articles = titled_articles & articles or {
            article for article in articles if sizes[article] >= min_size
        }
    return [
        line.article in articles or line.in_main and (line.certain or not articles)
        for line in lines
    ]


def _pad_layout_gaps(
    parser: _MarkupStripper, content_mask: list[bool], window: int
) -> list[Line]:
    """Return the page's lines with ``window`` blank lines inserted at each layout boundary.

    If ``content_mask`` flags any lines, their prose is marked ``certain`` and all unflagged lines are blanked.
    """
    has_declared_content = any(content_mask)
    lines = []
    for index, (line, is_content) in enumerate(zip(parser.lines, content_mask)):
        lines += [Line()] * (window if index in parser.gaps else 0)
        if has_declared_content:
            line = line._replace(certain=line.length > 0) if is_content else Line()
        lines.append(line)
    return lines


def find_dense_spans(lengths: np.ndarray, window: int, surge: int) -> list[slice]:
    """Return the line spans where the sliding sum of lengths reaches ``surge`` before dropping to zero.

    If no sum reaches ``surge``, the maximum sum is used as the threshold.
    """
    if not lengths.any():
        return []
    sums = np.convolve(lengths, np.ones(window, int))
    starts, ends = (
        np.flatnonzero(np.diff(sums > 0, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_dense = np.maximum.reduceat(sums, starts) >= min(surge, sums.max())
    return [
        slice(start, end - window + 1)
        for start, end in zip(starts[is_dense], ends[is_dense])
    ]


def _select_article_spans(
    lines: list[Line], spans: list[slice], layout: _Layout, surge: int
) -> list[slice]:
    """Select the dense spans that form the article on a page with no ``<article>`` or ``<main>`` content.

    The core is the passage with a title and several full paragraphs, falling back to the longest. The article
    extends from the last title before the core to the last long passage in the core's branch of the layout tree.
    This excludes sidebars, notices and reader comments that cannot be identified by class, id or role.
    """
    passages = [lines[span] for span in spans]
    sizes = [sum(line.length for line in passage) for passage in passages]
    has_title = [any(line.certain for line in passage) for passage in passages]
    paragraph_counts = [
        sum(line.length >= surge and not line.certain for line in passage)
        for passage in passages
    ]
    core_idx = max(
        range(len(passages)),
        key=lambda i: (has_title[i] and paragraph_counts[i] > 1, sizes[i]),
    )
    branch = layout.branch(
        max(passages[core_idx], key=lambda line: (line.length, line.certain)).place
    )
    in_branch = [any(line.place in branch for line in passage) for passage in passages]
    is_long = [size >= MINOR_SHARE * sizes[core_idx] for size in sizes]
    title_idx = max((i for i in range(core_idx + 1) if has_title[i]), default=core_idx)
    num_links = sum(
        line.text != "" and not line.length
        for line in lines[spans[title_idx].stop : spans[core_idx].start]
    )
    # A standalone heading in another branch, separated from the text by a menu, is the site name.
    if (
        num_links >= MENU_LINKS
        and not in_branch[title_idx]
        and not paragraph_counts[title_idx]
    ):
        title_idx = core_idx
    bounds = [
        title_idx,
        *(
            i
            for i in range(len(passages))
            if in_branch[i] and (is_long[i] or has_title[i] and i > core_idx)
        ),
    ]
    return [
        spans[i]
        for i in range(min(bounds), max(bounds) + 1)
        if i == title_idx or in_branch[i] or is_long[i]
    ]


def _extract_article_text(
    parser: _MarkupStripper, html: str, window: int, surge: int
) -> str:
    parser.feed(html)
    parser.close()
    content_mask = _flag_declared_content(parser.lines)
    lines = _pad_layout_gaps(parser, content_mask, window)
    lengths = np.array([max(line.length, surge * line.certain) for line in lines])
    spans = find_dense_spans(lengths, window, surge)
    if len(spans) > 1 and not any(content_mask):
        spans = _select_article_spans(lines, spans, parser.layout, surge)
    return " ".join(line.text for span in spans for line in lines[span] if line.text)


def extract_page_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Extract the main text of a single page; see ``extract_main_text``."""
    parser = _MarkupStripper()
    if (
        text := _extract_article_text(parser, html, window, surge)
    ) or not parser.around_title:
        return text
    # Retry in case the article's container was misclassified as boilerplate, e.g. a form or ``sidebar-left`` layout.
    text = _extract_article_text(
        _MarkupStripper(spared=parser.around_title), html, window, surge
    )
    return text if len(text) >= 2 * surge else ""


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Add ``text``: each page's article without menus, headers, footers, adverts, forms, comments and markup.

    The full ``html`` is parsed, even if very long or malformed. Character references are decoded, and blocks
    are joined in document order with whitespace collapsed. ``window`` is the sliding window size in lines, and
    ``surge`` is the density threshold in characters. Prose in the page's ``<article>`` or ``<main>`` always meets it.

    Null or empty HTML yields an empty string. All rows, including duplicates, and all other columns, including
    nulls, are preserved; an existing ``text`` column is overwritten. Empty input yields empty output. No shuffle
    is required.
    """
    if window < 1:
        raise ValueError("window must be positive")

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), window, surge) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty("html")))
