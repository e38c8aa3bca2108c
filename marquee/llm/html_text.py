"""Main text of web pages by composite text density.

Each element's density is its characters per tag, weighted down where they
sit in links. Articles are where many dense elements stand side by side, so
the element whose children's densities add up highest holds text for sure.
The least dense element around it sets how dense other parts have to be.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.common import table
from marquee.session import ship_package

# One piece of markup: a comment, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|math|object|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that surround an article, whatever they hold.
AROUND = frozenset("nav footer aside button select menu dialog head".split())
# The same for elements that may also hold the article or its title.
OFTEN_AROUND = frozenset("header form".split())
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words in a class, id or role that hint at surroundings, and those that hint at reader comments.
AROUND_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|masthead|footer"
    r"|sidebar|complementary|contentinfo|related|share|sharing|social|newsletter|subscribe|login"
)
COMMENTS = frozenset("comment comments disqus replies".split())
# These hint at surroundings only where the label does not speak of an article's own part (``post-header``, ``search-result``).
OUTER = frozenset("header search".split())
OWN = frozenset("article post entry story section content result results".split())
# A label that begins so tells how a page is laid out (``has-sidebar``), not what the element is.
LAYOUT = frozenset("has no with without is show hide".split())
# Elements that say they hold the article.
ARTICLE = frozenset(("article", "main"))
# Elements of running text: beside an article's text they belong to it, however short they are.
RUNNING = frozenset("h1 h2 h3 h4 h5 h6 p ul ol dl blockquote pre table figure section".split())
# An opening tag ends an open element of its own kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Node:
    __slots__ = ("name", "parent", "end", "chars", "tags", "link_chars", "link_tags", "density", "sum", "around", "hint")

    def __init__(self, name: str, parent: int, around: bool, hint: str = ""):
        self.name, self.parent, self.around, self.hint, self.end = name, parent, around, hint, 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _hint(attributes: str, in_article: bool) -> str:
    """What the class, id and role of an element hint at: ``around`` an article, reader ``comments``, or nothing."""
    hint = ""
    for label in " ".join("".join(found) for found in LABEL.findall(attributes)).lower().split():
        words = re.split("[_-]+", label)
        if words[0] in LAYOUT:
            continue
        if not COMMENTS.isdisjoint(words):
            return "comments"
        outer = not in_article and not OUTER.isdisjoint(words) and OWN.isdisjoint(words)
        if outer or any(AROUND_WORD.fullmatch(word) for word in words):
            hint = "around"
    return hint


def _tree(page: str) -> tuple[list[_Node], list[tuple[int, int, str]]]:
    """Block elements in page order, and the text pieces as (element, block of text, raw text)."""
    nodes, pieces = [_Node("body", -1, False)], []
    open_, block, links, at = [0], 0, 0, 0

    def text(raw: str) -> None:
        pieces.append((open_[-1], block, raw))
        size = len("".join(raw.split()))
        nodes[open_[-1]].chars += size
        nodes[open_[-1]].link_chars += size if links else 0

    def close(depth: int) -> None:
        while len(open_) > depth:
            nodes[open_.pop()].end = len(nodes)

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            text(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag["close"] else 1
                nodes[open_[-1]].link_tags += links
            if name in ("br", "img"):
                pieces.append((open_[-1], block, " "))
            continue
        block += 1
        if tag["close"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].name == name), 0)
            if depth:
                close(depth)
                links = 0
            continue
        ended = ENDS.get(name, {"p"})
        if nodes[open_[-1]].name in ended and len(open_) > 1:
            close(len(open_) - 1)
        in_article = any(nodes[i].name in ARTICLE for i in open_)
        hint = _hint(tag["rest"], in_article) if "=" in tag["rest"] else ""
        if name in OFTEN_AROUND and not (name == "header" and in_article):
            hint = hint or "around"
        nodes.append(_Node(name, open_[-1], nodes[open_[-1]].around or name in AROUND, hint))
        if name in VOID:
            nodes[-1].end = len(nodes)
        else:
            open_.append(len(nodes) - 1)
    if at < len(page):
        text(page[at:])
    close(0)
    return nodes, pieces


def _headed(nodes: list[_Node]) -> list[bool]:
    """Whether each element is or holds a main heading."""
    headed = [node.name == "h1" for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        headed[nodes[i].parent] |= headed[i]
    return headed


def _settle_hints(nodes: list[_Node]) -> None:
    """Leave out what hints say surrounds the article.

    A hint is void for an element that holds most of the page's text outside
    links, unless an ``article`` or ``main`` element stands beside it. Reader
    comments can outgrow an article, so what hints at them has to hold the
    page's main heading as well.
    """
    plain = [0 if node.around else node.chars - node.link_chars for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        plain[nodes[i].parent] += plain[i]
    headed, free, above = _headed(nodes), [True] * len(nodes), [0] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        free[i] = free[node.parent] and not node.around and not node.hint
        above[i] = above[node.parent] + (free[i] and node.name in ARTICLE)
    articles = sum(free[i] and node.name in ARTICLE for i, node in enumerate(nodes))
    for i, node in enumerate(nodes[1:], 1):
        most = 2 * plain[i] > plain[0] and above[i] == articles and (node.hint != "comments" or headed[i])
        node.around |= nodes[node.parent].around or bool(node.hint) and not most


def _weigh(nodes: list[_Node]) -> None:
    """Composite densities and the sums of their children's, leaving out what surrounds articles."""
    for node in reversed(nodes[1:]):
        if not node.around:
            above = nodes[node.parent]
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars and not node.around:
            chars, tags = node.chars, max(node.tags + node.link_tags, 1)
            share = chars / max(chars - node.link_chars, 1) * node.link_chars + linked * chars + e
            ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
            # The base is kept at e or more, so that pages without links have a finite weight.
            node.density = chars / tags * log(max(ratio, 1)) / log(max(log(share), e))
    for node in nodes[1:]:
        nodes[node.parent].sum += node.density


def _plain(node: _Node) -> float:
    """Characters outside links per tag; unlike the composite density it does not grow with the element's size."""
    return (node.chars - node.link_chars) / max(node.tags + node.link_tags, 1)


def _article(nodes: list[_Node]) -> bytearray:
    """Which elements belong to the article."""
    best = list(range(len(nodes)))  # the element with the largest sum in each branch
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        if not nodes[i].around and nodes[best[i]].sum > nodes[best[above]].sum:
            best[above] = best[i]
    # Everything on the way from the densest group to the body is at least this dense.
    path, threshold = best[0], _plain(nodes[best[0]])
    while path >= 0:
        threshold = min(threshold, _plain(nodes[path]))
        path = nodes[path].parent
    chosen, holds = bytearray(len(nodes)), bytearray(len(nodes))

    def take(i: int) -> None:
        chosen[i:nodes[i].end] = b"\1" * (nodes[i].end - i)
        above = nodes[i].parent
        while above >= 0 and not holds[above]:
            holds[above] = 1
            above = nodes[above].parent

    for i, node in enumerate(nodes):
        if node.chars and not node.around and not chosen[i] and not chosen[best[i]] and _plain(node) >= threshold:
            take(best[i])
    take(best[0])
    own = [(node.chars, node.link_chars) for node in nodes]
    for node in nodes[1:]:
        if not node.around:
            chars, links = own[node.parent]
            own[node.parent] = chars - node.chars, links - node.link_chars
    # A title in a container of its own belongs to a text that has none.
    headed = _headed(nodes)
    if any(chosen[i] and headed[i] for i in range(len(nodes))):
        headed = [False] * len(nodes)
    inside = bytearray(len(nodes))  # an element that says it holds the article, and what is in it
    for i, node in enumerate(nodes):
        inside[i] = node.name in ARTICLE and holds[i] or i > 0 and inside[node.parent]
        if chosen[i] or node.around:
            continue
        if holds[i]:
            chosen[i] = own[i][0] > 2 * own[i][1]
        elif holds[node.parent] and (inside[i] or headed[i] or node.name in RUNNING) and node.chars > 2 * node.link_chars:
            chosen[i:node.end] = b"\1" * (node.end - i)
    return chosen


def main_text(page: str | None) -> str:
    """The article of a page: its blocks of text in page order, one line each; nothing for a null or empty page."""
    nodes, pieces = _tree(page or "")
    _settle_hints(nodes)
    _weigh(nodes)
    chosen = _article(nodes)
    blocks: dict[int, list[str]] = {}
    for node, block, raw in pieces:
        if chosen[node] and not nodes[node].around:
            blocks.setdefault(block, []).append(raw)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the page's main ``text`` and its length ``n_chars``."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [main_text(page) for page in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return page_texts(table(spark, folder, "pages"))
