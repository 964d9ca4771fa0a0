"""Main text of web pages by composite text density.

A page is parsed into a small tree. Elements whose tag is never part of an article (menus, forms, scripts and the like) are
left out; a header is left out unless it belongs to an article and so holds its title. Elements with a telling class, id or role (adverts, sidebars, comments) are left out too, unless they hold an article,
a main element or most of the page's plain text, as wrappers named after a sidebar do.

For every other node the text density is its characters per tag, lowered by the share of characters inside links. The node whose
texts and children have the largest sum of densities holds the article. On the way from there to the body, only what reads like
more of the article joins it: paragraphs beside it, headings above it, and sections about as dense as the path from it to just below the body.

Blocks are joined by an empty line; white space inside a block, line breaks included, becomes one space.

Odd input: null and empty html, and pages without text, give an empty text. Unclosed and stray tags are repaired as browsers
do for paragraphs, list items and the head; a menu or advert left open ends with the element around it. Other columns pass through; a column named ``text`` is replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("head script style noscript template nav header footer aside form button select textarea iframe svg canvas object dialog menu".split())
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr caption figure"
    " figcaption address details summary hr fieldset".split()
)
CLOSED_BY_BLOCK = BLOCKS - {"html"} | {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
# What may stand in a head, and skipped elements whose content can't end an element around them.
HEAD_TAGS = set("title meta link base script style noscript template".split())
SEALED = set("head script style noscript template select textarea iframe svg canvas object".split())
# Tags that end an open element of the same group, and the elements they can't reach beyond.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html"}
# Words in class, id or role that mark parts of a page outside its article. Headings and running text are marked by adverts only: words such
# as "header" or "search" often stand on them within an article.
ADVERTS = r"ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo"
NOISE = re.compile(
    rf"(?:^|[\s_-])(?:{ADVERTS}|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside"
    r"|comments?|disqus|replies|respond|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related"
    r"|recommended|widget|toolbar|pagination|search|complementary|contentinfo|dialog)(?:$|[\s_-])",
    re.I,
)
ADVERT = re.compile(rf"(?:^|[\s_-])(?:{ADVERTS})(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that group other blocks; all others are part of the running text.
GROUPS = set("html body main article section div ul ol dl table thead tbody tfoot tr td th details address fieldset".split())
# What belongs to the article beside its largest section, as parts of that section's figures: density, sum of densities.
LIKE_DENSITY, LIKE_TOTAL = 0.5, 0.25


class Node:
    __slots__ = ("tag", "parent", "children", "marked", "chars", "tags", "link_chars", "link_tags", "in_articles", "own", "density", "total", "peak")

    def __init__(self, tag: str, parent: "Node | None", marked: bool = False):
        self.tag, self.parent, self.children, self.marked = tag, parent, [], marked

    @property
    def plain(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars

    @property
    def elements(self) -> "list[Node]":
        return [c for c in self.children if isinstance(c, Node)]


class TreeBuilder(HTMLParser):
    """Builds the tree; text is kept as plain strings among a node's children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.skipping: list[str] = []
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipping[:1] == ["head"] and (tag == "body" or len(self.skipping) == 1 and tag not in HEAD_TAGS):
            self.skipping = []
        if self.skipping:
            if tag not in VOID:
                self.skipping.append(tag)
            return
        if tag in ("html", "body"):
            if tag == "body":
                self.at = Node(tag, self.root)
                self.root.children.append(self.at)
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in CLOSED_BY_BLOCK:
            self._close({"p"}, SCOPES)
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], SCOPES)
        if tag in VOID:
            self.at.children.append(" " if tag != "hr" else Node(tag, self.at))
        elif tag in SKIPPED and not (tag == "header" and self.open["article"]):
            self.skipping = [tag]
        else:
            noise = NOISE if tag in BLOCKS - HEADINGS else ADVERT
            marked = tag not in ARTICLES and bool(marks and noise.search(marks))
            self.at.children.append(node := Node(tag, self.at, marked))
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            if tag in self.skipping:
                while self.skipping.pop() != tag:
                    pass
            elif tag in BLOCKS and self.open[tag] and self.skipping[0] not in SEALED:
                self.skipping = []
                self._close({tag}, {"body", "html"})
        elif tag not in ("html", "body"):
            self._close({tag}, {"body", "html"})

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.at.children.append(data)

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """Leave the nearest open element of ``tags``, unless a scope lies between."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node and node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        while node and self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent


def count(root: Node) -> list[Node]:
    """Set characters, tags, link shares and the plain characters inside articles; returns all nodes, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += node.elements
    for node in reversed(nodes):
        inner = node.elements
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.chars for c in inner)
        node.tags = len(inner) + sum(c.tags for c in inner)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        else:
            node.link_chars, node.link_tags = sum(c.link_chars for c in inner), sum(c.link_tags for c in inner)
        node.in_articles = node.plain if node.tag in ARTICLES else sum(c.in_articles for c in inner)
    return nodes


def drop_marked(root: Node) -> bool:
    """Drop the marked elements that don't hold the article; says whether there were any.

    An element that could hold it (it has an article or main element, or most of the plain text) still goes when a good part of
    the text in articles stands outside it: long comments below an article.
    """

    def may_hold_article(node: Node, in_article: bool) -> bool:
        outside = root.in_articles - (node.plain if in_article else node.in_articles)
        return (node.in_articles > 0 or 2 * node.plain > root.plain) and 10 * outside < node.plain

    dropped, todo = False, [(root, False)]
    while todo:
        node, in_article = todo.pop()
        in_article = in_article or node.tag in ARTICLES
        out = {id(c) for c in node.elements if c.marked and not may_hold_article(c, in_article)}
        if out:
            # A space keeps the words on both sides apart.
            node.children = [" " if id(c) in out else c for c in node.children]
            dropped = True
        todo += [(c, in_article) for c in node.elements]
    return dropped


def measure(root: Node) -> list[Node]:
    """Drop marked elements, then set densities.

    Besides its own density, a node has the sum over its own text and its children, and the peak of all paragraphs in it.
    """
    nodes = count(root)
    if drop_marked(root):
        nodes = count(root)
    body = next((n for n in nodes if n.tag == "body"), root)
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        node.density = density(node, share)
        node.own = own_density(node, share)
        node.total = node.own + sum(c.density for c in node.elements)
        node.peak = max([node.own, *(c.peak for c in node.elements)])
    return nodes


def own_density(node: Node, link_share: float) -> float:
    """Density of the text that stands directly in a node, as if it were a paragraph in it."""
    text = Node("p", node)
    text.chars = 0 if node.tag == "a" else sum(len(c.strip()) for c in node.children if isinstance(c, str))
    text.tags = text.link_chars = text.link_tags = 0
    return density(text, link_share)


def density(node: Node, link_share: float) -> float:
    """Characters per tag, scaled by a logarithm that falls as links take up more of the node.

    ``link_share`` is the share of link characters in the whole body.
    """
    if not node.chars:
        return 0.0
    plain, links, tags = max(node.chars - node.link_chars, 1), max(node.link_chars, 1), max(node.tags, 1)
    base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
    scale = math.log(node.chars / links * tags / max(node.link_tags, 1)) if node.link_chars < node.chars else 0.0
    return max(node.chars / tags * scale / max(math.log(max(base, math.e)), 1.0), 0.0)


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below a node, in page order."""
    out, line = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(line)).strip():
            out.append(text)
        line.clear()

    todo: list = [node]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag in BLOCKS:
            end()
            todo += [None, *reversed(item.children)]
        else:
            edge = [" "] if item.tag in ("td", "th") else []
            todo += [*edge, *reversed(item.children), *edge]
    end()
    return out


def mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def running_text(node: Node) -> float:
    """Sum of densities of the text and paragraphs that stand directly in a node."""
    return node.own + sum(c.density for c in node.elements if c.tag not in GROUPS | HEADINGS and not mostly_links(c))


def is_title(node: Node) -> bool:
    """A main heading, or an element with nothing else in it."""
    while node.tag != "h1" and len(node.elements) == 1 and node.elements[0].chars == node.chars:
        node = node.elements[0]
    return node.tag == "h1"


def find_article(nodes: list[Node]) -> Node:
    """The node that holds the article or, if that has several sections, the largest of them."""
    best = max(nodes, key=lambda n: n.total)
    # A short article can have a smaller sum than the node around it and its neighbours: go down to the group with most of the text.
    while not running_text(best):
        largest = max((c for c in best.elements if c.tag in GROUPS), key=lambda c: c.plain, default=None)
        if not largest or 2 * largest.plain <= best.plain:
            break
        # A group with neither blocks nor line breaks is one paragraph among others.
        if not any(c.tag in BLOCKS for c in largest.elements) and largest.children.count(" ") < 2:
            break
        best = largest
    # A box inside an article can have the largest sum: go up to where the paragraphs around it stand.
    node = best
    while node.tag not in ARTICLES and (node := node.parent):
        if running_text(node) >= LIKE_TOTAL * best.total:
            best = node
    return best


def keep_article(best: Node) -> Node:
    """Drop what stands beside the article on every level up to the root, which is returned."""
    in_article, node = False, best
    while node:
        in_article, node = in_article or node.tag in ARTICLES, node.parent
    if not in_article and not mostly_links(best):
        # Groups of links are menus, but a list of them below the text names its sources.
        text = next((i for i, c in enumerate(best.children) if isinstance(c, Node) and c.own and not mostly_links(c)), len(best.children))
        best.children = [
            c for i, c in enumerate(best.children) if isinstance(c, str) or c.tag not in GROUPS or not mostly_links(c) or i > text and c.tag in ("ul", "ol", "dl")
        ]
    weights = [c.peak for c in best.elements] or [best.peak]
    usual = sum(w * w for w in weights) / max(sum(weights), 1.0)
    least, node = best.density, best
    while parent := node.parent:
        least = min(least, node.density)

        def belongs(other: Node) -> bool:
            if other.marked or mostly_links(other) or node.tag in ARTICLES and other.tag != node.tag:
                return False
            if other.density >= LIKE_DENSITY * least and other.total >= LIKE_TOTAL * best.total:
                return True
            # A short section, or a lead without a heading: its paragraphs are like those of the article.
            return other.peak >= usual * (LIKE_DENSITY if any(c.tag in HEADINGS for c in other.elements) else 1)

        kept: list = []
        for child in reversed(parent.children):
            if child is node or isinstance(child, Node) and (
                belongs(child) or is_title(child) or child.tag in HEADINGS and kept and isinstance(kept[-1], Node)
            ):
                kept.append(child)
            elif isinstance(child, Node) and kept and kept[-1] != " ":
                kept.append(" ")
        parent.children, node = kept[::-1], parent
    return node


def main_text(html: str | None) -> str:
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n\n".join(blocks(keep_article(find_article(measure(builder.root)))))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text``."""

    @F.pandas_udf("string")
    def main_text_of(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in column], dtype=object)

    return pages.withColumn("text", main_text_of(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
