"""Main text of web pages by composite text density.

Each node of a page's tree has a density: characters for each tag below it, scaled
down as more of those characters stand in links. Articles are dense and menus,
footers and link lists are not. A node's density sum adds up its children's, so it
peaks at the node that holds the article's paragraphs together. The least density on the
path from the body to that node is the threshold for what belongs to the page's text.
An ``article`` element only widens that choice, and words in a class or id only decide
about text that is less dense than the text around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storelift.session import ship_package
from storelift.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that can hold a text of several paragraphs.
CONTAINERS = BLOCKS - HEADINGS - frozenset("caption hr p pre summary".split())
# Never text of the page.
HIDDEN = frozenset("button canvas datalist iframe input noscript object option script select style svg template textarea title".split())
# Not part of the main text, whatever their density, unless they enclose it.
SKIPPED = HIDDEN | frozenset("aside dialog footer form menu nav".split())
# Words in a class or id that mark page furniture and readers' comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Those of them that name controls. Controls hold no prose, so prose under such a word is not what the word says (market-share).
CONTROLS = frozenset(
    "breadcrumb breadcrumbs login menu modal nav navbar navigation pagination popup share sharing signup social subscribe toolbar widget".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# An opening tag ends open elements of these kinds, up to the nearest enclosing one of the second set.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}


class Node:
    """An element: its tag, children (elements and strings), and counts over everything below it."""

    __slots__ = ("tag", "parent", "children", "skipped", "control", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, control: bool = False):
        self.tag, self.parent, self.children, self.skipped, self.control = tag, parent, [], skipped, control
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


def furniture_kind(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether only a word for controls says so."""
    if tag in SKIPPED:
        return True, False
    if tag in ("html", "body", "article", "main"):
        return False, False
    words = set()
    for name, value in attributes:
        value = (value or "").lower()
        if name in ("class", "id"):
            words.update(value.replace("-", " ").replace("_", " ").split())
        if name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True, False
    words &= FURNITURE
    return bool(words), bool(words) and words <= CONTROLS


class PageTree(HTMLParser):
    """Build the tree of a page, closing what real pages leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self.end_open(("p",), ("article", "body", "div", "li", "main", "section", "td", "table", "blockquote"))
        if tag in CLOSES:
            self.end_open(*CLOSES[tag])
        node = Node(tag, self.open, *furniture_kind(tag, attrs))
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "head", "body"):
            self.end_open((tag,), ())

    def handle_data(self, data):
        self.open.children.append(data)

    def end_open(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close the nearest open element of these tags, unless one of ``within`` stands in between."""
        node = self.open
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self.open = node.parent
                return
            node = node.parent


def open_wrappers(root: Node) -> None:
    """Don't skip furniture that encloses the page's text, such as a form around the whole page.

    That is furniture around a ``main`` element. Without an ``article`` or ``main``
    outside furniture, it is also the element with the most text, if it has more than
    all that stands outside furniture, and its tag can enclose a page, as a footer can't.
    Text counts for the innermost furniture around it, without links, and twice within an
    article.
    """
    weights: dict[Node, int] = {root: 0}
    wrapped, outside = [], False
    stack = [(root, root, 1)]
    while stack:
        node, owner, weight = stack.pop()
        if node.tag in HIDDEN or node.tag == "a":
            continue
        if node.skipped:
            owner = node
        if node.tag in ("article", "main"):
            weight = 2
            outside |= owner is root
            if node.tag == "main":
                wrapped.append(node)
        for child in node.children:
            if isinstance(child, Node):
                stack.append((child, owner, weight))
            else:
                weights[owner] = weights.get(owner, 0) + weight * len(child.strip())
    if not wrapped and not outside:
        wrapped.append(max((node for node in weights if node.tag not in SKIPPED or node.tag == "form"), key=weights.get))
    for node in wrapped:
        while node is not None:
            node.skipped = False
            node = node.parent


def plain_densities(root: Node) -> dict[Node, float]:
    """Characters outside links for each tag below every element of a subtree, furniture included."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.tag != "a":
            stack.extend(child for child in node.children if isinstance(child, Node) and child.tag not in HIDDEN)
    counts: dict[Node, tuple[int, int]] = {}
    for node in reversed(nodes):
        inside = [counts[child] for child in node.children if child in counts]
        own = sum(len(child.strip()) for child in node.children if isinstance(child, str))
        counts[node] = (0, 0) if node.tag == "a" else (own + sum(x[0] for x in inside), len(inside) + sum(x[1] for x in inside))
    return {node: chars / max(tags, 1) for node, (chars, tags) in counts.items()}


def keep_prose(article: Node) -> None:
    """Don't skip controls inside an article whose text is as dense as the article's."""
    controls, stack = [], [article]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, Node) and (not child.skipped or child.control):
                stack.append(child)
                if child.skipped:
                    controls.append(child)
    if controls:
        densities = plain_densities(article)
        for node in controls:
            node.skipped = densities.get(node, 0) < densities[article]


def parse_page(html: str) -> Node:
    tree = PageTree()
    tree.feed(html)
    tree.close()
    open_wrappers(tree.root)
    stack = [tree.root]
    while stack:
        node = stack.pop()
        if node.tag in ("article", "main"):
            keep_prose(node)
        else:
            stack.extend(child for child in node.children if isinstance(child, Node) and not child.skipped)
    return tree.root


def in_order(root: Node) -> list[Node]:
    """All elements, parents before children, without recursion (pages can nest thousands deep)."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(child for child in reversed(node.children) if isinstance(child, Node) and not child.skipped)
    return nodes


def measure(root: Node) -> list[Node]:
    """Set the counts, densities and density sums of all elements that can hold text."""
    nodes = in_order(root)
    for node in reversed(nodes):
        inside = [child for child in node.children if isinstance(child, Node) and not child.skipped]
        node.chars = sum(len(child.strip()) for child in node.children if isinstance(child, str)) + sum(x.chars for x in inside)
        node.tags = len(inside) + sum(x.tags for x in inside)
        linked = node.tag == "a"
        node.link_chars = node.chars if linked else sum(x.link_chars for x in inside)
        node.link_tags = node.tags + 1 if linked else sum(x.link_tags for x in inside)
    ratio = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            # Links in the text raise the base of the logarithm, and so lower the density.
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + ratio * node.chars + math.e)
            share = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(1 + share) / max(base, 1.0)
        node.density_sum = sum(x.density for x in node.children if isinstance(x, Node) and not x.skipped)
    return nodes


def find_article(root: Node) -> Node:
    """The subtree that holds the main text.

    It starts as the container with the greatest density sum, and grows to the
    enclosing element while everything beside it, headings aside, is as dense as the
    least dense element on its path to the body. Inside an ``article`` it grows up to
    that element, without the lists of links beside it, and not beyond. A page without
    containers is its own article.
    """
    best = max((node for node in measure(root) if node.tag in CONTAINERS), key=lambda node: (node.density_sum, node.chars))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    stated = next((i for i, node in enumerate(path) if node.tag == "article"), None)
    for i, node in enumerate(path[1:], 1):
        beside = [x for x in node.children if isinstance(x, Node) and not x.skipped and x is not best and x.chars and x.tag not in HEADINGS]
        if stated is not None:
            if i > stated:
                break
            for x in beside:
                x.skipped = x.tag in CONTAINERS and 2 * x.link_chars > x.chars
        elif best.tag == "main" or any(x.density < threshold for x in beside) and not any(isinstance(x, str) and x.strip() for x in node.children):
            break
        best = node
    keep_prose(best)
    return best


def block_texts(article: Node) -> list[str]:
    """The text of each block below a node in page order, with white space runs as one space."""
    blocks, current = [], []
    stack: list[Node | str | None] = [article]

    def end_block():
        if text := " ".join("".join(current).split()):
            blocks.append(text)
        current.clear()

    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            current.append(item)
        elif item.tag == "br":
            current.append(" ")
        elif not item.skipped:
            if item.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks joined by one space; empty for a null or empty page."""
    return " ".join(block_texts(find_article(parse_page(html)))) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row's ``html``: page_id, url, text and n_chars.

    Null and empty pages give an empty text. Rows are kept as they come, repeated
    ones too; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
