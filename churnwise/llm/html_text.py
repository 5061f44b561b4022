"""Main text of web pages by composite text density.

For every DOM node, the density of its text is the number of its characters per tag,
lowered where much of the text is links. The node whose children have the largest density
sum holds the article, or its largest part. The least density on the path between that node and
the body is the threshold: other parts that reach it belong to the article too, and sparse ones,
such as menus or share bars, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import ship_code

# A comment, a tag (its quoted attributes may hold ">"; an unpaired quote counts as a letter),
# or a declaration.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+(?=>)|[^<>]*+)>|<[!?][^>]*>""", re.S)
# Deeper elements become siblings, as in browsers, so that time stays in line with page length.
MAX_DEPTH = 512
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never the page's text, and those that hold text around the article.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
APART = frozenset(
    "nav aside footer form button select option menu dialog svg canvas object audio video head label".split()
)
BLOCK = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr html li "
    "main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open element of the first kind ends when one of the second kind starts.
ENDED_BY = {
    "p": BLOCK,
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr", "tbody", "tfoot", "thead"}),
    "td": frozenset({"td", "th", "tr"}),
    "th": frozenset({"td", "th", "tr"}),
    "option": frozenset({"option"}),
}
# Words in class, id or role that name notices, adverts, comments and page furniture; those of
# the second pattern may also name parts of an article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|cookies?|consent|disqus|menu|modal|nav\w*|newsletter|"
    r"notices?|notification|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
PAGE_ENDS = re.compile(r"(?:^|[\s_-])(?:banner|header|footer|masthead)(?=$|[\s_-])", re.I)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Node:
    """An element with its children and texts in page order, and its counts."""

    __slots__ = ("tag", "apart", "content", "chars", "tags", "link_chars", "link_tags", "density", "density_sum", "parent", "depth", "in_article")

    def __init__(self, tag: str, parent: Node | None, apart: bool = False) -> None:
        self.tag, self.parent, self.apart = tag, parent, apart
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.content: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


def parse(page: str) -> Node:
    """The page's element tree; unclosed and stray tags are tolerated."""
    root = Node("html", None)
    node, place = root, 0
    for match in iter(lambda: TOKEN.search(page, place), None):
        if match.start() > place:
            node.content.append(html.unescape(page[place : match.start()]))
        place = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            at = node
            while at is not root and at.tag != name:
                # A block's end closes inline elements inside, but an inline end closes no block.
                at = root if at.tag in BLOCK and name not in BLOCK else at.parent
            node = at.parent if at is not root else node
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
        elif name in VOID:
            node.content.append(" " if name == "br" else Node(name, node))
        elif name not in ("html", "body"):
            if name in BLOCK:
                open_block = node
                while open_block is not root and open_block.tag not in BLOCK:
                    open_block = open_block.parent
                if name in ENDED_BY.get(open_block.tag, ()):
                    node = open_block.parent
            child = Node(name, node, not_text(name, match[3], node.in_article))
            node.content.append(child)
            if not match[3].endswith("/") and child.depth < MAX_DEPTH:
                node = child
    if place < len(page):
        node.content.append(html.unescape(page[place:]))
    return root


def not_text(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the page's article."""
    if name in ("article", "main"):
        return False
    if name in APART or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    labels = " ".join(a or b or c for a, b, c in LABEL.findall(attributes))
    return bool(FURNITURE.search(labels) or HIDDEN.search(attributes) or (not in_article and PAGE_ENDS.search(labels)))


def in_order(root: Node) -> list[Node]:
    """All nodes that are not apart, parents before children."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [c for c in reversed(node.content) if isinstance(c, Node) and not c.apart]
    return found


def weigh(root: Node) -> list[Node]:
    """Fill in counts, composite text density and density sum of every node."""
    nodes = in_order(root)
    for node in reversed(nodes):
        node.chars = sum(len(c.strip()) for c in node.content if isinstance(c, str))
        children = [c for c in node.content if isinstance(c, Node) and not c.apart]
        node.chars += sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    body_links, body_chars = root.link_chars, max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + body_links * node.chars / body_chars + math.e)
            ratio = node.chars * max(node.tags, 1) / (max(node.link_chars, 1) * max(node.link_tags, 1))
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base), 1.0)
    for node in nodes:
        node.density_sum = sum(c.density for c in node.content if isinstance(c, Node) and not c.apart)
    return nodes


def text_of(node: Node, least_density: float) -> str:
    """The node's text: a line pair between blocks, one space for white space inside one.

    Parts that are mostly links and sparser than `least_density` are left out.
    """
    blocks: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif not item.apart and not (item is not node and item.density < least_density and 2 * item.link_chars > item.chars and item.tag in BLOCK):
            edge: list[Node | str | None] = [None] if item.tag in BLOCK else []
            waiting += [*edge, *reversed(item.content), *edge]
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n\n".join(line for line in lines if line)


def dense_parts(nodes: list[Node], least_density: float) -> list[Node]:
    """The outermost parts that reach `least_density`, and the headings above them, in page order.

    `nodes` has parents before children. From the root down through dense nodes, the block with
    the largest density sum in each is a part, and so is a block with dense text of its own.
    """
    peaks: dict[Node, Node] = {}
    for node in reversed(nodes):
        below = [peaks[c] for c in node.content if c in peaks]
        if below or node.tag in BLOCK or node.parent is None:
            peaks[node] = max([node, *below], key=lambda n: n.density_sum)
    reached: set[Node] = set()
    dense: set[Node] = set()
    for node in nodes:
        if node.chars and node.density >= least_density and (node.parent is None or node.parent in reached):
            reached.add(node)
            own = sum(len(c.strip()) for c in node.content if isinstance(c, str))
            dense.add(node if own * math.log(max(own, 1)) >= max(least_density, 1.0) else peaks.get(node, node))

    inside: set[Node] = set()
    for node in nodes:
        if node.parent in inside or node.parent in dense:
            inside.add(node)
    # A heading belongs to a part that follows it in the same container.
    kept, holders = [], set()
    for node in reversed(nodes):
        if node in inside:
            continue
        around = node.parent
        if node in dense:
            kept.append(node)
            while around is not None and around not in holders:
                holders.add(around)
                around = around.parent
        elif node.tag in HEADINGS and node.chars:
            while around is not None and around.chars == node.chars:
                around = around.parent
            if around in holders:
                kept.append(node)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """The article of an HTML page as plain text; empty if the page is null or has no text."""
    root = parse(page or "")
    nodes = weigh(root)
    best = max(nodes, key=lambda n: n.density_sum)
    if best.density_sum == 0:
        best = root
    # The article element around the densest children, if there is one, is the whole article.
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    article = next((n for n in path if n.tag in ("article", "main")), None)
    least = min((n.density for n in path if n.chars), default=0.0)
    parts = [article] if article else dense_parts(nodes, least)
    return "\n\n".join(filter(None, (text_of(part, least) for part in parts)))


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """`pages` with the main text of the whole `html`; a null page has an empty text."""
    ship_code(__name__)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn(column, extract(F.col("html")))
