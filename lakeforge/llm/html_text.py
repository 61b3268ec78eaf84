"""Main text of web pages by scoring the tree of elements.

Every block of running text gives points, for its length and its commas, to
the elements around it: all to its parent, and half as much to each one
further up. An element's points are discounted by the share of its text that
is links. The element with most points is the article; siblings that score
well or hold running text are part of it, and so is what stands between them.
Menus, notices and the like are left out wherever they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea input iframe "
    "object embed svg canvas map audio video dialog menu".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a start tag ends if they are still open, up to the nearest element that holds such ones.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Words in a class, id or role that mark what is no part of an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup "
    "promo promotion related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of names that tell what an element has or lacks, not what it is.
ABOUT = frozenset("has with no without hide show".split())
#: Whole names of elements that hold an article, whatever other names they have.
HOLDERS = frozenset("article content entry main post story".split())
ARTICLE = frozenset({"article", "main"})
SPACE = re.compile(r"\s+")
WORDS = re.compile(r"[^\W_]+")


def is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's names mark it as no part of an article."""
    names = [name.lower() for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
    words = [WORDS.findall(name) for name in names]
    return HOLDERS.isdisjoint(names) and any(w and w[0] not in ABOUT and not MARKS.isdisjoint(w) for w in words)


class Element:
    """An element with its texts and elements in page order.

    ``dropped`` elements are no part of an article; ``marked`` ones aren't
    either, unless they hold one.
    """

    __slots__ = ("children", "dropped", "inside", "links", "marked", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, marked: bool = False):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, marked
        self.inside = parent is not None and (parent.inside or parent.tag in ARTICLE)
        self.children: list[Element | str] = []
        self.points, self.size, self.links = 0.0, 0, 0


class Tree(HTMLParser):
    """Builds the tree; unclosed and stray tags are put right as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open: Counter[str] = Counter()
        self.met: set[str] = set()

    def _close(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        if not any(map(self.open.get, tags)):
            return
        node, ended = self.at, []
        while node.parent is not None and node.tag not in within:
            ended.append(node.tag)
            if node.tag in tags:
                self.at = node.parent
                self.open.subtract(ended)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        marked = (tag not in ("html", "body", *ARTICLE) and is_marked(attrs)) or (tag == "header" and not self.at.inside)
        element = Element(tag, self.at, tag in DROPPED or hidden, marked)
        self.at.children.append(element)
        if tag in ARTICLE and tag not in self.met:  # later ones may be comments or teasers
            self.met.add(tag)
            for holder in above(element):
                holder.marked = False
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag == "html" or tag == "body":
            return
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def measure(root: Element) -> list[Element]:
    """Count each element's text and links, and hand out the points of its blocks."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        node.dropped = node.dropped or node.marked
        if not node.dropped:
            order.append(node)
            stack += [c for c in node.children if isinstance(c, Element)]
    for node in reversed(order):
        commas = own = 0
        for child in node.children:
            if isinstance(child, str):
                length = len(SPACE.sub(" ", child).strip())
                own += length
                commas += child.count(",")
            elif not child.dropped:
                node.size += child.size
                node.links += child.links
                if child.tag not in BLOCKS:
                    own += child.size
        node.size += sum(len(SPACE.sub(" ", c).strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.links = node.size
        holder = node if node.tag == "body" or node.parent is None else node.parent
        if holder is not node:
            holder.points += node.points / 2
        if node.tag in BLOCKS and own:
            holder.points += (1 + commas + min(own / 100, 30)) * (1 - node.links / max(node.size, 1))
    return order


def above(node: Element) -> Iterator[Element]:
    while (node := node.parent) is not None:
        yield node


def score(node: Element) -> float:
    return node.points * (1 - node.links / max(node.size, 1))


def blocks(nodes: list[Element | str]) -> list[str]:
    """Texts of the blocks below the nodes, in page order, white space made one."""
    found, pieces = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(pieces)).strip():
            found.append(text)
        pieces.clear()

    stack: list[Element | str | None] = list(reversed(nodes))
    while stack:
        node = stack.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            pieces.append(node)
        elif node.tag == "br":
            pieces.append(" ")
        elif not node.dropped:
            if node.tag in BLOCKS:
                end()
                stack.append(None)
            stack += reversed(node.children)
    end()
    return found


def main_text(html: str | None) -> str:
    """The article's text, its blocks joined by one space; empty if there is none."""
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    if not tree.rawdata.startswith("<!"):  # a comment that never ends
        tree.close()
    order = measure(tree.root)
    best = max(order, key=score, default=tree.root)
    articles = [n for n in order if n.tag in ARTICLE and n.size]
    if articles and not best.inside and best.tag not in ARTICLE:
        best = max(articles, key=score)
    while best.inside and best.tag not in ARTICLE:
        best = best.parent
    if best.parent is None or best.tag in ("body", *ARTICLE):
        return " ".join(blocks([best]))
    enough = max(10.0, 0.2 * score(best))

    def belongs(node: Element | str) -> bool:
        if isinstance(node, str):
            return bool(node.strip())
        running = node.size > 80 and node.links < 0.25 * node.size
        return node is best or (not node.dropped and (node.tag in ("h1", "h2", "h3") or score(node) >= enough or running))

    siblings = best.parent.children
    part = [i for i, node in enumerate(siblings) if belongs(node)]
    between = siblings[part[0] : part[-1] + 1]
    return " ".join(blocks([n for n in between if isinstance(n, str) or belongs(n) or n.links < 0.25 * n.size]))


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every whole page as a string column.

    A null or empty page, or one without running text, gives an empty text. A
    column already named ``into`` is replaced; repeated rows get equal texts.
    """

    def texts(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s) for s in sources], dtype=object)

    return pages.withColumn(into, F.pandas_udf(texts, "string")(F.col(html)))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
