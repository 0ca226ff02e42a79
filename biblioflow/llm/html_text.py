"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, less
for characters in links. The subtree whose children's densities add up to
the most is the article; blocks in it that link more than they tell are left
out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from biblioflow.llm.batches import add_columns

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is never part of an article.
NEVER_TEXT = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button",
              "select", "textarea", "iframe", "svg", "canvas", "dialog", "object"}
#: Elements within a line; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
#: Elements that end an open paragraph, and those that end an open one of their own kind.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Words in an element's class, id or role that name page furniture: by what it says, and by where it stands. Layouts
#: name the latter too ("has-sidebar"), around the article.
FURNITURE = [re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:%s)(?:$|[\s_-])" % words, re.I) for words in (
    r"ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|modal|newsletter|notices?|popup|promo\w*|related|replies|respond|"
    r"share|sharing|sponsor\w*|subscribe",
    r"banner|breadcrumbs?|footer|masthead|menu|nav|navbar|navigation|pagination|sidebar|social|toolbar|widget")]
_WORD = re.compile(r"\w+")


class Node:
    """An element with what its subtree holds."""

    __slots__ = ("tag", "parts", "chars", "link_chars", "tags", "link_tags", "words", "titles", "names", "inline", "own_link")

    def __init__(self, tag: str, in_link: bool = False, names: str = "") -> None:
        self.tag, self.parts, self.names = tag, [], names
        self.clear()
        self.inline, self.own_link = tag in INLINE, in_link or tag == "a"

    def clear(self) -> None:
        """Start counting afresh. Words are those outside of links; titles are h1 and main elements."""
        self.chars = self.link_chars = self.link_tags = self.words = 0
        self.tags, self.titles = 1, int(self.tag in ("h1", "main"))


class Tree(HTMLParser):
    """Builds the tree of a page, forgiving missing end tags, without elements that are never text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.body = Node("html")
        self.open = [self.root]
        self.named: list[Node] = []  # elements with a class, id or role
        self.skipped: list[str] = []  # open elements of a part that is left out

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in ENDS_PARAGRAPH:
            self._close("p", {"div", "article", "section", "td", "li", "blockquote", "main", "body"})
        for own in SIBLINGS.get(tag, ()):
            self._close(own, {"ul", "ol", "dl", "table", "select"})
        if tag in NEVER_TEXT or tag == "header" and not any(n.tag in ("article", "main") for n in self.open):
            if tag not in VOID:
                self.skipped.append(tag)
            return
        names = "" if tag in ("html", "body", "article", "main") else " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        node = Node(tag, self.open[-1].own_link, names)
        self.open[-1].parts.append(node)
        if names:
            self.named.append(node)
        if tag == "body":
            self.body = node
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            elif tag in ("body", "html", "article", "main"):
                self.skipped.clear()
                self._close(tag, set())
            return
        self._close(tag, {"td", "th", "table"} if tag in INLINE or tag == "p" else set())

    def _close(self, tag: str, barriers: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in barriers:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.open[-1].parts.append(data)


def measure(root: Node) -> list[Node]:
    """Count characters and tags bottom-up; returns the nodes, children first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(p for p in node.parts if isinstance(p, Node))
    order.reverse()
    for node in order:
        node.clear()
        for part in node.parts:
            if isinstance(part, str):
                n = len(part) - part.count(" ") if part.strip() else 0
                node.chars += n
                if node.own_link:
                    node.link_chars += n
                else:
                    node.words += len(_WORD.findall(part))
            else:
                node.chars += part.chars
                node.link_chars += part.link_chars
                node.tags += part.tags
                node.link_tags += part.link_tags + (part.tag == "a")
                node.words += part.words
                node.titles += part.titles
    return order


def drop_furniture(root: Node, named: list[Node]) -> None:
    """Take out those of the ``named`` elements below ``root`` that are page furniture.

    An element with most of the page's unlinked text stays if it is named for
    its place in the layout, or holds the page's title: then it is a wrapper
    around the article.
    """
    for layout, furniture in enumerate(FURNITURE):
        marked = {id(n) for n in named if furniture.search(n.names)}
        if not marked:
            continue
        measure(root)
        most = (root.chars - root.link_chars) / 2
        stack = [root]
        while stack:
            node = stack.pop()
            node.parts = [p for p in node.parts if isinstance(p, str) or id(p) not in marked
                          or p.chars - p.link_chars > most and (layout or p.titles)]
            stack.extend(p for p in node.parts if isinstance(p, Node))


def lists_links(node: Node) -> bool:
    """True for menus: several links with less than a word of other text for each; in a paragraph, with none at all."""
    return node.link_tags > 1 and node.words < (1 if node.tag == "p" else node.link_tags)


def density(node: Node, body: Node) -> float:
    """Composite text density: characters per tag, damped where links prevail.

    The logarithm's base grows with the share of link text, set against that
    of the whole body, so that menus come out near 0.
    """
    if not node.chars:
        return 0.0
    plain, links = max(1, node.chars - node.link_chars), max(1, node.link_chars)
    base = math.log(node.chars / plain * links + body.link_chars / max(1, body.chars) * node.chars + math.e)
    return node.chars / node.tags * math.log(max(1.0, node.chars / links * node.tags / max(1, node.link_tags)) + 1) / base


def main_node(root: Node, body: Node) -> Node:
    """The node whose children's densities sum to the most, and what belongs with it.

    The threshold is the least density on the path from the body down to that
    node: an ancestor with text of its own in other children that reach it is
    taken instead, so that an article in several sections stays whole.
    """
    order = measure(root)
    dense = {id(n): density(n, body) for n in order}
    parent = {id(p): n for n in order for p in n.parts if isinstance(p, Node)}
    total = {id(n): sum(dense[id(p)] for p in n.parts if isinstance(p, Node) and not p.inline) or dense[id(n)] * (not n.inline) for n in order}
    best = max(reversed(order), key=lambda n: total[id(n)])
    path = [best]
    while id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    if any(n.tag == "article" for n in path):
        return next(n for n in reversed(path) if n.tag == "article")
    threshold = min((dense[id(n)] for n in path if n.tag != "html"), default=0.0)
    for node in path[1:]:
        others = [p for p in node.parts if isinstance(p, Node) and p not in path and not p.inline]
        if node.tag != "html" and any(dense[id(p)] >= threshold and p.chars > p.link_chars * 2 for p in others):
            best = node
    return best


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below a node in page order, white space as one space."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            end()
        elif part.tag == "br":
            line.append(" ")
        elif part.inline:
            stack.extend(reversed(part.parts))
        elif part is node or not lists_links(part):
            end()
            stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by an empty line; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    drop_furniture(tree.root, tree.named)
    return "\n\n".join(blocks(main_node(tree.root, tree.body)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text and n_chars taken from the whole column ``html``.

    A null, empty or textless page gets the empty text. Existing columns with
    the two names are replaced.
    """
    def extractor() -> Callable[[list], list[pa.Array]]:
        def extract(pages: list[str | None]) -> list[pa.Array]:
            texts = [main_text(h) for h in pages]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        return extract

    return add_columns(pages, "html", [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], extractor)
