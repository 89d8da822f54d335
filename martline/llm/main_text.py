"""Main text of web pages by composite text density.

A page is read into a tree. Every node has a density: its characters per tag,
lowered the more of its text stands in links. The main text is the subtree
whose child blocks' densities have the largest sum, among nodes at least as
dense as the least dense node on the path from the body to the first such one.
Parts that serve the page rather than the article (menus, notices, forms,
comments) are left out of it by their element or their class and id names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes count only after an equals sign. A tag that never closes takes the rest of the page with it.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>?"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|$)""", re.S)
#: Elements whose content is not markup, and ends only with their own end tag.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in
       ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that continue a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: An element of the key ends open elements of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main nav ol p pre section table ul".split())
#: Where the search for an element to end stops.
FENCES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

DROPPED = set("nav footer aside form button dialog menu head".split())
#: Class and id names of parts that are not the article, and words that such names may also hold.
SERVICE = set("ad ads advert adverts advertisement banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
              "breadcrumbs sidebar footer header masthead comment comments replies disqus share sharing related recommended "
              "newsletter subscribe cookie cookies consent notice popup modal widget pagination pager login toolbar".split())
PLACES = set("site page top bottom left right primary secondary global area section box block container wrapper wrap "
             "inner outer list bar links buttons icons social reader user post posts".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACE = re.compile(r"\s+")


def is_service(names: str) -> bool:
    """Whether one of the `names` (class names, say) says in all its words that a part is not the article.

    `site-footer` does; `with-sidebar` describes a part that stands beside one.
    """
    return any(words & SERVICE and words <= SERVICE | PLACES
               for words in (set(re.split("[-_]+", name.strip("-_"))) for name in names.lower().split()))


class Node:
    """An element: its parts are strings and nodes in page order."""

    __slots__ = ("name", "parts", "service", "named", "main", "chars", "tags", "link_chars", "link_tags", "density", "inner",
                 "holder")

    def __init__(self, name: str, service: bool = False, named: bool = False):
        self.name, self.parts, self.holder = name, [], None
        #: Whether its element, or only its class or id, says that it is not the article.
        self.service, self.named = service, named


def parse(html: str) -> Node:
    """The page as a tree. Missing end tags are supplied; unknown markup is skipped."""
    root = Node("html")
    stack, at, is_open = [root], 0, Counter()

    def end(first: int) -> None:
        is_open.subtract(node.name for node in stack[first:])
        del stack[first:]

    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].parts.append(html[at : found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if is_open[name] > 0:
                end(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            continue
        if name in RAW:
            closing = RAW[name].search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if name in ("html", "body", "head"):
            if name == "body":
                end(1)
            if name == "head":
                stack.append(Node(name, service=True))
                is_open[name] += 1
                stack[0].parts.append(stack[-1])
            continue
        ended, fences = ENDS.get(name, set()), FENCES.get(name, ())
        if name in ENDS_PARAGRAPH:
            ended = ended | {"p"}
        if any(is_open[x] > 0 for x in ended):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in fences:
                    break
                if stack[k].name in ended:
                    end(k)
                    break
        names = NAMES.findall(found[3]) if "=" in found[3] else ()
        service = name in DROPPED or name == "header" and not (is_open["article"] > 0 or is_open["main"] > 0)
        node = Node(name, service, any(is_service(x.strip("\"'")) for x in names))
        stack[-1].parts.append(node)
        if name not in VOID and not found[3].endswith("/"):
            stack.append(node)
            is_open[name] += 1
    stack[-1].parts.append(html[at:])
    return root


def in_order(root: Node) -> list[Node]:
    """Every node after the node that holds it."""
    nodes = [root]
    for node in nodes:
        for part in node.parts:
            if isinstance(part, Node):
                part.holder = node
                nodes.append(part)
    return nodes


def mark_service_parts(nodes: list[Node], by_name: bool) -> None:
    """Extend `service` to parts named so, if `by_name`, unless they hold the page's main element, and to all in them."""
    for node in reversed(nodes):
        node.main = node.name == "main" or any(isinstance(x, Node) and x.main for x in node.parts)
    for node in nodes:
        node.service |= by_name and node.named and not node.main or bool(node.holder and node.holder.service)


def densest(nodes: list[Node]) -> Node:
    """The node whose child blocks have the largest sum of densities; `nodes` begin with the root."""
    root = nodes[0]
    for node in reversed(nodes):
        node.chars = sum(len(SPACE.sub(" ", x).strip()) for x in node.parts if isinstance(x, str))
        children = [x for x in node.parts if isinstance(x, Node)]
        node.tags = len(children) + sum(x.tags for x in children)
        node.chars += sum(x.chars for x in children)
        link = node.name == "a"
        node.link_chars = node.chars if link else sum(x.link_chars for x in children)
        node.link_tags = node.tags + 1 if link else sum(x.link_tags for x in children)
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.service or not node.chars:
            node.density = 0.0
            continue
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars * node.link_chars / plain + share * node.chars + math.e)
        odds = node.chars / max(node.link_chars, 1) * (max(node.tags, 1) / max(node.link_tags, 1))
        node.density = node.chars / max(node.tags, 1) * math.log(max(odds, 1.0) + 1e-9, max(base, 1.1))
    for node in reversed(nodes):
        node.inner = sum(x.density for x in node.parts if isinstance(x, Node) and x.name not in INLINE)
    best = max(nodes, key=lambda n: n.inner)
    # The least density between the body and that node is what any better node must have.
    path, floor = best, best.density
    while path.holder:
        path = path.holder
        floor = min(floor, path.density)
    return max((n for n in nodes if n.density >= floor and not n.service), key=lambda n: n.inner, default=root)


def blocks(node: Node) -> list[str]:
    """The text of each block below `node`, without its service parts."""
    found, line = [], []

    def close() -> None:
        text = SPACE.sub(" ", unescape("".join(line))).strip()
        line.clear()
        if text:
            found.append(text)

    pending: list[Node | str | None] = [node]
    while pending:
        part = pending.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif part is node or not part.service:
            block = part.name not in INLINE
            if block:
                close()
                pending.append(None)
            pending.extend(reversed(part.parts))
    close()
    return found


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none.

    Class and id names do not count on pages where they leave no text.
    """
    for by_name in (True, False) if html else ():
        nodes = in_order(parse(html))
        mark_service_parts(nodes, by_name)
        if text := " ".join(blocks(densest(nodes))):
            return text
    return ""


def extract_main_text(pages: DataFrame, html_col: str = "html", id_cols: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every row of `pages`: the id columns, text and n_chars (code points).

    A NULL or empty page has an empty text. Every row gives a row, repeated or
    not; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(len(id_cols))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(id_cols)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*id_cols, "text", "n_chars"])

    schema = T.StructType([*(T.StructField(c, pages.schema[c].dataType) for c in id_cols),
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select(*id_cols, F.col(html_col)).mapInArrow(extract, schema)
