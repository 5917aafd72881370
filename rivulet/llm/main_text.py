"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of the text is links.
An article is the element whose children have the highest densities in sum. Menus, adverts and
the like are set aside by their tags and class names first, so a long comment section or a
dense advert cannot outweigh a short article. The least density on the way from the article up
to the body is the threshold for taking in blocks that stand beside it.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import map_rows, read_documents, spread_scan, whole_text

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title noscript iframe template xmp".split())
#: Elements that never hold article text.
ASIDE = set("""head script style noscript template iframe svg math object canvas audio video map nav footer
aside form button select textarea input label fieldset dialog menu title""".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span
strike strong sub sup time tt u var wbr img br""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag of the key ends open elements of these names, up to the nearest container.
ENDS = ({k: {"p"} for k in """address article aside blockquote details div dl fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()}
        | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}})
HOLDS = set("""article aside blockquote body div dl fieldset footer form header html main nav ol section table td th
ul""".split())
#: Words in class names, ids and roles of page furniture.
FURNITURE = set("""ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment
comments commentlist consent cookie cookies copyright disclaimer discussion disqus footer gdpr header
masthead menu modal nav navbar navigation navigationbar newsletter notice notices notification pagination popup
popular promo promoted promotion recommended related replies reply respond search share sharing sidebar signup
skip social sponsor sponsored sponsors subscribe subscription tags toolbar topbar widget complementary
contentinfo alert warning""".split())


class Node:
    """An element with its totals: characters, characters in links, tags and link tags."""

    __slots__ = ("tag", "parent", "parts", "aside", "chars", "linked", "tags", "links", "density", "main")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.parts: list[Node | str] = []
        self.chars = self.linked = self.tags = self.links = 0
        self.density, self.main = 0.0, False


def is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element is set aside by its tag or its names."""
    if tag in ASIDE:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for m in NAMED.finditer(attributes):
        names = re.split(r"[\s_-]+|(?<=[a-z])(?=[A-Z])", m[1] or m[2] or m[3] or "")
        if any(n.lower() in FURNITURE for n in names):
            return True
    return bool(HIDDEN.search(attributes))


def parse(page: str) -> Node:
    """A tree of elements and texts, tolerant of tags that are never closed or opened."""
    root = at = Node("html", None)
    last, search = 0, MARKUP.search
    while m := search(page, last):
        if m.start() > last:
            at.parts.append(page[last:m.start()])
        last, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            node = at
            while node.parent and node.tag != tag:
                if node.tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead"):
                    node = root
                    break
                node = node.parent
            if node.parent:
                at = node.parent
            continue
        if tag in ("html", "body") and at is root:
            at.aside = False
            continue
        if ends := ENDS.get(tag):
            node = at
            while node.parent and node.tag not in HOLDS | ends:
                node = node.parent
            while node.parent and node.tag in ends:
                at = node = node.parent
        child = Node(tag, at, is_furniture(tag, m[3]))
        at.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, last)
            last = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            at = child
    at.parts.append(page[last:])
    return root


def in_order(root: Node) -> list[Node]:
    """All elements that are not set aside, parents before children. A named element that
    holds the article itself or the page's heading is not furniture."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.aside]
    return found


def restore_wrappers(root: Node) -> None:
    """Keep elements that are furniture by name only but wrap an <article> or <main>."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag in ("article", "main"):
            up = node.parent
            while up and up.tag not in ASIDE:
                up.aside, up = False, up.parent
        stack += [x for x in node.parts if isinstance(x, Node) and x.tag not in ASIDE
                  and not (node.aside and x.tag == "article")]


def densities(root: Node) -> list[Node]:
    """Fill in the totals and densities from the leaves up."""
    nodes = in_order(root)
    for node in reversed(nodes):
        for x in node.parts:
            if isinstance(x, str):
                node.chars += len(x.strip())
            elif not x.aside:
                node.chars, node.linked = node.chars + x.chars, node.linked + x.linked
                node.tags, node.links = node.tags + x.tags + 1, node.links + x.links + (x.tag == "a")
        if node.tag == "a":
            node.linked = node.chars
    whole = root.linked / max(1, root.chars)
    for node in nodes:
        c, link, tags, links = node.chars, node.linked, max(1, node.tags), max(1, node.links)
        if c:
            base = math.log(c / max(1, c - link) * link + whole * c + math.e)
            adjusted = math.log(max(1.0, c / max(1, link) * tags / links)) / math.log(max(base, 1.1)) if link else 1.0
            node.density = c / tags * min(1.0, adjusted)
    return nodes


def blocks_of(node: Node, out: list[str], open_text: list[str]) -> None:
    """Append the blocks of text below ``node``; a depth-first walk without recursion."""
    def close() -> None:
        if open_text:
            text = " ".join(html.unescape("".join(open_text)).split())
            open_text.clear()
            if text:
                out.append(text)

    stack: list[Node | str | None] = [node]
    while stack:
        x = stack.pop()
        if x is None:
            close()
        elif isinstance(x, str):
            open_text.append(x)
        elif x.tag == "br":
            open_text.append(" ")
        elif not x.aside:
            if x.tag not in INLINE:
                close()
                stack.append(None)
            stack += reversed(x.parts)
    close()


def density_sum(node: Node) -> float:
    """The densities of an element's children in sum, with its own text."""
    return (sum(x.density for x in node.parts if isinstance(x, Node) and not x.aside)
            + sum(len(x.strip()) for x in node.parts if isinstance(x, str)) * (node.tag not in INLINE))


def dense_parts(node: Node, child: Node, threshold: float) -> list[Node | str]:
    """The parts of ``node`` that belong to the article in ``child``: headings, and blocks and
    runs of text whose density sum reaches ``threshold``."""
    if child.tag in INLINE:
        return node.parts
    kept: list[Node | str] = []
    run: list[Node | str] = []
    for x in [*node.parts, child]:
        if isinstance(x, str) or x.tag in INLINE:
            run.append(x)
            continue
        if sum(len(t.strip()) if isinstance(t, str) else (t.chars - t.linked) * (not t.aside) for t in run) >= threshold:
            kept += run
        run = []
        if x is child or not x.aside and (x.tag in HEADINGS or density_sum(x) >= threshold):
            kept.append(x)
    return kept[:-1]


def main_text(page: str) -> str:
    """The article of a page: one line per block, white space collapsed, no markup.

    Pages without text give the empty text.
    """
    root = parse(page)
    restore_wrappers(root)
    nodes = densities(root)
    if not root.chars:
        return ""
    path = [max(nodes, key=density_sum)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # An element marked as the article is taken whole; text beside it has to be dense.
    marked = [k for k, n in enumerate(path) if n.tag == "article"][-1:] or [k for k, n in enumerate(path) if n.tag == "main"]
    inside = marked[0] if marked else 0
    for child, node in zip(path[inside:], path[inside + 1:]):
        node.parts = dense_parts(node, child, threshold)
    out: list[str] = []
    blocks_of(root, out, [])
    return "\n".join(out)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to ``pages``.

    Null pages give the empty text, repeated rows are kept, and a column of ``pages`` named
    ``text`` is replaced.
    """
    plain = pages.select(*[c for c in pages.columns if c.lower() != "text"])

    def make():
        def work(rows: list[dict]) -> list[dict]:
            for row in rows:
                row["text"] = main_text(row.pop(column) or "")
            return rows

        return work

    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema if f.name != column),
                     "text string"])
    return map_rows(plain, make, ddl, rows_at_once=64)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    pages = read_documents(spark, tables, "pages").select("page_id", "url", whole_text("html").alias("html"))
    return extract_main_text(spread_scan(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
