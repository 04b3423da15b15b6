"""Main-text extraction from web pages by wrapper induction.

Pages of one host share a template.  A page's DOM tree is aligned with trees of other
pages of its host by simple tree matching, which finds the largest set of node pairs
that keeps parents and order.  Text that is the same in aligned nodes belongs to the
template; text that varies fills a content slot.  Slots in page furniture, such as
menus or adverts, aren't content either.  An article element is taken for the content,
unless the slots outside it say more.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.session import work_path

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*)(?:>|$)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay inside the line of text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr img".split())
#: Elements, and words in class, id or role, that hold page furniture and not the article.
FURNITURE = frozenset("nav header footer aside form menu dialog button head".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|"
    r"cookies|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|"
    r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Children that make an element with varying text a content slot; elements closed by a new block.
PARAGRAPHS = frozenset("# p h1 h2 h3 h4 h5 h6 blockquote pre".split())
CLOSED_BY = {"p": frozenset("p div ul ol li table h1 h2 h3 h4 h5 h6 section article blockquote pre footer".split()),
             "li": frozenset(["li"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
             "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
#: Elements nested deeper become siblings, as in browsers.
DEEPEST = 400


class Node:
    """An element or, with tag "#", a run of text."""

    __slots__ = ("tag", "children", "text", "furniture", "constant")

    def __init__(self, tag: str, text: str = "", furniture: bool = False):
        self.tag, self.text, self.furniture = tag, text, furniture
        self.children: list[Node] = []
        self.constant = False


def parse(page: str | None) -> Node:
    """The tree of a page; open elements are closed as browsers do it, markup without content is left out."""
    root = Node("body")
    path, end = [root], 0
    page = page or ""
    for token in TOKEN.finditer(page):
        if token.start() > end:
            path[-1].children.append(Node("#", html.unescape(page[end:token.start()])))
        end = token.end()
        closing, name = token.group(2), token.group(3)
        if not name:
            continue
        name = name.lower()
        if closing:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == name:
                    del path[depth:]
                    break
            continue
        if len(path) > 1 and name in CLOSED_BY.get(path[-1].tag, ()):
            path.pop()
        names = " ".join(n.strip("\"'") for n in NAMES.findall(token.group(4)))
        node = Node(name, furniture=name in FURNITURE or bool(names and FURNITURE_NAMES.search(names)))
        path[-1].children.append(node)
        if name not in VOID and not token.group(4).endswith("/"):
            if len(path) > DEEPEST:
                node = Node(name)
                node.children = path[-1].children
            path.append(node)
    if end < len(page):
        path[-1].children.append(Node("#", html.unescape(page[end:])))
    return root


def clear(node: Node) -> None:
    """Empty page furniture, so that it is neither aligned nor read."""
    for child in node.children:
        if child.furniture:
            child.children = []
        else:
            clear(child)


@lru_cache(maxsize=256)
def example(page: str | None) -> Node:
    """The tree of a page that others are aligned with."""
    root = parse(page)
    clear(root)
    return root


def match(a: Node, b: Node, pairs: list[tuple[Node, Node]]) -> int:
    """Simple tree matching: size of the largest alignment; ``pairs`` gets the aligned text nodes."""
    if a.tag != b.tag:
        return 0
    if a.tag == "#":
        pairs.append((a, b))
        return 1
    n, m = len(a.children), len(b.children)
    if not n or not m:
        return 1
    size = [[0] * (m + 1) for _ in range(n + 1)]
    found: dict[tuple[int, int], tuple[int, list]] = {}
    for i, x in enumerate(a.children):
        row, above = size[i + 1], size[i]
        for j, y in enumerate(b.children):
            value = 0
            if x.tag == y.tag:
                inner: list[tuple[Node, Node]] = []
                value = match(x, y, inner)
                found[i, j] = value, inner
            row[j + 1] = max(above[j] + value, above[j + 1], row[j])
    i, j = n, m
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.extend(found[i, j][1])
    return size[n][m] + 1


def texts(node: Node) -> list[Node]:
    """All text nodes with more than white space, in page order."""
    if node.tag == "#":
        return [node] if node.text.strip() else []
    return [t for child in node.children for t in texts(child)]


def slots(node: Node) -> tuple[list[Node], list[Node]]:
    """Article elements, and the other elements with varying text right in them."""
    if node.furniture or node.tag == "#":
        return [], []
    if node.tag in ("article", "main"):
        return [node], []
    own = [t for child in node.children if child.tag in PARAGRAPHS for t in texts(child)]
    if any(not t.constant for t in own):
        # An article beside such text counts on its own.
        articles = [a for child in node.children for a in slots(child)[0]]
        return articles, [node]
    found = [slots(child) for child in node.children]
    return [a for articles, _ in found for a in articles], [o for _, others in found for o in others]


def words(node: Node, out: list[str], skip: list[Node]) -> None:
    """Append the text below a node but for those to skip, with a space where a block begins or ends."""
    if node.tag == "#":
        out.append(node.text)
    elif not node.furniture and not any(node is other for other in skip):
        edge = "" if node.tag in INLINE else " "
        out.append(edge)
        for child in node.children:
            words(child, out, skip)
        out.append(edge)


def joined(nodes: list[Node], skip: list[Node]) -> str:
    out: list[str] = []
    for node in nodes:
        words(node, out, skip)
        out.append(" ")
    return " ".join("".join(out).split())


def extract(page: str | None, examples: list[str | None]) -> str:
    """Main text of a page, given other pages of its host.

    A text is template if at least half of the pages that it is aligned with have the same
    one, so an odd page among them does no harm.  An article element is content as a whole.
    If the varying text outside articles is longer than they are, they are mere teasers and
    that text is the content.
    """
    root = parse(page)
    clear(root)
    same: dict[int, list[int]] = {}
    for other in [example(e) for e in examples if e and e != page]:
        pairs: list[tuple[Node, Node]] = []
        match(root, other, pairs)
        for own, aligned in pairs:
            same.setdefault(id(own), []).append(own.text.strip() == aligned.text.strip())
    for node in texts(root):
        seen = same.get(id(node), [])
        node.constant = 2 * sum(seen) >= max(1, len(seen))
    articles, others = slots(root)
    whole, rest = joined(articles, []), joined(others, articles)
    return rest if len(rest) > len(whole) else whole


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (empty if none) and n_chars.

    Each host gives up to three example pages that all its pages are aligned with: short
    ones, but no stubs of less than a quarter of its median length.  A null page counts as
    empty; pages without a url form one host.  Repeated rows stay.  What is joined to the
    pages is written first: Spark then knows its size, so it broadcasts it if it is small,
    or else splits the join of a host with very many pages.
    """
    spark, target = pages.sparkSession, work_path(pages.sparkSession, "page-examples")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    full = rows.where(F.length("html") > 0)
    usual = written(full.groupBy("host").agg((F.percentile_approx(F.length("html"), 0.5) / 4).alias("least")), "lengths")
    short = F.struct(F.length("html").alias("n"), "page_id", "html")
    part = F.pmod(F.xxhash64("page_id"), F.lit(3))
    examples = full.join(usual, "host").where(F.length("html") >= F.col("least")).groupBy("host").agg(
        *[F.min(F.when(part == k, short)).getField("html").alias(f"example{k}") for k in range(3)])
    examples = written(examples, "pages")

    @F.pandas_udf("string")
    def text(page: pd.Series, first: pd.Series, second: pd.Series, third: pd.Series) -> pd.Series:
        return pd.Series([extract(p, own) for p, *own in zip(page, first, second, third)], dtype=object)

    return rows.join(examples, "host", "left").select(
        "page_id", "url", text("html", "example0", "example1", "example2").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
