"""Main text of web pages, by a style tree per site.

The pages of a host are merged into one tree: a node is an element's path of
tags, classes and ids, and holds what its branch said on each page. The
importance of a node rises with the entropy of its contents, from 0 if all
pages say the same there (a site's furniture) to 1 if every page says
something else; a node seen on few pages counts as important. Pages of a host
with the same text count once, so copies do not make their text furniture.
Presentation speaks too: menus, footers, forms, adverts and the like, known by
tag, role or class, have no importance whatever they say, unless they enclose
the page's article. Branches of low importance are cut from each page. If a
page marks its article, only that is read, and the article itself is never cut
for being the same on many pages.

The text keeps page order. Character references are decoded, white space
inside a block becomes one space, and blocks are joined by one space.

Null and empty pages have no text. Broken markup is read as browsers do in
simple cases: open elements end with their parent, stray end tags are ignored.
Pages without a host share one tree. Extra columns are ignored.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import ship_library, stage_table

# Below this importance a branch is cut; as many pages as PRIOR count for a new node.
LEAST_IMPORTANCE = 0.2
PRIOR = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_DIGITS = re.compile(r"\d+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose branches are nodes of the style tree.
BRANCHES = frozenset("article aside blockquote details div dl figure footer form header main nav ol section table "
                     "ul".split())
ARTICLES = frozenset(("article", "main"))
FURNITURE_TAGS = frozenset("aside button footer form head iframe nav select".split())
#: Never furniture, whatever their class says.
FRAMES = frozenset("html body main article".split())
#: Furniture even if it holds an article: teasers are marked as articles too.
FIRM = frozenset("aside button footer head iframe nav select".split())
#: A form around one of these is a form around the page.
PAGE_PARTS = frozenset("body main header nav footer h1".split())
HEAD_CONTENT = frozenset("base link meta".split())
#: Classes, ids and roles that mark what is not the article.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


@dataclass(eq=False)
class Element:
    """An open element, with the furniture that it is in or is itself (``around``)."""

    tag: str
    path: str
    article: bool
    around: tuple[Element, ...] = ()
    holds_page: bool = False


@dataclass
class Block:
    """A run of text, the branches around it (innermost last) and whether it lies in an article."""

    branches: tuple[str, ...]
    article: bool
    parts: list[str] = field(default_factory=list)
    around: list[tuple[Element, ...]] = field(default_factory=list)  # the furniture around each part


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page that are not furniture, in page order."""
    articles: list[tuple[Element, ...]] = []
    found = list(_all_blocks(page, articles))
    # The article is the one in the least furniture; what encloses it is none.
    enclosing = min(([e for e in around if not e.holds_page] for around in articles
                     if all(e.tag not in FIRM for e in around)), key=len, default=[])
    for block in found:
        block.parts = [part for part, around in zip(block.parts, block.around)
                       if all(e.holds_page or e in enclosing for e in around)]
        if block.parts:
            yield block


def _all_blocks(page: str, articles: list[tuple[Element, ...]]) -> Iterator[Block]:
    """All blocks of a page; the furniture around each article is added to ``articles``."""
    stack = [Element("", "", False)]
    block, place = None, 0

    def text(until: int) -> None:
        nonlocal block
        if place < until:
            if block is None:
                inside = tuple(e.path for e in stack if e.tag in BRANCHES)
                block = Block(inside, stack[-1].article)
            block.parts.append(markup.unescape(page[place:until]))
            block.around.append(stack[-1].around)

    for token in _TOKEN.finditer(page):
        text(token.start())
        place = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br" and block is not None:
            block.parts.append(" ")
            block.around.append(stack[-1].around)
        if tag not in INLINE and tag != "br" and block is not None:
            yield block
            block = None
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in HEAD_CONTENT:  # anything else ends an open head
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "head":
                    del stack[depth:]
        if tag not in EMPTY:
            if tag not in INLINE:  # a new block ends an open paragraph
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == "p":
                        del stack[depth:]
                    if stack[-1].tag in BRANCHES:
                        break
            if tag in PAGE_PARTS:
                for element in stack[-1].around:
                    element.holds_page |= element.tag == "form"
            stack.append(_element(tag, token[4], stack[-1]))
            if tag in ARTICLES:
                articles.append(stack[-1].around)
    text(len(page))
    if block is not None:
        yield block


def _element(tag: str, attributes: str, parent: Element) -> Element:
    words = []
    if "=" in attributes:
        for _, *values in _ATTRIBUTE.findall(attributes):
            words += "".join(values).lower().split()
    furniture = tag not in FRAMES and (tag in FURNITURE_TAGS or not FURNITURE_WORDS.isdisjoint(words) or (
        tag == "header" and not parent.article))
    path = parent.path
    if tag in BRANCHES:
        path += ">" + ".".join([tag, *(_DIGITS.sub("0", word) for word in sorted(words))])
    element = Element(tag, path, parent.article or tag in ARTICLES, parent.around)
    if furniture:
        element.around += (element,)
    return element


def _clean(block: Block) -> str:
    return " ".join("".join(block.parts).split())


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _branch_contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for host, page in zip(frame["host"], frame["html"]):
            said, whole = defaultdict(list), []
            for block in blocks(page or ""):
                if content := _clean(block):
                    whole.append(content)
                    for path in block.branches:
                        said[path].append(content)
            whole = _digest("\n".join(whole))
            rows += [(host, whole, _digest(path), _digest("\n".join(parts))) for path, parts in said.items()
                     if not path.rpartition(">")[2].startswith(("article", "main"))]
        yield pd.DataFrame(rows, columns=["host", "page", "path", "content"])


def main_text(page: str, cut: set[int]) -> str:
    """The text of a page without the branches in ``cut`` (digests of their paths)."""
    found = list(blocks(page))
    marked = any(block.article for block in found)
    around = {path for block in found if block.article for path in block.branches
              if not any(f">{tag}" in path for tag in ARTICLES)}
    texts = []
    for block in found:
        if block.article == marked and not any(_digest(p) in cut for p in block.branches if p not in around):
            texts.append(_clean(block))
    return " ".join(filter(None, texts))


def low_branches(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """(host, cut): the branches of each site's tree whose importance is low."""
    ship_library(pages.sparkSession)
    said = pages.select(F.col(host).alias("host"), F.col(html).alias("html")).mapInPandas(
        _branch_contents, "host string, page long, path long, content long").distinct()
    counts = said.groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    nodes = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.expr("n * ln(n)")).alias("alike"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("alike") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    importance = (F.col("pages") * entropy + PRIOR) / (F.col("pages") + PRIOR)
    return nodes.where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("cut"))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The key, url and main text (``text``) of every page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
    # Written out, so that its size is known before the join: pages are only moved if the list is long.
    cut = stage_table(low_branches(rows), "site-furniture")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page or "", set() if low is None else set(low))
                     for page, low in zip(frame["html"], frame["cut"])]
            yield pd.DataFrame({key: frame["key"], "url": frame["url"], "text": texts})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(cut, "host", "left").select("key", "url", "html", "cut").mapInPandas(
        run, f"`{key}` {kind}, url string, text string")


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every crawled page and its length in code points."""
    found = extract(spark.read.parquet(f"{base}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
