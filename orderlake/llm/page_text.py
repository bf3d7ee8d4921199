"""Main text of web pages by wrapper induction.

Pages of a host come from one template. Each page is aligned with several others of its host by simple
tree matching. A block whose text is the same on most of them is template, whatever it is called; one
whose text varies is a slot for content. Page furniture that varies too (menus, adverts, forms,
comments) is known by its elements and by the usual names of their classes.

Pages meet in groups of a host, of bounded size, so one shuffle brings a page to those it is compared
with, and a host with a large share of all pages is spread over many tasks.
"""

from __future__ import annotations

import html as markup
import re
import zlib
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import stored

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
RAW = {name: re.compile(rf"</{name}\b[^>]*>|\Z", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements that need no end tag: the start of one of these ends an open one, up to the element that holds them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"},
}
LISTS = frozenset("ul ol menu dl select table".split())
FURNITURE = frozenset("head nav header footer aside form button select dialog menu".split())
# A class or id names furniture if it consists of these words, alone or with the plain ones.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice alert comment comments disqus replies "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related newsletter subscribe popup modal".split()
)
PLAIN_WORDS = frozenset("area articles bar block bottom box buttons container left links list page posts right section site slot top widget wrap wrapper".split())

GROUP_PAGES = 64
PARTNERS = 5
BROADCAST_HOSTS = 200_000
# Two pages are copies, and say nothing about their template, if more than this share of both is the same.
COPY_SHARE = 0.8


@dataclass(eq=False)
class Node:
    """An element that holds blocks, or a block of text (without children)."""

    tag: str
    text: str = ""
    main: bool = False
    children: list[Node] = field(default_factory=list)


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and in_main):
        return True
    if not attributes.strip() or tag in ("html", "body", "main"):
        return False
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in given or re.search(r"display\s*:\s*none", given.get("style", "")):
        return True
    names = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower().split()
    parts = [set(re.split("[-_]+", name)) - {""} for name in names]
    return any(words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLAIN_WORDS for words in parts)


def parsed(page: str | None) -> Node:
    """The page's blocks in a tree of the elements around them, without furniture."""
    root = Node("page")
    # Open elements, innermost last, each with the node that takes its blocks, or None within furniture.
    opened: list[tuple[str, Node | None]] = [("", root)]
    text: list[str] = []
    at, page = 0, page or ""

    def finish() -> None:
        words = " ".join(markup.unescape("".join(text)).split())
        text.clear()
        tag, node = opened[-1]
        if words and node is not None:
            node.children.append(Node(tag, words, node.main))

    def close(tags: set[str], bounds: frozenset[str]) -> None:
        """Close the outermost open one of ``tags`` within the innermost of ``bounds``."""
        last = None
        for i in range(len(opened) - 1, 0, -1):
            if opened[i][0] in bounds:
                break
            if opened[i][0] in tags:
                last = i
        if last is not None:
            del opened[last:]

    while found := TAG.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        end, tag = bool(found[1]), found[2].lower()
        if tag in RAW:
            at = at if end else RAW[tag].search(page, at).end()
        elif tag in EMPTY:
            text.append(" ")
        elif tag not in INLINE:
            finish()
            if end:
                match = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag), None)
                if match is not None:
                    del opened[match:]
                continue
            if opened[-1][0] == "p":
                opened.pop()
            if tag in ENDED_BY:
                close(ENDED_BY[tag], LISTS)
            holder = opened[-1][1]
            if holder is not None:
                if _is_furniture(tag, found[3], holder.main):
                    holder = None
                else:
                    holder.children.append(Node(tag, main=holder.main or tag in ("article", "main")))
                    holder = holder.children[-1]
            opened.append((tag, holder))
    text.append(page[at:])
    finish()
    return root


def blocks(root: Node) -> list[Node]:
    """Blocks of text in page order: those in an article or main element, or if there are none, all."""
    found, left = [], [root]
    while left:
        node = left.pop()
        if node.text:
            found.append(node)
        left += reversed(node.children)
    return [b for b in found if b.main] or found


def _within(root: Node, chosen: set[Node]) -> dict[Node, list[Node]]:
    """For each node above a chosen block, its children that are or hold one."""
    order, left = [], [root]
    while left:
        order.append(left.pop())
        left += order[-1].children
    kept: dict[Node, list[Node]] = {}
    for node in reversed(order):
        if inner := [c for c in node.children if c in chosen or c in kept]:
            kept[node] = inner
    return kept


def aligned(a: Node, b: Node, constant: set[tuple[str, str]]) -> list[Node]:
    """Simple tree matching: the blocks of ``a`` in the largest match, in order, of two pages' equal blocks.

    Elements match if their names do. Only blocks in ``constant`` (element and text) can be equal, so
    branches without one are left out. Deep pages need no deep calls.
    """
    first, second = (_within(x, {n for n in blocks(x) if (n.tag, n.text) in constant}) for x in (a, b))

    def match(x: Node, y: Node) -> Generator[tuple[Node, Node], list[Node], list[Node]]:
        rows, columns = first.get(x, []), second.get(y, [])
        weights, inner = np.zeros((len(rows), len(columns)), np.int32), {}
        for i, r in enumerate(rows):
            for j, c in enumerate(columns):
                if r.tag == c.tag and r.text == c.text:
                    inner[i, j] = [r] if r.text else (yield r, c)
                    weights[i, j] = len(inner[i, j])
        best = np.zeros((len(rows) + 1, len(columns) + 1), np.int32)
        for i, row in enumerate(weights):
            best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + row))
        found, i, j = [], len(rows), len(columns)
        while i and j:
            if best[i, j] == best[i - 1, j]:
                i -= 1
            elif best[i, j] == best[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found += inner[i, j]
        return found

    waiting, result = [match(a, b)], None
    while waiting:
        try:
            waiting.append(match(*waiting[-1].send(result)))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _texts_of_group(pages: list[str]) -> dict[str, str]:
    """Main text of each distinct page of a group, without what it shares with most of its partners."""
    # An order that has nothing to do with what the pages say, and is the same in every run.
    distinct = sorted(set(pages), key=lambda page: (zlib.crc32(page.encode()), page))
    trees = [parsed(page) for page in distinct]
    lines = [blocks(tree) for tree in trees]
    known = [{(b.tag, b.text) for b in found} for found in lines]
    sizes = [sum(len(text) for _, text in found) for found in known]
    texts = {}
    for i, page in enumerate(distinct):
        votes, partners = Counter(), 0
        for step in range(1, len(distinct)):
            if partners == PARTNERS:
                break
            j = (i + step) % len(distinct)
            constant = known[i] & known[j]
            if sum(len(text) for _, text in constant) > COPY_SHARE * max(sizes[i], sizes[j]):
                continue
            equal = aligned(trees[i], trees[j], constant) if constant else []
            # Pages that say the same in other places have another template.
            if equal or not constant:
                partners += 1
                votes.update(equal)
        texts[page] = " ".join(b.text for b in lines[i] if 2 * votes[b] <= partners)
    return texts


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for _, group in groupby(rows, key=lambda row: row[:2]):
        ids, urls, pages = zip(*((page_id, url, page or "") for _, _, page_id, url, page in group))
        texts = _texts_of_group(list(pages))
        yield pd.DataFrame({"page_id": pd.array(ids, "Int64"), "url": urls, "text": [texts[page] for page in pages]})


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block is one space, and blocks are
    joined by one space. A null page and one without content have an empty text. Pages without a host in
    their url, and hosts with one page, are read without a template. An empty table gives no rows.
    """
    name = F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn("host", F.when(name != "", name))
    # Hosts with several groups. They are sent to all tasks if there are few enough, which spares the pages a shuffle.
    counts = given.where("host is not null").groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
    large = stored(counts.where("groups > 1"))
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)
    # A page without a host is a group of its own.
    spread = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    group = F.when(F.col("host").isNull(), F.xxhash64("page_id", "url", "html")).otherwise(spread)
    grouped = given.join(large, "host", "left").select("host", group.alias("group"), "page_id", "url", "html")
    return (
        grouped.repartition("host", "group")
        .sortWithinPartitions("host", "group")
        .mapInPandas(_extracted, "page_id long, url string, text string")
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page of ``pages``, with its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
