"""Extract the main text of web pages with wrappers learned for each host.

Pages of one host are made from the same template. One page of each host is
the reference, and every page's DOM tree is aligned to it by simple tree
matching. Texts that a node repeats over the different pages of the host are
template, and so are nodes outside of articles whose text is mostly links; the
rest is content. Copies of a page count once. Parts that are never content, such as menus, forms and comments, are
known by their tags or by whole names in their class or id, unless they enclose
the article itself.

Runs of siblings with the same tag and class, such as paragraphs or list
items, are one node for the alignment, so trees stay small for long pages.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tables import saved

#: A node's text is template if this share of the host's different pages repeat it, and so many pages have the node.
CONSTANT_SHARE = 0.8
CONSTANT_PAGES = 5
#: A node is a menu if links make up this share of its text over all pages of the host.
LINK_SHARE = 0.6
#: Wrappers of up to this many hosts are broadcast to the pages.
BROADCAST_HOSTS = 20_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NUMBERS = re.compile(r"[-_]*[0-9]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Opening one of these closes an open element of the tags behind it.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_NEVER_CONTENT = frozenset("head title nav aside footer button dialog menu".split())
_NEVER_NAMED = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT = frozenset(("article", "main"))


@dataclass
class Page:
    """The nodes of a page in document order, and its texts."""

    parents: list[int] = field(default_factory=lambda: [-1])
    keys: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, int, bool, str]] = field(default_factory=list)  #: node, block, within a link, text

    def by_node(self) -> dict[int, tuple[str, int, int]]:
        """Each node's own text, its length and the length of its links."""
        found: dict[int, list] = defaultdict(lambda: [[], 0, 0])
        for node, _, linked, text in self.texts:
            own = found[node]
            own[0].append(text)
            own[1] += len(text)
            own[2] += len(text) * linked
        return {node: (" ".join("".join(t).split()), n, links) for node, (t, n, links) in found.items()}


def parse(source: str) -> Page:
    """Read HTML as browsers do where end tags are missing or misplaced, as far as texts need it."""
    page = Page()
    last_child: dict[int, int] = {}
    stack: list[tuple[str, int]] = [("", 0)]
    block, links = 0, 0
    for match in _TOKEN.finditer(source):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            page.texts.append((stack[-1][1], block, links > 0, html.unescape(text)))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            page.texts.append((stack[-1][1], block, False, " "))
        if tag not in _INLINE:
            block += 1
        if tag in _VOID:
            continue
        if closing:
            ends = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            # An inline end tag does not close the blocks around it.
            if ends is not None and not (tag in _INLINE and any(t not in _INLINE for t, _ in stack[ends + 1 :])):
                links -= sum(t == "a" for t, _ in stack[ends:])
                del stack[ends:]
            continue
        closes = _CLOSES.get(tag, () if tag in _INLINE else ("p",))
        ends = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in closes or stack[i][0] in ("ul", "ol", "table", "article", "section", "div")), None)
        if ends is not None and stack[ends][0] in closes:
            links -= sum(t == "a" for t, _ in stack[ends:])
            del stack[ends:]
        if tag in _INLINE:  # inline elements belong to the node around them
            stack.append((tag, stack[-1][1]))
            links += tag == "a"
            continue
        parent = stack[-1][1]
        names = " ".join(sorted({n for m in _NAMES.finditer(attributes) for n in _NUMBERS.sub("", (m[1] or m[2] or m[3] or "").lower()).split()}))
        key = f"{tag} {names}".rstrip()
        node = last_child.get(parent)
        if node is None or page.keys[node] != key:
            node = len(page.keys)
            page.parents.append(parent)
            page.keys.append(key)
            last_child[parent] = node
        stack.append((tag, node))
    return page


@lru_cache(maxsize=4096)
def match_trees(parents: tuple[int, ...], keys: tuple[str, ...], of_parents: tuple[int, ...], of_keys: tuple[str, ...]) -> dict[int, int]:
    """Simple tree matching: the nodes of the first tree that have a partner in the second.

    Partners have equal keys and matched parents, and siblings keep their
    order; the matching has as many pairs as possible.
    """

    def children(p: tuple[int, ...]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in p]
        for node, parent in enumerate(p[1:], 1):
            out[parent].append(node)
        return out

    first, second = children(parents), children(of_parents)
    best: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    # Children have higher numbers than their parents, so going down from the last node needs no recursion.
    by_key: dict[str, list[int]] = defaultdict(list)
    for node, key in enumerate(of_keys):
        by_key[key].append(node)
    for a in range(len(keys) - 1, -1, -1):
        for b in by_key.get(keys[a], ()):
            rows, columns = first[a], second[b]
            size = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
            for i, x in enumerate(rows):
                for j, y in enumerate(columns):
                    size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + best.get((x, y), (0,))[0])
            pairs, i, j = [], len(rows), len(columns)
            while i and j:
                if size[i][j] == size[i - 1][j]:
                    i -= 1
                elif size[i][j] == size[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((rows[i], columns[j]))
            best[a, b] = 1 + size[-1][-1], pairs
    found, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        found[a] = b
        todo += best[a, b][1]
    return found


def _aligned(page: Page, wrapper: dict) -> dict[int, int]:
    return match_trees(tuple(page.parents), tuple(page.keys), tuple(wrapper["parents"]), tuple(wrapper["keys"]))


@lru_cache(maxsize=1024)
def _wrapper(text: str) -> dict:
    return json.loads(text)


def _enclosing(page: Page) -> list[bool]:
    """Whether each node encloses ``article`` or ``main`` or, on pages without these, most of the text."""
    marked = [key.split(" ")[0] in _CONTENT for key in page.keys]
    holds, size = [False] * len(marked), [0] * len(marked)
    for node, _, _, text in page.texts:
        size[node] += len(text.strip())
    for node in range(len(marked) - 1, 0, -1):
        parent = page.parents[node]
        holds[parent] |= holds[node] or marked[node]
        size[parent] += size[node]
    return holds if any(marked) else [2 * n > size[0] for n in size]


def main_text(source: str, wrapper: dict | None = None) -> str:
    """The main text of a page: its blocks in page order, one a line.

    ``wrapper`` has the reference's tree, its ``constant`` texts by node and the
    numbers of its ``menus``. Only a node's own text is left out for them. White space within a block becomes one space; empty blocks are left out.
    """
    page = parse(source)
    constant, menus = (wrapper["constant"], set(wrapper["menus"])) if wrapper else ({}, set())
    partner = _aligned(page, wrapper) if constant or menus else {}
    dropped, content = [False], [False]
    enclosing = _enclosing(page)
    for node in range(1, len(page.keys)):
        tag, *names = page.keys[node].split(" ")
        within = content[page.parents[node]]
        named = (tag == "form" or not _NEVER_NAMED.isdisjoint(names)) and not enclosing[node]
        named = named or (tag == "header" and not within)
        out = dropped[page.parents[node]] or tag in _NEVER_CONTENT or named
        dropped.append(out)
        content.append(not out and (within or tag in _CONTENT))
    for node, (own, _, _) in page.by_node().items() if partner else ():
        known = partner.get(node)
        if (own and constant.get(str(known)) == own) or (known in menus and not content[node]):
            dropped[node], content[node] = True, False
    blocks: dict[int, list[str]] = defaultdict(list)
    only = any(content[node] and text.strip() for node, _, _, text in page.texts)
    for node, block, _, text in page.texts:
        if not dropped[node] and (content[node] or not only):
            blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for _, parts in sorted(blocks.items()))
    return "\n".join(line for line in lines if line)


def _attach(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    if wrappers.count() <= BROADCAST_HOSTS:
        wrappers = F.broadcast(wrappers)
    return pages.join(wrappers, "host", "left")


def references(pages: DataFrame) -> DataFrame:
    """Each ``host`` with the tree and the texts of its reference page, as JSON."""
    chosen = pages.where(F.col("html").isNotNull()).groupBy("host").agg(F.min_by("html", F.struct(F.xxhash64("html"), "html")).alias("html"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for source in batch["html"]:
                page = parse(source)
                texts = {node: text for node, (text, _, _) in page.by_node().items()}
                made.append(json.dumps({"parents": page.parents, "keys": page.keys, "texts": texts}))
            yield pd.DataFrame({"host": batch["host"], "wrapper": made})

    return chosen.mapInPandas(run, "host string, wrapper string")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Each ``host`` with its ``wrapper``: the reference's tree, its constant texts and its menus.

    All pages of a host are aligned and counted, pages with equal texts once.
    Pages without a host have no wrapper.
    """
    known = saved(references(pages))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, source, text in zip(batch["host"], batch["html"], batch["wrapper"], strict=True):
                page, wrapper = parse(source), _wrapper(text)
                partner, own = _aligned(page, wrapper), page.by_node()
                digest = hashlib.blake2b("\n".join(t for t, _, _ in own.values()).encode("utf-8", "replace"), digest_size=16).digest()
                found = [(partner[k], t == wrapper["texts"].get(str(partner[k])), n, links) for k, (t, n, links) in own.items() if t and k in partner]
                rows.append((host, digest, *([int(f[i]) for f in found] for i in range(4))))
            yield pd.DataFrame(rows, columns=["host", "page", *names])

    names = ["node", "same", "size", "links"]
    rows = _attach(pages.where(F.col("html").isNotNull()).select("host", "html"), known).where(F.col("wrapper").isNotNull())
    aligned = rows.mapInPandas(align, "host string, page binary, " + ", ".join(f"{c} array<int>" for c in names))
    different = aligned.groupBy("host", "page").agg(F.min(F.struct(*names)).alias("of"))
    each = different.select("host", F.inline(F.arrays_zip(*[F.col(f"of.{c}").alias(c) for c in names]))).toDF("host", *names)
    counted = each.groupBy("host", "node").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names[1:]])
    constant = (F.col("n") >= CONSTANT_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("n"))
    menu = F.col("links") > LINK_SHARE * F.col("size")
    # These lists hold nodes of one page.
    template = counted.groupBy("host").agg(*[F.collect_list(F.when(c, F.col("node"))).alias(n) for n, c in (("_same", constant), ("menus", menu))])
    tree = F.from_json("wrapper", "parents array<int>, keys array<string>, texts map<string,string>")
    both = known.join(template, "host", "left").select("host", tree.alias("tree"), *[F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in ("_same", "menus")])
    texts = F.map_filter("tree.texts", lambda node, _: F.array_contains("_same", node.cast("int")))
    return both.select("host", F.to_json(F.struct("tree.parents", "tree.keys", texts.alias("constant"), "menus")).alias("wrapper"))


def extract(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text; empty for null and empty pages. Other columns stay."""

    @F.pandas_udf("string")
    def run(sources: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([main_text(s or "", _wrapper(w) if w else None) for s, w in zip(sources, found, strict=True)])

    return _attach(pages, wrappers).withColumn("text", run("html", "wrapper")).drop("html", "wrapper")
