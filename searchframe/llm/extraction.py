"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node with two states, article text or not. Its tag, its class and
id words, its length and its share of link text speak for one state or the other; potentials between
parent and child say how often the two agree. Sum-product messages, first from the leaves up and then
from the root down, give each node its exact marginal probability given the whole page. The text of the
nodes that are more likely article than not is the result.

All potentials are learned by counting over labelled pages. Parsing and messages take time linear in
the page, without recursion, so very long or deeply nested pages are handled whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.labelled_pages import labelled_pages
from searchframe.llm.tables import read_table

#: Elements that start a block of text of their own.
BLOCKS = frozenset("""html body address article aside blockquote button center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol option p pre section select
summary table tbody td textarea tfoot th thead tr ul""".split())
#: Elements whose content is never page text nor markup, each skipped up to its end tag.
RAW = frozenset("script style noscript title iframe".split())
#: Elements whose content is not page text. Those without an end tag hide nothing, and none outlasts its block.
HIDDEN = frozenset("template object svg math canvas audio video".split())
DRAWINGS = frozenset(["svg", "math"])  # a block inside ends them
#: Elements that an opening tag of the key ends, when one is open in the same box.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOXES = frozenset("ul ol dl table select div section article main body".split())
#: A comment, a tag with its name and attributes, or a declaration. Quotes hold a value only after an equals sign, and
#: only when the value ends where one can end; otherwise they are stray. A tag without its bracket ends at the next tag.
#: Every character is looked at a bounded number of times, however broken the page is.
MARKUP = re.compile(r"""<(?:!--(?:.*?-->|.*)|(/?)([A-Za-z][^\s/<>]*)((?:=\s*+(?:"[^"]*"|'[^']*')(?=[\s/>])|=|[^<>=]++)*+)>?|[!?/][^>]*>?)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
MOST_NESTED = 100  # deeper hidden elements are hidden by those around them
SMOOTHING = 0.5
LEAST_SEEN = 5


@dataclass
class Node:
    """A block element, with the text that is directly its own in ``PageTree.texts``."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    main: bool = False
    chars: int = 0
    link_chars: int = 0


class PageTree:
    """The block elements of a page, parents before children, and its text in page order."""

    def __init__(self, html: str):
        self.nodes = [Node("page", -1)]
        self.texts: list[tuple[int, list[str]]] = []
        self.open = [0]
        self.fresh = True
        self.hidden: list[tuple[str, int]] = []  # open hidden elements and how many blocks were open around them
        last_ends: dict[str, int] = {}
        linked, at = False, 0
        while found := MARKUP.search(html, at):
            self.add_text(html[at:found.start()], linked)
            at, name = found.end(), (found[2] or "").lower()
            if name in BLOCKS:
                linked, self.fresh = False, True
                self.close_block(name) if found[1] else self.open_block(name, found[3])
            elif name == "a":
                linked = not found[1]
            elif name == "br":
                self.add_text(" ", linked)
            elif name in RAW and not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            elif name in HIDDEN and found[1]:
                self.hidden = self.hidden[:max((i for i, (n, _) in enumerate(self.hidden) if n == name), default=len(self.hidden))]
            elif name in HIDDEN and not found[3].endswith("/"):
                if name not in last_ends:
                    last_ends[name] = max((m.start() for m in re.finditer(f"</{name}", html, re.IGNORECASE)), default=-1)
                if last_ends[name] > at and len(self.hidden) < MOST_NESTED:
                    self.hidden.append((name, len(self.open)))
        self.add_text(html[at:], linked)
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].chars += node.chars
            self.nodes[node.parent].link_chars += node.link_chars

    def open_block(self, tag: str, attributes: str) -> None:
        if self.hidden and self.hidden[-1][0] in DRAWINGS:
            self.hidden = []
        if self.nodes[self.open[-1]].tag == "p":
            self.open.pop()
        for at in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[at]].tag
            if name in ENDS.get(tag, ()):
                del self.open[at:]
                break
            if name in BOXES:
                break
        if tag == "hr":
            return
        names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
        self.nodes.append(Node(tag, self.open[-1], tuple(re.findall("[a-z]+", names)), "data-main" in attributes))
        self.open.append(len(self.nodes) - 1)

    def close_block(self, tag: str) -> None:
        """Close the innermost open block of this kind; any heading's end closes any heading."""
        kinds = HEADINGS if tag in HEADINGS else {tag}
        for at in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[at]].tag in kinds:
                del self.open[at:]
                break
        while self.hidden and self.hidden[-1][1] > len(self.open):
            self.hidden.pop()

    def add_text(self, text: str, linked: bool) -> None:
        if not text or self.hidden or self.fresh and text.isspace():
            return
        here = self.open[-1]
        if self.fresh:
            self.texts.append((here, []))
            self.fresh = False
        self.texts[-1][1].append(unescape(text) if "&" in text else text)
        self.nodes[here].chars += len(text)
        self.nodes[here].link_chars += len(text) * linked


def evidence(node: Node) -> list[str]:
    """What a node shows of its state."""
    size = min(node.chars.bit_length(), 12)
    linked = 4 * node.link_chars // node.chars if node.chars else 0
    return [f"tag {node.tag}", f"size {size // 2}", f"linked {linked}", *(f"name {n}" for n in sorted(set(node.names)))]


class PageModel:
    """Log potentials counted from labelled pages."""

    def __init__(self, pages: list[str]):
        states, seen, pairs = Counter(), Counter(), Counter()
        for page in pages:
            nodes = PageTree(page).nodes
            for node in nodes[1:]:
                states[node.main] += 1
                seen.update((e, node.main) for e in evidence(node))
                for tag in ("", node.tag):
                    pairs[tag, nodes[node.parent].main, node.main] += 1
        self.shows = {}
        for e in {e for e, _ in seen}:
            if seen[e, True] + seen[e, False] >= LEAST_SEEN:
                yes, no = ((seen[e, s] + SMOOTHING) / (states[s] + 2 * SMOOTHING) for s in (True, False))
                self.shows[e] = log(yes / no)
        self.follows = {tag: self._transitions(pairs, tag) for tag in {t for t, _, _ in pairs}}

    def _transitions(self, pairs: Counter, tag: str) -> tuple[float, float, float, float]:
        """How often a child with this tag is other text or article, under other text and under article.

        Counts over all tags stand in where a tag is rare.
        """
        found = []
        for parent in (False, True):
            every = pairs["", parent, False] + pairs["", parent, True]
            seen = pairs[tag, parent, False] + pairs[tag, parent, True] + 1.0
            found += [(pairs[tag, parent, child] + (pairs["", parent, child] + SMOOTHING) / (every + 2 * SMOOTHING)) / seen
                      for child in (False, True)]
        return tuple(found)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each node being article text, given the whole page.

        Messages are odds of article against other text, kept between e^-30 and e^30.
        """
        steps = [self.follows.get(n.tag, self.follows[""]) for n in nodes]
        up = [sum(self.shows.get(e, 0.0) for e in evidence(n)) for n in nodes]
        up[0] = 0.0
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            odds = exp(max(-30.0, min(30.0, up[i])))
            oo, oa, ao, aa = steps[i]
            sent[i] = log((ao + aa * odds) / (oo + oa * odds))
            up[nodes[i].parent] += sent[i]
        belief = up[:]
        belief[0] -= 30.0  # the page as a whole is not article text
        for i in range(1, len(nodes)):
            odds = exp(max(-30.0, min(30.0, belief[nodes[i].parent] - sent[i])))
            oo, oa, ao, aa = steps[i]
            belief[i] += log((oa + aa * odds) / (oo + ao * odds))
        return [1 / (1 + exp(-max(-30.0, min(30.0, b)))) for b in belief]

    def main_text(self, html: str | None) -> str:
        """The article's blocks in page order, one a line, each with single spaces."""
        tree = PageTree(html or "")
        if not tree.texts:
            return ""
        likely = self.marginals(tree.nodes)
        blocks = (" ".join("".join(parts).split()) for at, parts in tree.texts if likely[at] > 0.5)
        return "\n".join(b for b in blocks if b)


def extract_text(html: str | Column, spark: SparkSession, pages: list[str] | None = None) -> Column:
    """The main text of each page, by a model trained on ``pages`` (the module's own by default)."""
    model = spark.sparkContext.broadcast(PageModel(pages or labelled_pages()))

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.value.main_text(h) for h in batch], dtype=object)

    return of(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``: page_id, url, text and n_chars. Null pages have empty texts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_text("html", spark).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
