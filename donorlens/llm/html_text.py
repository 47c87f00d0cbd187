"""Main text of web pages by minimum cut.

A page is a row of text blocks. Scores from tags, class names, links and length say how likely each is
content or boilerplate and become capacities to two terminals; neighbours in page order and in the DOM
hold together by smoothness edges. The minimum cut then separates content from boilerplate as a whole."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from donorlens.llm.rows import mapped
from donorlens.llm.words import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*))>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("script style title textarea noscript template iframe svg math object select head".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Opening one ends an open one of the same group, up to the list or table around it.
SIBLINGS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th", {"table"}), "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"}), "option": ("option", {"select"})}
BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog fieldset".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Parts of class names and ids.
BOILERPLATE_NAMES = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus dropdown footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice notification pager pagination paywall popup promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dd dt figcaption".split())

#: Weights of the scores; positive speaks for content.
IN_BOILERPLATE, IN_CONTENT, NAMED_CONTENT, TEXT_TAG, LINKED, PRIOR = -10.0, 4.0, 1.5, 1.0, -5.0, -1.0
#: Capacities between neighbours in page order and between neighbours under one parent.
ADJACENT, SAME_PARENT = 0.3, 0.6


@dataclass
class Element:
    tag: str
    parent: Element | None
    score: float = 0.0
    boilerplate: bool = False
    content: bool = False


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _element(tag: str, attributes: str, parent: Element | None) -> Element:
    """An element with what it and those around it say about its text."""
    out = Element(tag, parent, parent.score if parent else 0.0, bool(parent and parent.boilerplate), bool(parent and parent.content))
    if tag in CONTENT_TAGS:
        out.content = True
    if tag in BOILERPLATE_TAGS or tag == "header" and not out.content:
        out.boilerplate = True
    if attributes and tag not in INLINE and tag not in ("html", "body"):
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        names = {p.lower() for key in ("class", "id") for p in NAME_PART.findall(found.get(key, ""))}
        if tag not in CONTENT_TAGS and names & BOILERPLATE_NAMES and not (names & CONTENT_NAMES and names & {"nav", "sidebar"}):
            out.boilerplate = True
        if names & CONTENT_NAMES:
            out.score = max(out.score, NAMED_CONTENT)
        if found.get("role", "").lower() in BOILERPLATE_ROLES or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
            out.boilerplate = True
        if found.get("role", "").lower() in ("main", "article"):
            out.content = True
    return out


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    out: list[Block] = []
    top = Element("", None)
    open_elements = [top]
    block: Block | None = None
    links = at = 0

    def add(raw: str) -> None:
        nonlocal block
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            if block is None:
                holder = next(e for e in reversed(open_elements) if e.tag not in INLINE)
                block = Block(holder)
                out.append(block)
            block.parts.append(text)
            block.linked += len(text.strip()) if links else 0

    while (m := TAG.search(page, at)) is not None:
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in SILENT and not m[1]:
            if tag != "head" and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            block = None
        if tag == "a":
            links = 0 if m[1] else 1
        if m[1]:
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k].tag == tag:
                    del open_elements[k:]
                    break
            continue
        if tag in VOID:
            continue
        if tag in ENDS_PARAGRAPH or tag in SIBLINGS:
            ending, around = SIBLINGS.get(tag, ("p", ENDS_PARAGRAPH - {"p"}))
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k].tag in ending.split():
                    del open_elements[k:]
                    break
                if open_elements[k].tag in around:
                    break
        open_elements.append(_element(tag, m[3], open_elements[-1]))
    add(page[at:])
    for b in out:
        b.text = " ".join("".join(b.parts).split())
    return [b for b in out if b.text]


def score(block: Block) -> float:
    """How much speaks for content (positive) or boilerplate (negative)."""
    element, size = block.element, len(block.text)
    if element.boilerplate:
        return IN_BOILERPLATE
    return (PRIOR + element.score + IN_CONTENT * element.content + TEXT_TAG * (element.tag in TEXT_TAGS) + min(2.0, size / 100)
            + LINKED * min(1.0, block.linked / size) * (not element.content))


class Cut:
    """Maximum flow between two terminals by blocking flows over shortest paths."""

    def __init__(self, nodes: int) -> None:
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def join(self, a: int, b: int, forth: float, back: float) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.room += [forth, back]

    def _levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source] = 0
        queue = [source]
        for node in queue:
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[node] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Whether each node stays with the source in the minimum cut."""
        while (level := self._levels(source))[sink] >= 0:
            following = [0] * len(self.edges)
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    cut = next(k for k, e in enumerate(path) if self.room[e] <= 1e-9)
                    node = self.to[path[cut] ^ 1]
                    del path[cut:]
                    continue
                edges = self.edges[node]
                while following[node] < len(edges):
                    e = edges[following[node]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[node] + 1:
                        break
                    following[node] += 1
                if following[node] < len(edges):
                    path.append(edges[following[node]])
                    node = self.to[path[-1]]
                elif path:
                    node = self.to[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break
        return [x >= 0 for x in level]


def content_blocks(page: str) -> list[Block]:
    """The blocks on the content side of the minimum cut."""
    found = blocks(page)
    if not found:
        return []
    source, sink = len(found), len(found) + 1
    cut = Cut(len(found) + 2)
    last_under: dict[int, int] = {}
    for k, block in enumerate(found):
        value = score(block)
        cut.join(source, k, max(0.0, value), 0.0)
        cut.join(k, sink, max(0.0, -value), 0.0)
        if k:
            cut.join(k - 1, k, ADJACENT, ADJACENT)
        parent = id(block.element.parent if block.element.tag in TEXT_TAGS else block.element)
        if parent in last_under:
            cut.join(last_under[parent], k, SAME_PARENT, SAME_PARENT)
        last_under[parent] = k
    side = cut.source_side(source, sink)
    return [b for k, b in enumerate(found) if side[k]]


def main_text(page: str | None) -> str:
    """The content blocks joined by line breaks; empty for a null or empty page and for one that is all boilerplate."""
    return "\n".join(b.text for b in content_blocks(page or ""))


def with_main_text(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``name`` instead of the column ``page``."""
    kept = [c for c in pages.columns if c not in (page, name)]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept) + f", `{name}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, page):
            texts = [main_text(p) for p in batch.column(page).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, name])

    return mapped(pages, run, schema)
