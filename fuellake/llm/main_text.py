"""Main text of web pages by minimum-cut labelling.

A page is a sequence of text blocks. Every block has a cost for being called
content and one for being called boilerplate, from its containers, links and
length; these are the capacities to the two terminals. Neighbouring blocks, and
blocks under the same parent, pay for different labels, the more the closer they
lie in the document tree. The minimum cut is the cheapest labelling of all blocks.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
UNREAD = set(
    "head title script style noscript template iframe object svg canvas audio video map select textarea button datalist".split()
)
# Elements that can stand in a head; any other one, or text, ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
CONTENT, FURNITURE = {"article", "main"}, {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_SAME = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
HINT = re.compile(
    r"(?:^|[^a-z])(?:nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|side|banner|ads?|adverts?|advertisement|sponsored|"
    r"promo|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|signup|login|share|social|related|"
    r"recommended|comments?|respond|disqus|complementary|contentinfo|search)(?:$|[^a-z])"
)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Evidence that each hint inside an article or main element takes from its blocks:
# one leaves them to their length and links, several make them boilerplate.
HINT_COST = 6.0
# Cost of giving two touching blocks different labels.
SMOOTHNESS = 0.5


class Blocks(HTMLParser):
    """Collects text blocks with their containers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, str, int]] = []  # tag, number of the element, kind of container, hints in content
        self.blocks: list[dict] = []
        self.text: list[str] = []
        self.linked = self.elements = self.unread = self.links = 0

    def kind(self, tag: str, attrs: dict) -> tuple[str, int]:
        """Kind of container, and the number of hints against it inside content."""
        within, hints = self.container(), self.hints()
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or ""):
            return "furniture", 0
        if tag in CONTENT and within != "content":
            return "content", 0
        if tag in FURNITURE and not (tag == "header" and within == "content"):
            return "furniture", 0
        # The id of a heading, or of a section of an article, is often made from its words.
        titled = tag in HEADINGS or tag == "section" and within == "content"
        names = " ".join(str(attrs.get(k) or "") for k in (("class",) if titled else ("class", "id"))).lower()
        role = str(attrs.get("role") or "").lower()
        if tag == "body" or not HINT.search(f"{names} {role}"):
            return within, hints
        return ("content", hints + 1) if within == "content" and not HINT.search(role) else ("furniture", 0)

    def container(self) -> str:
        return self.open[-1][2] if self.open else ""

    def hints(self) -> int:
        return self.open[-1][3] if self.open else 0

    def end_head(self, tag: str = ""):
        """Close a head whose end tag is left out, before an element or text of the body."""
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        self.end_head(tag)
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in CLOSED_BY_SAME or tag not in INLINE:
            same = tag if tag in CLOSED_BY_SAME else "p"  # a paragraph ends where any other block starts
            while self.open and (self.open[-1][0] == same or self.open[-1][0] in INLINE and same in {x[0] for x in self.open[-4:]}):
                self.pop()
        self.elements += 1
        kind, hints = self.kind(tag, dict(attrs))
        within = self.container()
        self.open.append((tag, self.elements, "furniture" if within == "furniture" else kind, hints))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def pop(self):
        tag = self.open.pop()[0]
        self.unread -= tag in UNREAD
        self.links -= tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if any(x[0] == tag for x in self.open):
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.unread:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            path = [x[1] for x in self.open if x[0] not in INLINE]
            tags = {x[0] for x in self.open[-3:]}
            self.blocks.append(
                {
                    "text": text,
                    "path": path,
                    "kind": self.container(),
                    "hints": self.hints(),
                    "linked": min(1.0, self.linked / len(text)),
                    "heading": bool(tags & HEADINGS),
                }
            )
        self.text, self.linked = [], 0


def evidence(block: dict) -> float:
    """Log-odds-like evidence that a block is content; below nought for boilerplate."""
    if block["kind"] == "furniture":
        return -12.0
    words = block["text"].count(" ") + 1
    score = 6.0 - HINT_COST * block["hints"] if block["kind"] == "content" else -0.5
    return score + min(words / 12, 2.5) + 0.5 * block["heading"] - 3.0 * block["linked"]


def closeness(a: list[int], b: list[int]) -> float:
    """1 for blocks under one parent, less the more elements lie between them in the tree."""
    shared = sum(1 for x, y in zip(a, b, strict=False) if x == y)
    return 1 / max(1, len(a) + len(b) - 2 * shared - 1)


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node true (content) or false at the least total cost.

    ``costs`` above nought are paid when the node is labelled false, those
    below when it is labelled true; ``edges`` are paid between different labels.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    left = list(costs)
    while True:
        # Shortest path with room from any node that still has supply to one with demand.
        back: dict[int, int | None] = {i: None for i, c in enumerate(left) if c > 1e-9}
        queue, end = deque(back), None
        while queue and end is None:
            at = queue.popleft()
            for to, room in near[at].items():
                if room > 1e-9 and to not in back:
                    back[to] = at
                    if left[to] < -1e-9:
                        end = to
                        break
                    queue.append(to)
        if end is None:
            return [i in back for i in range(len(costs))]
        path, at = [], end
        while back[at] is not None:
            path.append((back[at], at))
            at = back[at]
        flow = min(left[at], -left[end], *(near[a][b] for a, b in path))
        left[at] -= flow
        left[end] += flow
        for a, b in path:
            near[a][b] -= flow
            near[b][a] += flow


def page_text(html: str | None) -> str:
    """Content blocks of a page in page order, parted by blank lines; '' if there are none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, edges, last = parser.blocks, [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SMOOTHNESS * closeness(blocks[i - 1]["path"], block["path"])))
        parent = tuple(block["path"][:-1])
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, SMOOTHNESS / 2))
        last[parent] = i
    content = minimum_cut([evidence(b) for b in blocks], edges)
    return "\n\n".join(b["text"] for b, keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and its length ``n_chars`` (code points) to every row with ``html``.

    A null or empty page has an empty text. Input columns named ``text`` or
    ``n_chars`` are replaced. Every input row gives one row.
    """

    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in pages:
            yield series.map(page_text, na_action=None).astype(object)

    texts.__annotations__ = {"pages": Iterator[pd.Series], "return": Iterator[pd.Series]}
    extracted = pages.withColumn("text", F.pandas_udf(texts, "string")("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
