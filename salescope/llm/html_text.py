"""Main text of web pages, by minimum cuts.

A page is a row of text blocks. A linear classifier scores each block from the
elements around it, its length and its share of linked text; the score becomes
the capacity between the block and one of two terminals, content or boilerplate.
Neighbouring blocks and blocks under the same element are tied by further
capacities. The minimum cut is the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices

# Elements that never hold readable text. Only ``head`` ends a block; the others stand inside one.
UNREAD = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title", "audio", "video",
          "annotation", "annotation-xml"}
# Elements of which the insides are one piece of a line.
DRAWN = {"svg", "math"}
# What may stand in ``head``; anything else ends it, for its end tag is optional.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that hold menus, forms and other matter beside the text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "textarea", "label"}
# Elements that hold the text proper.
MAIN = {"article", "main"}
# Elements that do not end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"} | UNREAD - {"head"} | DRAWN
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {"p": {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "section", "article",
                  "aside", "footer", "header", "nav", "form", "main", "hr", "dl", "figure", "address", "fieldset"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
# Words in a class, id or role that tell of boilerplate.
BESIDE = re.compile(
    r"(?:^|[\W_])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|byline|consent|cookies?|disclaimer|footer|header|login|"
    r"masthead|menu|meta|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|search|share|sharing|signup|"
    r"social|sponsored|sponsor|subscribe|tags|toolbar)(?=[\W_]|$)", re.IGNORECASE)
# Words that tell of comments or of other articles; an article among them is not the page's own.
OTHERS = re.compile(r"(?:^|[\W_])(?:comments?|disqus|outbrain|recommended|related|replies|reply|sidebar|taboola|widget)(?=[\W_]|$)",
                    re.IGNORECASE)
# Elements that hold one piece of text. A name that is only partly made of such words says little about them.
PIECES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption"}
# How surely an element stands beside the text: an article inside overrules a hint, ``main`` overrules both.
HINT, FIRM = 1, 2

# Weights of the block classifier; above zero speaks for content.
BIAS, IN_MAIN, IN_ASIDE, LONG, LINKED = -0.5, 3.0, -8.0, 2.0, -3.0
LONG_CHARS = 120
# Capacities between neighbours, and between neighbours under the same element.
NEAR, SIBLINGS = 0.2, 0.4


class Block:
    """Text between two block-level tags, with what its surroundings tell."""

    __slots__ = ("parts", "linked", "main", "aside", "parent")

    def __init__(self, main: bool, aside: bool, parent: int):
        self.parts: list[str] = []
        self.linked, self.main, self.aside, self.parent = 0, main, aside, parent

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def standing(tag: str, names: str) -> int:
    """How surely an element with these class, id and role names stands beside the text."""
    if tag in ASIDE:
        return FIRM
    if tag in MAIN or tag in ("html", "body") or not names:
        return 0
    found = OTHERS if OTHERS.search(names) else BESIDE
    if tag in PIECES or tag in INLINE:
        # "byline" or "cookie-notice" tell of boilerplate, "article-header" or "meta-analysis" do not.
        if not any(found.search(name) and not re.search(r"\w", found.sub("", name).replace("_", "")) for name in names.split()):
            return 0
    elif not found.search(names):
        return 0
    return FIRM if found is OTHERS else HINT


class Open(NamedTuple):
    """An open element with what it and the elements around it tell."""

    tag: str
    number: int
    unread: bool = False
    main: bool = False
    aside: int = 0
    link: bool = False
    drawn: bool = False
    block: int = 0  # place of the innermost open element that is a block


class BlockReader(HTMLParser):
    """Splits a page into blocks; unclosed, misnested and cut-off tags are taken as browsers take them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Open("", 0)]
        # Where the open elements of each name stand, so that no end tag has to search for its own.
        self.places: dict[str, list[int]] = {}
        self.number = 0
        self.fresh = True

    def close_from(self, place: int) -> None:
        """End all elements from ``place`` on."""
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def leave_head(self) -> None:
        if self.places.get("head"):
            self.close_from(self.places["head"][-1])

    def leave_drawing(self, tag: str) -> None:
        """A block of text ends formulas and drawings that were left open."""
        if self.open[-1].drawn and tag in ENDED_BY["p"]:
            self.close_from(min(places[0] for name in DRAWN if (places := self.places.get(name))))

    def handle_starttag(self, tag, attrs):
        self.leave_drawing(tag)
        inline = tag in INLINE or self.open[-1].drawn
        if tag not in IN_HEAD and not self.open[-1].drawn:
            self.leave_head()
        if not inline:
            self.fresh = True
            block = self.open[-1].block
            if block and tag in ENDED_BY.get(self.open[block].tag, ()):
                self.close_from(block)
        elif tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            return
        above = self.open[-1]
        self.number += 1
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
        hidden = any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs)
        around = 0 if tag == "main" or tag == "article" and above.aside == HINT else above.aside
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Open(
            tag, self.number, above.unread or tag in UNREAD or hidden, above.main or tag in MAIN, max(around, standing(tag, names)),
            above.link or tag == "a", above.drawn or tag in DRAWN, above.block if inline else len(self.open)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open[-1].drawn and tag not in VOID:  # only there does a slash end an element
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.leave_drawing(tag)
        inline = tag in INLINE or self.open[-1].drawn
        if not inline:
            self.fresh = True
        places = self.places.get(tag)
        # The end of an inline element cannot end the block that it stands in.
        if places and (not inline or places[-1] > self.open[-1].block):
            self.close_from(places[-1])

    def handle_data(self, data):
        if self.open[-1].tag == "head" and not data.isspace():
            self.leave_head()
        inside = self.open[-1]
        if inside.unread:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(inside.main, inside.aside > 0, self.open[max(inside.block - 1, 0)].number))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if inside.link:
            self.blocks[-1].linked += len(data.strip())


def score(block: Block, text: str) -> float:
    """The classifier's score of a block; above zero speaks for content."""
    return (BIAS + IN_MAIN * block.main + IN_ASIDE * block.aside + LONG * min(len(text) / LONG_CHARS, 1)
            + LINKED * min(block.linked / len(text), 1))


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of the minimum cut: which nodes stay with the content terminal.

    Maximum flow by shortest augmenting paths in level graphs.
    """
    n = len(scores)
    source, sink = n, n + 1
    graph: list[list[int]] = [[] for _ in range(n + 2)]
    to, left = [], []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        graph[a].append(len(to))
        to.append(b)
        left.append(forth)
        graph[b].append(len(to))
        to.append(a)
        left.append(back)

    for i, value in enumerate(scores):
        connect(*((source, i) if value > 0 else (i, sink)), abs(value), 0.0)
    for a, b, weight in ties:
        connect(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in graph[a]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                amount = min(left[e] for e in path)
                for e in path:
                    left[e] -= amount
                    left[e ^ 1] += amount
                path, at = [], source
            elif tried[at] < len(graph[at]):
                e = graph[at][tried[at]]
                if left[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks in order, one per line."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = [(b, text) for b in reader.blocks if (text := b.text())]
    ties = [(i, i + 1, SIBLINGS if a.parent == b.parent else NEAR)
            for i, ((a, _), (b, _)) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(blocks):
        if last.get(block.parent, i - 1) < i - 1:
            ties.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    chosen = content_side([score(b, text) for b, text in blocks], ties)
    return "\n".join(text for (_, text), kept in zip(blocks, chosen) if kept)


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` has one line per content block, with character references decoded
    and white space collapsed; it is empty for a null, empty or textless page.
    Repeated rows are treated each for itself, further columns ignored; an empty table gives an empty result.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
