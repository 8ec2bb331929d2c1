"""Take the main text out of web pages by a minimum cut.

A page becomes a chain of text blocks. A classifier gives each block a cost for calling it
content and one for calling it boilerplate; neighbours on the page and blocks under the
same element pay for different labels. The cheapest labelling of all blocks together is a
minimum cut between a source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that stand inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown, or belongs to a form.
HIDDEN = frozenset("script style head title noscript template svg math iframe object select option textarea button".split())
#: Elements that may stand in the head of a page; any other one, or text, ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that an element of the same kind, or the end of its parent, closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in a class, id or role, and elements, that speak against or for content.
OFF_TOPIC = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer sidebar aside widget cookie cookies consent notice notices alert popup modal overlay"
    " newsletter subscribe signup login form search share sharing social related recommended comment comments reply"
    " replies respond discussion disqus pagination pager copyright legal complementary contentinfo".split()
)
ON_TOPIC = frozenset("article content main post entry story body text".split())
OFF_TOPIC_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
#: Words that mark the top of a page, but inside an article its headline.
TOP = frozenset(("header", "masthead"))
#: Marks of an element that is off topic whatever it holds, and of one that isn't marked.
SURELY, UNMARKED = 0, -1
ON_TOPIC_ELEMENTS = frozenset(("article", "main"))

#: Costs: of marked surroundings, of neighbours on the page and under one element that differ.
OFF_COST, ON_COST, NEXT_COST, SAME_PARENT_COST = 12.0, 4.0, 0.3, 1.5


@dataclass
class Block:
    """A run of text between two block elements."""

    text: str
    linked: int
    parent: int
    off_topic: bool
    on_topic: bool


class _Blocks(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Per open element: tag, number, hidden, number of the element that marks it off topic, on topic, in an article below that mark.
        self.open: list[tuple[str, int, bool, int, bool, bool]] = [("", 0, False, UNMARKED, False, False)]
        self.marks: list[tuple[int, bool]] = []
        self.count = self.links = self.linked = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        closes = SELF_CLOSING.get(tag, ())
        while self.open[-1][0] in closes:
            self.open.pop()
        self.count += 1
        _, _, hidden, mark, on, article = self.open[-1]
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        within = on or tag in ON_TOPIC_ELEMENTS
        if tag == "main":
            mark = UNMARKED
        article = article or tag in ON_TOPIC_ELEMENTS
        if mark != SURELY:
            if (tag in OFF_TOPIC_ELEMENTS and tag != "form") or (tag == "header" and not within):
                mark = SURELY
            elif tag == "form" or (tag != "body" and words & (OFF_TOPIC - TOP if within else OFF_TOPIC)):
                mark, article = self.count, False
        self.open.append((tag, self.count, hidden or tag in HIDDEN, mark, within or bool(words & ON_TOPIC), article))

    def end_head(self, wholly: bool) -> None:
        """Close the head, whose end tag may be missing; wholly: also where one of its elements is still open."""
        for depth in range(len(self.open) - 1, 0, -1) if wholly else (len(self.open) - 1,):
            if self.open[depth][0] == "head":
                del self.open[depth:]
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self.end_head(False)
        if not self.open[-1][2]:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, number, _, mark, on, article = self.open[-1]
            above = self.open[-2][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre") else number
            self.blocks.append(Block(text, self.linked, above, mark != UNMARKED, on))
            self.marks.append((mark, article))
        self.parts, self.linked, self.links = [], 0, 0


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _free_frames(parser.blocks, parser.marks)
    return parser.blocks


def _free_frames(blocks: list[Block], marks: list[tuple[int, bool]]) -> None:
    """Take back marks of elements that frame the page's text, such as a form around the whole page.

    These hold more than twice as much text as there is without a mark; text in an article
    below the mark counts double. A page with an article outside all marks has no such frame.
    """
    if any(mark == UNMARKED and article for mark, article in marks):
        return
    free, under = 0, dict.fromkeys((mark for mark, _ in marks if mark > SURELY), 0)
    for block, (mark, article) in zip(blocks, marks, strict=True):
        size = max(0, len(block.text) - block.linked)
        if mark == UNMARKED:
            free += size
        elif mark > SURELY:
            under[mark] += size * (1 + article)
    frames = set()
    for mark, size in sorted(under.items(), key=lambda m: -m[1]):
        if size <= 2 * free:
            break
        frames.add(mark)
        free += size
    for block, (mark, _) in zip(blocks, marks, strict=True):
        block.off_topic = block.off_topic and mark not in frames


def _leaning(block: Block) -> float:
    """Cost of calling the block boilerplate less that of calling it content."""
    linked = min(1.0, block.linked / len(block.text))
    words = min(3.0, math.log1p(block.text.count(" ")))
    return words - 0.5 - 5 * linked + ON_COST * block.on_topic - OFF_COST * block.off_topic


def content_labels(blocks: list[Block]) -> list[bool]:
    """Which blocks are content, in the labelling of least total cost."""
    excess = [_leaning(b) for b in blocks]
    edges: list[dict[int, float]] = [{} for _ in blocks]

    def join(i: int, j: int, cost: float) -> None:
        edges[i][j] = edges[i].get(j, 0.0) + cost
        edges[j][i] = edges[j].get(i, 0.0) + cost

    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            join(i - 1, i, NEXT_COST)
        if block.parent in last_under:
            join(last_under[block.parent], i, SAME_PARENT_COST)
        last_under[block.parent] = i
    # The source feeds blocks with an excess, the sink drains those with a deficit. From a closed
    # block no deficit can be reached any more, so no later flow passes it.
    closed: set[int] = set()
    for start in range(len(blocks)):
        while excess[start] > 1e-9 and start not in closed:
            before, end = _path(start, edges, excess, closed)
            if end is None:
                closed.update(before)
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(excess[start], -excess[end], *(edges[i][j] for i, j in steps))
            for i, j in steps:
                edges[i][j] -= flow
                edges[j][i] += flow
            excess[start] -= flow
            excess[end] += flow
    reached = {i for i, left in enumerate(excess) if left > 1e-9}
    queue = deque(reached)
    while queue:
        for j, room in edges[queue.popleft()].items():
            if room > 1e-9 and j not in reached:
                reached.add(j)
                queue.append(j)
    return [i in reached for i in range(len(blocks))]


def _path(
    start: int, edges: list[dict[int, float]], excess: list[float], closed: set[int]
) -> tuple[dict[int, int], int | None]:
    """A shortest way with room for more flow to a block with a deficit, else all blocks that can be reached."""
    before, queue = {start: start}, deque([start])
    while queue:
        i = queue.popleft()
        for j, room in edges[i].items():
            if room > 1e-9 and j not in before and j not in closed:
                before[j] = i
                if excess[j] < -1e-9:
                    return before, j
                queue.append(j)
    return before, None


def main_text(html: str | None) -> str:
    """The blocks that are content, with an empty line between them."""
    blocks = page_blocks(html or "")
    return "\n\n".join(b.text for b, keep in zip(blocks, content_labels(blocks), strict=True) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html); empty for a null page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
