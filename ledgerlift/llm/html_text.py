"""Main text of web pages by tag-path ratios.

A page is cut into blocks, and each block knows the path of tags from the root
to it.  Blocks on the same path play the same role, so text length and
punctuation are added up for each path and divided by its number of blocks.
The two ratios are smoothed along the page, multiplied, and compared with a
threshold taken from the page itself.  The paths above it hold the body text;
the smallest element around them is the article, and all its blocks are kept,
which saves short headings and one-word paragraphs.

Elements that seldom hold main text (menus, headers, footers, forms, adverts,
notices, comments and the like) are left out before the ratios are taken, by
tag name or by a word in class, id or role.  One that holds most of the page's
text and punctuation stays in when its best path has higher ratios than all
that lies outside, as a form around the whole page does.

Each page is one row and is read whole, in time that grows with its length
however broken its tags are.  Null and empty pages, and pages
without text, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlift.llm.common import with_fields

RAW = re.compile(r"(script|style|noscript|template|textarea|iframe|svg)\b", re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
QUOTE_OR_END = re.compile("['\">]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset(
    "head nav header footer aside form button select menu dialog".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!with[_-])(?<!has[_-])(?<!no[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|menu|nav\w*|newsletter"
    r"|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)"
    r"(?=$|[\s_-])|(?:^|\s)widget(?=$|\s)", re.I)
# An element under this many characters is no article if the page has other text.
LEAST_ARTICLE = 200
# After so many marked elements inside each other, all that hold most of the text stay in.
MOST_NESTED = 20
# Start tags that end an open element of the same family.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
STOPS = frozenset("ul ol dl table tbody article section div main body".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")


Block = tuple[int, str]  # the element around a text, and the text


def _tag_end(page: str, start: int) -> int:
    """Where the tag at ``start`` ends: the first > outside quotation marks, or any if one isn't closed; else -1."""
    at = start
    while found := QUOTE_OR_END.search(page, at):
        if found[0] == ">":
            return found.start()
        at = page.find(found[0], found.end()) + 1
        if not at:
            break
    return page.find(">", start)


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Text and tags of a page in order, as (kind, text or tag name, attributes); each character is passed once or twice."""
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield "text", page[at:], ""
            return
        if start > at:
            yield "text", page[at:start], ""
        if page.startswith("<!--", start):
            end = page.find("-->", start)
            at = len(page) if end < 0 else end + 3
            continue
        tag = TAG.match(page, start)
        if not tag and page[start + 1:start + 2] not in ("!", "?"):
            yield "text", "<", ""
            at = start + 1
            continue
        end = _tag_end(page, start) if tag else page.find(">", start)
        if end < 0:
            # No later tag ends either.
            comment = page.find("<!--", start)
            yield "text", page[start:comment] if comment >= 0 else page[start:], ""
            return
        at = end + 1
        if not tag:
            continue
        raw = None if tag[1] else RAW.match(tag[2])
        if raw:
            close = re.compile(rf"</{raw[1]}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        else:
            yield "end" if tag[1] else "start", tag[2].lower(), page[tag.end():end]


class Outline:
    """Elements of a page, numbered in order from the root (0), and the blocks of text in them."""

    def __init__(self, page: str):
        self.parent, self.path, self.marked = [0], [0], set()
        self.blocks: list[Block] = []
        self.words: list[str] = []
        paths: dict[tuple[int, str], int] = {}  # numbers of tag paths
        self.stack, self.open = [(0, "")], defaultdict(list)  # open elements, and their places by tag
        for kind, text, attributes in tokens(page):
            if kind == "text":
                self.words.append(html.unescape(text))
            elif text == "br":
                self.words.append(" ")
            elif text in INLINE:
                continue
            elif kind == "end":
                self._close_block()
                if self.open[text]:
                    self._close(self.open[text][-1])
            else:
                self._close_block()
                if text in EMPTY:
                    continue
                ended = max((self.open[t][-1] for t in ENDS.get(text, {"p"}) if self.open[t]), default=0)
                if ended > max((self.open[t][-1] for t in STOPS if self.open[t]), default=0):
                    self._close(ended)
                above, number = self.stack[-1][0], len(self.parent)
                self.parent.append(above)
                self.path.append(paths.setdefault((self.path[above], text), len(paths) + 1))
                self.open[text].append(len(self.stack))
                self.stack.append((number, text))
                names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes))
                if text in BOILERPLATE_TAGS or text not in ("html", "body", "article", "main") and BOILERPLATE_NAMES.search(names):
                    self.marked.add(number)
        self._close_block()
        # The elements inside one follow it in number.
        self.last = list(range(len(self.parent)))
        for number in range(len(self.parent) - 1, 0, -1):
            self.last[self.parent[number]] = max(self.last[self.parent[number]], self.last[number])

    def _close_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.stack[-1][0], text))
        self.words.clear()

    def _close(self, place: int) -> None:
        while len(self.stack) > place:
            self.open[self.stack.pop()[1]].pop()

    def ratios(self, blocks: list[Block]) -> list[tuple[float, float]]:
        """Text length and punctuation of each block's tag path, divided by the path's number of blocks."""
        total: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
        for element, text in blocks:
            t = total[self.path[element]]
            t[0] += 1
            t[1] += len(text)
            t[2] += len(PUNCTUATION.findall(text))
        return [(t[1] / t[0], (t[2] + 1) / t[0]) for t in (total[self.path[e]] for e, _ in blocks)]

    def _by_mark(self, marked: set[int]) -> tuple[list[Block], dict[int, list[Block]]]:
        """The blocks outside marked elements, and the others by the outermost one."""
        outer = [0] * len(self.parent)
        for number in range(1, len(outer)):
            outer[number] = outer[self.parent[number]] or (number if number in marked else 0)
        outside, inside = [], defaultdict(list)
        for block in self.blocks:
            (inside[outer[block[0]]] if outer[block[0]] else outside).append(block)
        return outside, inside

    def outside_boilerplate(self) -> list[Block]:
        """The blocks outside marked elements, but for marked ones that hold the article."""
        def best(some: list[Block]) -> float:
            return max((a * b for a, b in self.ratios(some)), default=0)

        marked = set(self.marked)
        all_chars = sum(len(text) for _, text in self.blocks)
        for _ in range(MOST_NESTED):
            outside, inside = self._by_mark(marked)
            if not inside:
                return outside
            mark = max(inside, key=lambda x: sum(len(text) for _, text in inside[x]))
            chars = sum(len(text) for _, text in inside[mark])
            if 2 * chars <= all_chars or outside and chars < LEAST_ARTICLE:
                return outside
            marks, all_marks = (sum(len(PUNCTUATION.findall(text)) for _, text in some) for some in (inside[mark], self.blocks))
            if 2 * marks <= all_marks or best(inside[mark]) <= best(outside):
                return outside
            marked.remove(mark)
        chars = [0] * len(self.parent)
        for element, text in self.blocks:
            chars[element] += len(text)
        for number in range(len(chars) - 1, 0, -1):
            chars[self.parent[number]] += chars[number]
        return self._by_mark({x for x in marked if 2 * chars[x] <= all_chars})[0]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one on each line."""
    outline = Outline(page or "")
    blocks = outline.outside_boilerplate()
    if not blocks:
        return ""
    ratios = outline.ratios(blocks)

    def smooth(values: list[float]) -> list[float]:
        ends = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(ends, ends[1:], ends[2:])]

    scores = [a * b for a, b in zip(smooth([a for a, _ in ratios]), smooth([b for _, b in ratios]))]
    by_path: dict[int, float] = defaultdict(float)
    for (element, _), score in zip(blocks, scores):
        by_path[outline.path[element]] = max(by_path[outline.path[element]], score)
    mean = sum(by_path.values()) / len(by_path)
    content = [element for element, _ in blocks if by_path[outline.path[element]] >= mean]
    inside = outline.parent[content[0]]
    for element in content:
        while not inside <= element <= outline.last[inside]:
            inside = outline.parent[inside]
    return "\n".join(text for element, text in blocks if inside <= element <= outline.last[inside])


def extract_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page as column ``into``, replacing one of that name."""
    pages = pages if source == into else pages.drop(into)
    at = pages.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x) for x in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, into])

    return pages.mapInArrow(run, with_fields(pages.schema, (into, "string")))
