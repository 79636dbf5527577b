"""Visible text of HTML pages, laid out as a browser would read it.

Tags are handled as they arrive: a stack of open elements closes what a new tag
implies (a paragraph at the next block, a cell at the next row) and drops what
is never shown. Blocks start new lines, paragraphs and headings are set apart by
an empty line, list items get a bullet or number and are indented, preformatted
text keeps its spaces, and the cells of a table are padded into columns.

Text outside any element, navigation, adverts and footers are visible and stay.
NULL and empty pages give an empty text. Unclosed and stray tags are repaired.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.tables import read_table

NEVER_SHOWN = frozenset("head script style template noscript title meta link object iframe svg datalist audio video canvas".split())
#: Any other start tag, and text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCK = APART | frozenset(
    "address article aside body caption dd details dialog div dt figcaption footer form header hgroup html legend li "
    "main menu nav option section summary tr".split()
)
#: Elements whose lines are gathered apart and then placed into what holds them.
FRAMED = frozenset("li td th tr table pre blockquote dd".split())
#: End tags that close open cells with what they end.
ENDS_CELLS = frozenset("table tr tbody thead tfoot body html".split())
#: A new tag closes these open elements, looking no further out than the stop.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
}
CLOSES_PARAGRAPH = (BLOCK - {"html", "body", "tr", "caption", "option", "legend", "summary"}) | {"td", "th"}
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")


class Frame:
    """Finished lines of an element, and the text of the line being written."""

    def __init__(self, keeps_spaces: bool = False):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False
        self.keeps_spaces = keeps_spaces
        self.cells: list[list[str]] = []
        self.rows: list[list[list[str]]] = []

    def end_line(self, apart: bool = False) -> None:
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            for line in text.split("\n") if self.keeps_spaces else [SPACES.sub(" ", x).strip() for x in text.split("\v")]:
                if line or self.keeps_spaces:
                    self.add(line)
        self.gap |= apart

    def add(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)

    def place(self, lines: list[str], first: str = "", later: str = "") -> None:
        """Add lines of an inner element behind a mark and an indent."""
        for i, line in enumerate(lines):
            self.add((first if i == 0 else later) + line if line else line)


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines, every column as wide as its longest cell line."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            if i == len(widths):
                widths.append(0)
            widths[i] = max([widths[i], *map(len, cell)])
    lines = []
    for row in rows:
        for n in range(max((len(cell) for cell in row), default=0)):
            parts = [(cell[n] if n < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)]
            lines.append(" | ".join(parts).rstrip())
    return lines


class Renderer(HTMLParser):
    """Builds the visible text of one page; read ``text()`` after ``close()``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Frame | None, bool]] = []  # tag, own frame, first hidden element
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag stands
        self.frames = [Frame()]
        self.counters: list[int | None] = []
        self.hidden = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in IMPLIED_END:
            self.end_implied(*IMPLIED_END[tag])
        if tag in CLOSES_PARAGRAPH:
            self.end_implied({"p"}, FRAMED)
        if tag in VOID:
            if not self.hidden:
                self.void(tag, dict(attrs))
            return
        given = dict(attrs)
        hides = tag in NEVER_SHOWN or "hidden" in given or bool(INVISIBLE_STYLE.search(given.get("style") or ""))
        self.hidden += hides
        frame = None
        if not self.hidden:
            if tag in BLOCK:
                self.frames[-1].end_line(apart=tag in APART)
            if tag in FRAMED:
                frame = Frame(tag == "pre" or self.frames[-1].keeps_spaces)
                self.frames.append(frame)
            if tag in ("ul", "ol", "menu"):
                self.counters.append(0 if tag == "ol" else None)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, frame, hides))

    def innermost(self, tags: Iterable[str]) -> int:
        """Depth of the last opened element with one of the tags, or -1; no walk over all open elements."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end_down_to(len(self.open) - 1)

    def void(self, tag: str, attrs: dict[str, str | None]) -> None:
        frame = self.frames[-1]
        if tag == "br":
            frame.inline.append("\n" if frame.keeps_spaces else "\v")
        elif tag == "hr":
            frame.end_line(apart=True)
        elif tag == "img" and attrs.get("alt"):
            frame.inline.append(f" {attrs['alt']} ")

    def end_implied(self, tags: set[str], stops: set[str] | frozenset[str]) -> None:
        depth = self.innermost(tags)
        if depth >= 0 and depth >= self.innermost(stops):
            self.end_down_to(depth)

    def handle_endtag(self, tag: str) -> None:
        depth = self.innermost([tag])
        # A stray end tag doesn't leave its cell.
        if depth >= 0 and (tag in ENDS_CELLS or depth >= self.innermost(("td", "th", "table"))):
            self.end_down_to(depth)

    def end_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, frame, hides = self.open.pop()
            self.places[tag].pop()
            if not self.hidden:
                self.end_element(tag, frame)
            self.hidden -= hides

    def end_element(self, tag: str, frame: Frame | None) -> None:
        if frame is None:
            if tag in BLOCK:
                self.frames[-1].end_line(apart=tag in APART)
            if tag in ("ul", "ol", "menu"):
                self.counters.pop()
            return
        frame.end_line()
        self.frames.pop()
        outer = self.frames[-1]
        if tag in ("td", "th"):
            outer.cells.append(frame.lines)
        elif tag == "tr":
            outer.place(frame.lines)  # text outside the cells stands before the table
            if frame.cells:
                outer.rows.append(frame.cells)
        elif tag == "table":
            outer.place(frame.lines + aligned(frame.rows + ([frame.cells] if frame.cells else [])))
        elif tag == "li":
            number = self.counters[-1] if self.counters else None
            if number is not None:
                self.counters[-1] = number + 1
            mark = "- " if number is None else f"{number + 1}. "
            outer.place(frame.lines, mark, " " * len(mark))
        else:
            outer.place(frame.lines, *(("  ", "  ") if tag in ("blockquote", "dd") else ("", "")))
        outer.gap |= tag in APART

    def handle_data(self, data: str) -> None:
        if SPACES.sub("", data):
            self.end_head()
        if not self.hidden:
            self.frames[-1].inline.append(data if self.frames[-1].keeps_spaces else data.replace("\v", " "))

    def text(self) -> str:
        self.end_down_to(0)
        last = self.frames[0]
        last.end_line()
        if last.cells or last.rows:  # cells and rows outside any table
            last.place(aligned(last.rows + ([last.cells] if last.cells else [])))
        return "\n".join(last.lines)


def visible_text(html: str | None) -> str:
    """The visible text of one page."""
    page = Renderer()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and text of every row of (page_id, html)."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html.as_py()) for html in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(render, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages", "page_id", "html"))
