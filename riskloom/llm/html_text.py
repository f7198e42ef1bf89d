"""Render HTML pages to the text a reader sees, with blocks, lists and tables kept in shape."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tables import read_table
from riskloom.session import ensure_package_on_executors

UNSEEN = {"head", "script", "style", "template", "noscript", "title", "object", "iframe", "datalist",
          "canvas", "audio", "video", "desc", "metadata", "defs", "annotation", "annotation-xml"}
#: What may stand in a head; anything else ends one that is still open.
HEAD_PARTS = {"head", "title", "base", "link", "meta", "script", "style", "template", "noscript"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "aside", "header", "footer", "main", "form",
                   "fieldset", "address", "li", "dt", "dd", "figcaption", "details", "summary", "center", "caption"}
TABLE_PARTS = {"tr", "td", "th", "thead", "tbody", "tfoot"}

#: Open elements that a start tag ends without an end tag, and those that stop the search for them.
CELL = {"td", "th"}
ROW_GROUP = {"thead", "tbody", "tfoot"}
ENDS = {
    "li": ({"li"}, {"ul", "ol"} | CELL), "dt": ({"dt", "dd"}, {"dl"} | CELL), "dd": ({"dt", "dd"}, {"dl"} | CELL),
    "td": (CELL, {"table"}), "th": (CELL, {"table"}), "tr": (CELL | {"tr"}, {"table"}),
    **{tag: (CELL | {"tr"} | ROW_GROUP, {"table"}) for tag in ROW_GROUP},
    "body": ({"head"}, set()), "option": ({"option"}, {"select", "datalist"}),
}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
GAP = re.compile(r"[ \t\n\r\f]+")


class Element:
    """An open element: its tag, whether it shows, and what it holds so far.

    ``parts`` holds running text (str) and finished blocks (lines, spaced).
    """

    __slots__ = ("tag", "shown", "parts", "number", "span")

    def __init__(self, tag: str, shown: bool, number: int | None = None, span: tuple[int, int] = (1, 1)):
        self.tag, self.shown, self.parts, self.number, self.span = tag, shown, [], number, span


def laid_out(parts: list) -> list[str]:
    """Lines of an element: running text with single blanks, an empty line around spaced blocks."""
    lines: list[str] = []
    running: list[str] = []
    apart = False

    def put(new: list[str], spaced: bool) -> None:
        nonlocal apart
        if new:
            if lines and (apart or spaced):
                lines.append("")
            lines.extend(new)
            apart = spaced

    def flush() -> None:
        if running:
            text = [GAP.sub(" ", x).strip(" ") for x in "".join(running).split("\v")]
            running.clear()
            while text and not text[-1]:
                text.pop()
            while text and not text[0]:
                text.pop(0)
            put(text, False)

    for part in parts:
        if isinstance(part, str):
            running.append(part)
        else:
            flush()
            put(*part)
    flush()
    return lines


def whole_number(text: str | None, least: int, most: int) -> int:
    """An attribute's value from ``least`` to ``most``; 1 where it is missing or no such number."""
    digits = (text or "").strip()
    return max(least, min(int(digits), most)) if digits.isascii() and digits.isdigit() and len(digits) < 10 else 1


def placed(rows: list[list[tuple[list[str], tuple[int, int]]]]) -> list[list[tuple[list[str], int]]]:
    """Cells (lines, columns spanned) of each row, with blanks where a cell of an earlier row reaches down."""
    out, filled = [], {}
    for row in rows:
        cells, at, fresh = [], 0, {}
        for lines, (columns, down) in row:
            while at in filled:
                cells.append(([], 1))
                at += 1
            cells.append((lines, columns))
            if down > 1:
                fresh.update(dict.fromkeys(range(at, at + columns), down))
            at += columns
        filled = {column: left - 1 for column, left in (filled | fresh).items() if left > 1}
        out.append(cells)
    return out


def aligned(cells: list[list[tuple[list[str], tuple[int, int]]]]) -> list[str]:
    """Lines of a table whose cells (lines, columns and rows spanned) start at common positions."""
    rows = placed(cells)
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, lines)])
            at += span
    out = []
    for row in rows:
        for k in range(max([0, *(len(lines) for lines, _ in row)])):
            line, at = [], 0
            for lines, span in row:
                width = sum(widths.get(c, 0) for c in range(at, at + span)) + 2 * (span - 1)
                line.append((lines[k] if k < len(lines) else "").ljust(width))
                at += span
            out.append("  ".join(line).rstrip())
    return out


class Renderer(HTMLParser):
    """Builds the element tree from the outside in and turns each element into lines when it ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", True)]
        self.depth_of: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self.end()
        if tag in ENDS:
            ended, barrier = ENDS[tag]
            self.end_within(ended, barrier)
        elif tag in BLOCKS:
            self.end_within({"p"}, BLOCKS - {"p"} | CELL)
        if self.open[-1].tag in ROW_GROUP | {"table", "tr"}:
            if tag == "form":  # holds nothing here: the cells after it belong to the table
                return
            if tag in CELL and self.open[-1].tag != "tr":
                self.depth_of["tr"] += 1
                self.open.append(Element("tr", self.open[-1].shown))
        given = dict(attrs)
        shown = self.open[-1].shown and tag not in UNSEEN and "hidden" not in given and not HIDING.search(given.get("style") or "")
        if tag in EMPTY:
            if self.open[-1].shown and shown:
                if tag == "br":
                    self.open[-1].parts.append("\v")
                elif tag == "hr":
                    self.open[-1].parts.append((["---"], True))
                elif tag == "img":
                    self.open[-1].parts.append(given.get("alt") or "")
            return
        number = None
        if tag == "ol":
            number = whole_number(given.get("start"), 0, 10**9)
        self.depth_of[tag] += 1
        span = whole_number(given.get("colspan"), 1, 1000), whole_number(given.get("rowspan"), 1, 65_534)
        self.open.append(Element(tag, shown, number, span))

    def parse_marked_section(self, i, report=1):
        """Sections of an unknown kind, such as ``<![foo bar]>``, count as comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag not in EMPTY:
            self.end_within({tag}, CELL | {"table"} if tag not in TABLE_PARTS | {"table"} else {"table"} - {tag})

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.end()
        top = self.open[-1]
        if top.shown:
            top.parts.append(data.replace("\v", " ") if "\v" in data else data)

    def end_within(self, tags: set[str], barrier: set[str]) -> None:
        """End elements up to the outermost open one of ``tags`` inside the nearest barrier, if any."""
        if not any(self.depth_of[t] for t in tags):
            return
        last = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                last = depth
                if len(tags) == 1:
                    break
            elif self.open[depth].tag in barrier:
                break
        while last is not None and len(self.open) > last:
            self.end()

    def end(self) -> None:
        """Turn the innermost open element into lines of its parent."""
        done = self.open.pop()
        parent, tag = self.open[-1], done.tag
        self.depth_of[tag] -= 1
        if not done.shown:
            return
        if tag in CELL:
            parent.parts.append(("cell", laid_out(done.parts), done.span))
        elif tag == "tr":
            cells = [p[1:] for p in done.parts if len(p) == 3 and p[0] == "cell"]
            parent.parts.append(("row", cells, 0))
            parent.parts.extend(p for p in done.parts if (p.strip() if isinstance(p, str) else p[0] != "cell"))
        elif tag in ROW_GROUP:
            parent.parts.extend(done.parts)
        elif tag == "table":
            rows = [p[1] if p[0] == "row" else [p[1:]] for p in done.parts if isinstance(p, tuple) and len(p) == 3]
            rest = [p for p in done.parts if isinstance(p, str) or len(p) == 2]
            parent.parts.append((laid_out(rest) + aligned(rows), True))
        elif tag == "pre":
            text = "".join(p if isinstance(p, str) else "\n".join(p[0]) for p in self.plain(done.parts))
            parent.parts.append((text.replace("\v", "\n").strip("\n").split("\n") if text.strip() else [], True))
        elif tag == "li":
            mark = "- "
            if parent.number is not None:
                mark, parent.number = f"{parent.number}. ", parent.number + 1
            lines = laid_out(self.plain(done.parts))
            parent.parts.append(([(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(lines)], False))
        elif tag in BLOCKS:
            lines = laid_out(self.plain(done.parts))
            parent.parts.append((["  " + x if x else x for x in lines] if tag in ("dd", "blockquote") else lines, tag in SPACED))
        elif tag == "option":
            parent.parts.extend([" ", *done.parts, " "])
        else:
            parent.parts.extend(done.parts)

    @staticmethod
    def plain(parts: list) -> list:
        """Parts with stray cells and rows outside a table as blocks of their own."""
        return [p if isinstance(p, str) or len(p) == 2 else (p[1] if p[0] == "cell" else aligned([p[1]]), False) for p in parts]

    def text(self) -> str:
        """The text of the whole page; elements still open end here."""
        while len(self.open) > 1:
            self.end()
        return "\n".join(laid_out(self.plain(self.open[0].parts)))


def visible_text(html: str | None) -> str:
    """The visible text of one page. Null or empty HTML gives an empty text."""
    renderer = Renderer()
    renderer.feed(html or "")
    renderer.close()
    return renderer.text()


def render_pages(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, url, text.

    Scripts, styles, head and hidden elements are left out. Blocks stand on
    their own lines, paragraphs, headings, lists and tables between empty
    lines; list items have a dash or number; the cells of a table column start
    at the same position. Missing end tags are implied. Null HTML gives an
    empty text; repeated rows are each rendered; an empty table gives no rows;
    other columns are ignored.
    """
    ensure_package_on_executors(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([visible_text(x.as_py()) for x in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def pages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages, as input for the corpus."""
    return render_pages(read_table(spark, data_dir, "pages"))
