"""Visible text of web pages, laid out as a browser would.

A tree is built from the markup with the tags that authors may leave out. All visible text is
then written with blocks on lines of their own, list marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noembed noframes object script style svg template title video".split())
# All that may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt figcaption footer form header html legend li "
                            "main nav option section summary tbody tfoot thead tr".split())
# What an opening tag closes, up to the elements at which the search for it ends.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), **{part: ({"thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")}}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I).search
SPACE = re.compile(r"[ \t\n\r\f]+")
# Elements nested deeper than this become siblings, as in browsers; their text stays.
DEEPEST = 200
# A cell longer than this doesn't widen its column, or one long cell would pad all rows of a layout table.
WIDEST_ALIGNED = 100


@dataclass
class Element:
    """A tag with its attributes and, in order, its texts and elements."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parts: list[str | Element] = field(default_factory=list)

    @property
    def visible(self) -> bool:
        return self.tag not in UNSEEN and "hidden" not in self.attributes and not HIDDEN(self.attributes.get("style") or "")


class TreeBuilder(HTMLParser):
    """Elements from markup; every text ends up somewhere, however broken the markup is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def _close(self, tags: set[str], until: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._close({"head"}, set())
            return
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "table", "button"})
            self._close({"head"}, set())
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].parts.append(element)
        # What is hidden is opened at any depth, so that its text stays hidden.
        if tag not in VOID and (len(self.open) < DEEPEST or (self.open[-1].visible and not element.visible)):
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas can end in their own tag; elsewhere the slash means nothing.
        if tag in ("svg", "math") and self.open[-1].tag == tag and not self.open[-1].parts:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if ...]>`` are comments in HTML, whatever keyword they name."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self.open.pop()
        self.open[-1].parts.append(data)


class Page:
    """Lines of text with white space collapsed and empty lines between spaced blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def end_line(self, gap: bool = False) -> None:
        line = SPACE.sub(" ", "".join(self.words)).strip(" ")
        self.words = []
        self.add([line] if line else [])
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines


def _table(element: Element) -> list[str]:
    rows, stack = [], [element]
    captions = []
    while stack:
        current = stack.pop()
        if current.tag == "tr" and current.visible:
            rows.append([" ".join(filter(None, _lines(c))) for c in current.parts if isinstance(c, Element) and c.tag in ("td", "th") and c.visible])
            loose = Element("div", {}, [c for c in current.parts if isinstance(c, str) or c.tag not in ("td", "th")])
            captions += _lines(loose)
        elif current.visible:
            stack += [c for c in reversed(current.parts) if isinstance(c, Element) and c.tag in ("tr", "thead", "tbody", "tfoot")]
            captions += _lines(Element("div", {}, [c for c in current.parts if isinstance(c, str) or c.tag not in ("tr", "thead", "tbody", "tfoot")]))
    widths = [max((len(r[i]) for r in rows if i < len(r) and len(r[i]) <= WIDEST_ALIGNED), default=0) for i in range(max(map(len, rows), default=0))]
    return captions + [line for r in rows if (line := "  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip())]


def _lines(element: Element) -> list[str]:
    """Lines of an element's visible text. Open elements are kept on a list, not on Python's stack."""
    page, number = Page(), {}
    todo: list[tuple[str, Element | str, Element]] = [("part", p, element) for p in reversed(element.parts)]
    while todo:
        step, part, parent = todo.pop()
        if isinstance(part, str):
            page.words.append(part)
        elif step == "end":
            page.end_line(part.tag in SPACED)
        elif not part.visible:
            continue
        elif part.tag == "br":
            page.end_line()
        elif part.tag in ("table", "pre", "li"):
            page.end_line(part.tag in SPACED)
            if part.tag == "table":
                page.add(_table(part))
            elif part.tag == "pre":
                page.add(_text(part).strip("\n").split("\n"))
            else:
                number[id(parent)] = number.get(id(parent), 0) + 1
                mark = f"{number[id(parent)]}. " if parent.tag == "ol" else "- "
                inner = _lines(part)
                page.add([(mark if i == 0 else " " * len(mark)) + line for i, line in enumerate(inner)])
            page.gap |= part.tag in SPACED
        else:
            if part.tag in BLOCKS:
                page.end_line(part.tag in SPACED)
                todo.append(("end", part, parent))
            todo += [("part", p, part) for p in reversed(part.parts)]
    page.end_line()
    return page.lines


def _text(element: Element) -> str:
    return "".join(p if isinstance(p, str) else "\n" if p.tag == "br" else _text(p) if p.visible else "" for p in element.parts)


def render(html: str | None) -> str:
    """All visible text of a page; empty for a null, empty or wholly hidden page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(_lines(builder.root))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the visible ``text`` in place of ``html``, row by row, without a shuffle.

    A column that is already named ``text`` is replaced, unless it holds the markup.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    schema = StructType([*pages.select(*kept).schema]).add("text", "string")

    def run(batches):
        for batch in batches:
            texts = [render(h) for h in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return pages.select(*kept, F.col(html)).mapInArrow(run, schema)
