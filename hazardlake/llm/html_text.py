"""Visible text of HTML pages, laid out as a browser would show it.

A small tree builder closes and opens the tags that authors leave out, and visibility rules drop
what a reader doesn't see: the head, scripts, styles, templates, comments and elements that
are hidden by attribute or inline style. The rendering emits all remaining text: blocks on lines
of their own, paragraphs and headings with an empty line around them, list items with their
marker and indent, and table cells aligned in columns.

A null page gives a null text; an empty page, or one without visible text, an empty one. Broken
markup never fails: a ``<`` that opens no tag is text. Elements nested deeper than
``MAX_DEPTH`` become siblings at that depth, with all their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.sources.tables import read_table

MAX_DEPTH = 150
#: Longer cells don't widen their column, so that one of them doesn't pad all other rows.
ALIGNED_CHARS = 60

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is read up to their end tag without looking for tags in it.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset("head script style template title iframe noembed noframes noscript datalist object "
                      "audio video canvas".split())
#: Elements of drawings and formulas that browsers don't show in place.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask pattern annotation annotation-xml".split())
#: Blocks with an empty line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address form li dt dd tr td th thead tbody tfoot "
    "caption figcaption legend details summary dialog option optgroup center search menu".split())

#: For a start tag: the open elements that it closes, and those at which the search for them ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]++|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'/=][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"']\S*+)))?""")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
_NUMBER = re.compile(r"\s*(\d{1,4})")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I) for tag in RAW}
_LINE_START = re.compile(r"(?<=\n)(?=[^\n])")


def _attributes(source: str) -> dict[str, str]:
    """Values by name in lower case; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class Element:
    """A node of the tree; children are elements and strings."""

    __slots__ = ("tag", "hidden", "numbers", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        named = _attributes(attributes) if attributes else {}
        self.hidden = tag in INVISIBLE or "hidden" in named or bool(_HIDING_STYLE.search(named.get("style", "")))
        numbers = {name: _NUMBER.match(named.get(name, "")) for name in ("start", "colspan")} if tag in ("ol", "td", "th") else {}
        self.numbers = {name: int(match[1]) for name, match in numbers.items() if match}
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """The tree of a page."""
    root = Element("html")
    path = [root]
    at = 0
    drawings = False

    def close(tags: set[str], until: set[str]) -> None:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in until:
                return
            if path[depth].tag in tags:
                del path[depth:]
                return

    def open_element(tag: str, attributes: str = "") -> Element:
        element = Element(tag, attributes)
        path[min(len(path), MAX_DEPTH) - 1].children.append(element)
        if tag not in VOID:
            path[MAX_DEPTH - 1:] = path[MAX_DEPTH - 1:MAX_DEPTH]
            path.append(element)
        return element

    last_end = html.rfind(">")
    while at < len(html):
        if at > last_end:  # no tag ends from here on, so the rest is text up to an open comment
            path[-1].children.append(unescape(html[at:].partition("<!--")[0]))
            break
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                path[-1].children.append(unescape(token[0]))
            continue
        tag = tag.lower()
        if token[1]:
            close({tag}, {"table"} - {tag} if tag not in ("body", "html") else {tag})
            continue
        if tag in CLOSES:
            close(*CLOSES[tag])
            if tag in ("thead", "tbody", "tfoot", "tr"):
                close(CLOSES["td"][0], {"table"})
                close({"tr"}, {"table"})
            if tag in ("td", "th") and path[-1].tag in ("table", "thead", "tbody", "tfoot"):
                open_element("tr")
        elif tag in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
        drawings = drawings or tag in ("svg", "math")
        drawn = drawings and any(element.tag in ("svg", "math") for element in path)
        if drawn and tag == "text":
            path[-1].children.append(" ")  # labels stand apart
        element = open_element(tag, token[3])
        if drawn:
            element.hidden = element.hidden or tag in UNDRAWN
        if drawn and token[3].endswith("/"):
            if tag not in VOID:
                path.pop()
        elif tag in RAW:
            end = _RAW_END[tag].search(html, at)
            path.pop().children.append(unescape(html[at:end.start()]) if tag == "textarea" else html[at:end.start()])
            at = end.end()
    return root


def _flow(element: Element) -> Iterator[Element | str]:
    """Text, line breaks and blocks of an element, looking through inline elements."""
    for child in element.children:
        if isinstance(child, str) or child.tag in BLOCKS or child.tag == "br":
            yield child
        elif not child.hidden:
            yield from _flow(child)


def render(element: Element) -> str:
    """The visible text of an element."""
    out: list[tuple[bool, str]] = []
    line: list[str] = []

    def end_line() -> None:
        text = " ".join("".join(line).replace("\xa0", " ").split())
        if text:
            out.append((False, text))
        line.clear()

    for item in _flow(element):
        if isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            end_line()
        elif not item.hidden:
            end_line()
            text = _LAYOUTS.get(item.tag, render)(item)
            if text:
                out.append((item.tag in SPACED, text))
    end_line()
    parts = []
    for (spaced, text), before in zip(out, [None, *out]):
        if before:
            parts.append("\n\n" if spaced or before[0] else "\n")
        parts.append(text)
    return "".join(parts)


def _preformatted(element: Element) -> str:
    return "".join("\n" if isinstance(item, Element) and item.tag == "br" else item if isinstance(item, str)
                   else "" if item.hidden else render(item) for item in _flow(element)).strip("\n").rstrip()


def _list(element: Element) -> str:
    lines = []
    number = element.numbers.get("start", 1)
    for item in _flow(element):
        if isinstance(item, Element) and (item.hidden or item.tag == "br"):
            continue
        text = " ".join(item.split()) if isinstance(item, str) else _LAYOUTS.get(item.tag, render)(item)
        if isinstance(item, Element) and item.tag == "li":
            marker = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            text = text and marker + _LINE_START.sub(" " * len(marker), text)
        if text:
            lines.append(text)
    return "\n".join(lines)


def _table(element: Element) -> str:
    """Rows of cells padded to the width of their column; other content before the rows."""
    before, rows = [], []

    def collect(part: Element) -> None:
        for item in _flow(part):
            if isinstance(item, str):
                before.append(" ".join(item.split()))
            elif item.hidden or item.tag == "br":
                continue
            elif item.tag in ("thead", "tbody", "tfoot"):
                collect(item)
            elif item.tag == "tr":
                row = []
                for cell in _flow(item):
                    if isinstance(cell, str):
                        before.append(" ".join(cell.split()))
                    elif not cell.hidden and cell.tag != "br":
                        row += [render(cell).split("\n")] + [[""]] * (min(cell.numbers.get("colspan", 1), 100) - 1)
                rows.append(row)
            else:
                before.append(render(item))

    collect(element)
    widths = [max((len(line) for cell in column for line in cell if len(line) <= ALIGNED_CHARS), default=0)
              for column in zip_longest(*rows, fillvalue=[""])]
    lines = [text for text in before if text]
    for row in rows:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return "\n".join(line for line in lines if line)


_LAYOUTS = {"ul": _list, "ol": _list, "menu": _list, "table": _table, "pre": _preformatted}


def visible_text(html: Column) -> Column:
    """Text of a column of pages."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: render(parse(page)), na_action="ignore")

    return rendered(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", "url", visible_text(F.col("html").cast("string")).alias("text"))
