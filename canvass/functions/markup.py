"""Parse anchors and tables from an HTML string, handling malformed markup as a browser would.

This is the per-page parser behind ``canvass.functions.html``. It depends only on the standard library.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from html import unescape
from html.entities import html5

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_ATTRIBUTES = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""

# Elements whose content is not parsed as markup.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)

# Matches all non-text content, in order: raw text elements, tags, comments, then doctypes and similar declarations.
_MARKUP = re.compile(
    "<(?:"
    + "".join(
        rf"{name}{_ATTRIBUTES}.*?(?:</{name}{_ATTRIBUTES}>?|\Z)|"
        for name in _RAW_TEXT_TAGS
    )
    + rf"/?[a-z][^\s/>]*+(?:{_ATTRIBUTES}>?|\Z)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#x[0-9a-f]+;?|([a-z0-9]+[;=]?))", _FLAGS)
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_CELL_TAGS = ("td", "th")


def _compile_tag_pattern(names: str) -> re.Pattern:
    """Compile a regex for the named tags that captures the name, attributes and content up to the next such tag."""
    content_pattern = (
        rf"(?:[^<]++|(?!</?(?:{names}){_ATTRIBUTES}>)(?:{_MARKUP.pattern}|<))*+"
    )
    return re.compile(
        rf"(?:<(/?(?:{names}))({_ATTRIBUTES})>|\A)({content_pattern})", _FLAGS
    )


_ANCHOR_TAG_PATTERN = _compile_tag_pattern("a")
_TABLE_TAG_PATTERN = _compile_tag_pattern(
    "t[drh]|table|thead|tbody|tfoot|caption|colgroup"
)


def _decode_entities(text: str) -> str:
    # Truncate to eight digits: that already exceeds every code point, and Python rejects very long integer strings.
    return unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _extract_text(html: str) -> str:
    return (
        "".join(map(_decode_entities, _MARKUP.split(html)))
        if "<" in html
        else _decode_entities(html)
    ).strip()


def _extract_href(attributes: str) -> str | None:
    """Return the first ``href`` value. Inside an attribute, ``&copy=1`` is a query parameter, not an entity."""
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return _ENTITY.sub(
                lambda entity: (
                    html5.get(entity[1], entity[0])
                    if entity[1]
                    else _decode_entities(entity[0])
                ),
                "".join(value_groups),
            )
    return None


def _parse_anchors(html: str) -> list[tuple[str | None, str]]:
    return [
        (_extract_href(attributes), _extract_text(content))
        for tag, attributes, content in _ANCHOR_TAG_PATTERN.findall(html)
        if len(tag) == 1
    ]


@dataclass(slots=True)
class _Element:
    """A table, row or cell, with the index range of the HTML fragments it spans."""

    tag: str
    start: int
    end: int


def _parse_table_elements(html: str) -> tuple[list[_Element], list[str]]:
    """Return the tables, rows and cells in document order, and the HTML fragments between their tags."""
    tokens = _TABLE_TAG_PATTERN.findall(html)
    elements: list[_Element] = []
    stack: list[_Element] = []

    def open_element(tag: str, index: int) -> None:
        elements.append(_Element(tag, index, len(tokens)))
        stack.append(elements[-1])

    for index, (tag, _, _) in enumerate(tokens):
        tag = tag.lower()
        enclosing_tag = stack[-1].tag if stack else None
        if tag == "table" and (enclosing_tag is None or enclosing_tag in _CELL_TAGS):
            open_element(tag, index)
        elif enclosing_tag is None:
            continue
        elif tag in _CELL_TAGS:
            if enclosing_tag in _CELL_TAGS:
                stack.pop().end = index
            elif enclosing_tag == "table":
                open_element("tr", index)
            open_element(tag, index)
        elif tag in ("/td", "/th"):
            if enclosing_tag == tag[1:]:
                stack.pop().end = index
        else:
            # Any other table-related tag closes the row. A <table> outside a cell also closes the current table.
            while stack[-1].tag != "table":
                stack.pop().end = index
            if tag in ("table", "/table"):
                stack.pop().end = index
            if tag in ("table", "tr"):
                open_element(tag, index)
    return elements, [fragment for _, _, fragment in tokens]


def anchors(html: str) -> list[tuple[str, str]]:
    """Return the href and text of each anchor that has an href, in document order."""
    return [(href, text) for href, text in _parse_anchors(html) if href is not None]


def data_tables(html: str) -> list[tuple[int, list[str], list[list[str]]]]:
    """Return the index, column names and rows of each table that contains no nested table.

    The first row is the header only if all its cells are ``th``; otherwise the column names are empty.
    """
    elements, fragments = _parse_table_elements(html)
    tables: list[tuple[_Element, list[list[_Element]]]] = []
    for element in elements:
        is_in_last_table = bool(tables) and element.start < tables[-1][0].end
        if element.tag == "table":
            if is_in_last_table:
                tables[-1][1].clear()
            tables.append((element, []))
        elif is_in_last_table and element.tag == "tr":
            tables[-1][1].append([])
        elif is_in_last_table:
            tables[-1][1][-1].append(element)

    parsed_tables = []
    for table_no, (_, rows) in enumerate(tables):
        if rows:
            texts = [
                [
                    _extract_text("<br>".join(fragments[cell.start : cell.end]))
                    for cell in row
                ]
                for row in rows
            ]
            has_header = {cell.tag for cell in rows[0]} == {"th"}
            parsed_tables.append(
                (table_no, texts[0], texts[1:]) if has_header else (table_no, [], texts)
            )
    return parsed_tables


def table_rows(
    html: str, table_no: int, width: int
) -> list[list[tuple[str, str | None]] | None] | None:
    """Return the text and first link of each ``td`` in one table, row by row, including nested rows and cells.

    Rows without exactly ``width`` such cells are ``None``. Returns ``None`` if the table is missing.
    """
    elements, fragments = _parse_table_elements(html)
    tables, rows, cells = (
        [element for element in elements if element.tag == tag]
        for tag in ("table", "tr", "td")
    )

    def find_descendant_indices(parent: _Element, candidates: list[_Element]) -> range:
        return range(
            *(
                bisect_left(candidates, bound, key=lambda element: element.start)
                for bound in (parent.start, parent.end)
            )
        )

    def parse_cell(cell: _Element) -> tuple[str, str | None]:
        content = "<br>".join(fragments[cell.start : cell.end])
        return _extract_text(content), next(
            (href for href, _ in _parse_anchors(content)), None
        )

    if len(tables) <= table_no:
        return None
    cell_ranges = (
        find_descendant_indices(rows[i], cells)
        for i in find_descendant_indices(tables[table_no], rows)
    )
    return [
        [parse_cell(cells[i]) for i in cell_range] if len(cell_range) == width else None
        for cell_range in cell_ranges
    ]
