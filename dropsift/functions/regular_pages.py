"""Column expressions that parse listing pages with a regular structure inside the JVM.

A regex cannot parse arbitrarily nested tags, but it can recognize pages with predictable nesting, which covers
nearly all generated pages. On these regular pages the title comes first and the pager last, each name is the only
content of the first cell in its row, and no tag contains a ``<``. The patterns accept only such pages and produce
the same result for them as ``parse_page``.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropsift.functions.markup import RAW_TEXT_TAGS, TABLE_PART_TAGS
from dropsift.functions.pages import WHITE_SPACE, PageLayout

# Entities allowed in the title of a regular page, in decoding order.
_TITLE_ENTITIES = {"&gt;": ">", "&#62;": ">", "&lt;": "<", "&amp;": "&"}

_TAG_NAME = "[a-z][a-z0-9]*+"
_TAG = r"""<(?:[^>"']++|"[^"]*"|'[^']*')*+>"""
_INLINE_TAG_PATTERN = "b|em|i|small|span|strong"
_RAW_TEXT_TAG_PATTERN = "|".join(sorted(RAW_TEXT_TAGS))
_TABLE_PART_PATTERN = "|".join(sorted(TABLE_PART_TAGS))
_BETWEEN_CELLS = r"<(?:table|/?(?:tr|tbody|tfoot|thead|col|colgroup)|/t[dh]|/caption)\b"
_COMMENT = r"<!--(?!-?>)(?>.*?--!?>)"

# Ids and classes must not contain entities, so they can be compared without decoding.
_ATTRIBUTE = (
    r"""(?:(?:id|class)=(?:"[^"<&]*"|'[^'<&]*'|[^\s"'<>&]++)"""
    r"""|(?!id\b|class\b)[\w:.-]++(?:=(?:"[^"<]*"|'[^'<]*'|[^\s"'<>]++))?)"""
)

# Inner HTML that a browser would serialize unchanged.
_NAME_TEXT = r"(?:[^<>&\xa0\r]+|&(?:amp|nbsp|lt|gt);)"
_NAME = rf"(?-i:(?:{_NAME_TEXT}|<wbr>|<b>{_NAME_TEXT}*+</b>|<i>{_NAME_TEXT}*+</i>)*+)"

# An outline has one entry per row, plus a final one for the rest of the page. No field can contain the delimiters.
_ENTRY_REPLACEMENT = "${title}<1${name}<2${rank}<3${pager}<4${complete}"


class RegexPageParser:
    """Builds the column expressions that parse pages with a given layout."""

    def __init__(self, layout: PageLayout):
        self._layout = layout
        self._link_class = _build_class_pattern(layout.link_class)
        self._part_id = _build_id_pattern(
            layout.title_id, layout.listing_id, layout.pager_id
        )
        self._plain = _build_tag_tail_without(f"{self._link_class}|{self._part_id}")

    def outline(self, html: Column) -> Column:
        """Extract the raw HTML of all fields into a compact delimited string in a single pass.

        The first match consumes the head of the page, each subsequent match a row, and the last the tail. On
        unsupported markup, ``.+`` consumes the remainder and the last entry is not marked ``complete``.
        """
        other_markup = self._other_markup
        head = rf"\A{other_markup('A')}(?:{self._title()}{other_markup('B')})?{self._start_of_listing()}"
        tail = rf"</table>{other_markup('C')}(?:{self._pager()}{other_markup('D')})?\z(?<=(?<complete>.))"
        row = rf"{self._row_with_name()}|<tr{self._plain}"
        pattern = rf"(?is)(?:(?!\A)|{head}){self._up_to_next_row()}(?:{row}|{tail})|.+"
        return F.regexp_replace(html, pattern, _ENTRY_REPLACEMENT)

    @staticmethod
    def is_regular(outline: Column) -> Column:
        """Check whether parsing reached the end of the page."""
        return (outline != "") & ~outline.endswith("<4")

    @staticmethod
    def parts(outline: Column) -> dict[str, Column]:
        """Extract the ``PageParts`` fields from the outline of a regular page. Only numeric pager items are kept."""
        title = F.when(
            ~outline.startswith("<1"),
            F.regexp_replace(F.substring_index(outline, "<1", 1), _TAG, ""),
        )
        for entity, character in _TITLE_ENTITIES.items():
            title = F.replace(title, F.lit(entity), F.lit(character))
        rank_cells = F.regexp_extract_all(outline, F.lit("(?s)<2>(.*?)<3"))
        return {
            "title": _trim_whitespace(title),
            "pager_items": F.regexp_extract_all(
                F.substring_index(outline, "<3", -1), F.lit(r">(\+?[0-9]+)<")
            ),
            "names": F.regexp_extract_all(outline, F.lit("<1((?:[^<]+|<(?!2))*+)<2>")),
            "rank_texts": F.transform(
                rank_cells,
                lambda cell: _trim_whitespace(F.regexp_replace(cell, _TAG, "")),
            ),
        }

    def _other_markup(self, suffix: str) -> str:
        """Build a pattern for markup without the title, listing or pager id. ``suffix`` keeps group names unique."""
        tag_tail = _build_tag_tail_without(self._part_id)
        raw_text = rf"<(?<raw{suffix}>{_RAW_TEXT_TAG_PATTERN}){tag_tail}(?:[^<]+|<(?!/\k<raw{suffix}>[\s/>]))*+"
        tag = rf"(?!{_BETWEEN_CELLS})(?:</{_TAG_NAME}>|<(?!(?:{_RAW_TEXT_TAG_PATTERN})\b){_TAG_NAME}{tag_tail})"
        # A page part may be nested in a cell of another table, but not between its cells.
        table_markup = rf"{_BETWEEN_CELLS}{tag_tail}\s*(?=</?(?:{_TABLE_PART_PATTERN})[\s>]|</table>)"
        return (
            rf"(?:[^<]+|{tag}|{table_markup}|{raw_text}|{_COMMENT}|<!doctype[^>]*>)*+"
        )

    def _title(self) -> str:
        text = rf"(?-i:[^<&\r]+|{'|'.join(_TITLE_ENTITIES)})"
        content = rf"(?:{text}|<(?<inline>{_INLINE_TAG_PATTERN}){self._plain}{text}*+</\k<inline>>)*+"
        start_tag = rf"<(?<heading>h[1-6]|div|span){_build_tag_tail_with_id(self._layout.title_id)}"
        return rf"{start_tag}(?<title>{content}</\k<heading>>)"

    def _pager(self) -> str:
        text, tag_tail = r"(?:[^<>&]+|&(?!#|plus))*+", self._plain
        item = rf"<li{tag_tail}(?:\s*<(?<button>a|span){tag_tail}{text}</\k<button>>\s*|{text})(?:</li>\s*)?"
        start_tag = rf"<(?:div|nav){_build_tag_tail_with_id(self._layout.pager_id)}"
        return rf"{start_tag}\s*<ul{tag_tail}\s*(?<pager>(?:{item})*+)</ul>"

    def _start_of_listing(self) -> str:
        """Build a pattern for the wrapper up to its table. End tags must be paired, so none closes the wrapper."""
        control = leaf = rf"[^<]+|<(?:br|img|input){self._plain}"
        for group_name in ("inner", "middle", "outer"):
            control = rf"{leaf}|<(?<{group_name}>label|option|select|div|{_INLINE_TAG_PATTERN}){self._plain}(?:{control})*+</\k<{group_name}>>"
        start_tag = rf"<div{_build_tag_tail_with_id(self._layout.listing_id)}"
        return rf"{start_tag}(?:{control}|<div{self._plain})*+<table{self._plain}"

    def _row_with_name(self) -> str:
        """Build a pattern for a domain row's first two cells. A leading ``>`` distinguishes a rank from no rank."""
        tag_tail = self._plain
        before_class = rf"(?:\s++(?!class\b|{self._part_id}){_ATTRIBUTE})*+"
        link = rf"<(?<link>a|span){before_class}\s+(?={self._link_class}){_ATTRIBUTE}{tag_tail}"
        rank = rf"(?<rank>>(?:[^<&\r]+|</?(?:{_INLINE_TAG_PATTERN}){tag_tail})*+)(?=</?t[abdr])"
        cell_attributes = tag_tail.removesuffix(">")
        return rf"<tr{tag_tail}\s*<td{tag_tail}\s*{link}(?<name>{_NAME})</\k<link>>\s*(?:</td>\s*)?<td{cell_attributes}{rank}"

    def _up_to_next_row(self) -> str:
        """Build a pattern for cells without a domain name and markup between cells. Only table tags can end a cell."""
        tag_tail = self._plain
        between_cells = rf"</t[dhr]>|\s+|</?(?:tbody|tfoot|thead){tag_tail}"
        content = rf"[^<]+|<(?!/?(?:{_TABLE_PART_PATTERN}|table|{_RAW_TEXT_TAG_PATTERN})\b)/?{_TAG_NAME}{tag_tail}|{_COMMENT}"
        inner_table = rf"<table{tag_tail}(?:{between_cells}|<tr{tag_tail}|<t[dh]{tag_tail}(?:{content})*+)*+</table>"
        return rf"(?:{between_cells}|<t[dh]{tag_tail}(?:{content}|{inner_table})*+)*+"


def _build_class_pattern(link_class: str) -> str:
    token = re.escape(link_class)
    return rf"""class=(?:{token}[\s>]|"(?:[^"]*?\s)??{token}[\s"]|'(?:[^']*?\s)??{token}[\s'])"""


def _build_id_pattern(*ids: str) -> str:
    value = f"(?:{'|'.join(map(re.escape, ids))})"
    return rf"""id=(?-i:{value}[\s>]|"{value}"|'{value}')"""


def _build_tag_tail_without(excluded_pattern: str) -> str:
    """Build a pattern for the rest of a tag after its name, where no attribute matches ``excluded_pattern``."""
    return rf"(?>(?=>)|(?:\s++(?!{excluded_pattern}){_ATTRIBUTE})*+\s*/?)>"


def _build_tag_tail_with_id(element_id: str) -> str:
    """Build a pattern for the rest of a tag after its name, where ``element_id`` is the only id."""
    other_attributes = rf"(?:\s++(?!id\b){_ATTRIBUTE})*+"
    return rf"{other_attributes}\s+(?={_build_id_pattern(element_id)}){_ATTRIBUTE}{other_attributes}\s*>"


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))
