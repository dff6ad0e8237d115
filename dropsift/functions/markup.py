"""Lenient per-page HTML parser. Spark has no built-in function that can match tags in malformed HTML.

Handles omitted end tags, void, raw-text and self-closing elements, and links that end inside a block. Does not
reopen misnested formatting elements, as in ``<b><i></b></i>``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import escape, unescape

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title xmp".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hr li main menu nav ol p pre section summary table ul".split()
)
_FOREIGN_TAGS = ("math", "svg")
_HTML_INTEGRATION_TAGS = ("desc", "foreignobject", "mi", "mn", "mo", "ms", "mtext")
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = (
    _CELL_TAGS | _TABLE_SECTION_TAGS | {"caption", "col", "colgroup", "tr"}
)

# Scope boundaries: the search for an open element to close stops at these tags.
_SCOPE_TAGS = _CELL_TAGS | {"caption", "table"}
_INLINE_SCOPE_TAGS = _SCOPE_TAGS | _BLOCK_TAGS
_IMPLICIT_CLOSE_SCOPES = {
    "li": _INLINE_SCOPE_TAGS - {"address", "div", "p"},
    "table": _SCOPE_TAGS,
}

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_TOKEN = re.compile(
    r"""(?P<text> (?: [^<]++ | <(?![a-z/!?]) )*+ )
    (?: < (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
          (?P<attributes> (?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+ ) (?P<closed>>?)
      | (?P<comment> <!-- (?:-?>|.*?(?:--!?>|\Z)) )
      | <[^>]*+>? )?""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*) (?: \s*=\s* (?:"([^"]*)"|'([^']*)'|(\S*)) )?""", _FLAGS
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", _FLAGS) for tag in RAW_TEXT_TAGS
}


class Markup(str):
    """An end tag, comment or script. Included verbatim in inner HTML and excluded from text content."""


class Element:
    """A start tag. ``first:last`` is the slice of page nodes it contains, and ``cells`` lists the cells in its row.

    If several elements end in the node at ``last``, that node's first ``closes`` characters are also content.
    """

    __slots__ = ("tag", "attributes", "first", "last", "closes", "scope", "cells")

    def __init__(
        self, tag: str, attributes: dict[str, str], first: int, parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.first = first
        self.last = first
        self.closes = 0
        self.scope = parent and (parent if parent.tag in _SCOPE_TAGS else parent.scope)
        self.cells = parent.cells if parent and tag != "tr" else []
        if tag in _CELL_TAGS:
            self.cells.append(self)


class Page:
    """A page parsed into a flat list of text, element and markup nodes, with every element closed."""

    def __init__(self, html: str):
        self.nodes: list[str | Element] = []
        self.by_id: dict[str, Element] = {}
        self._open = [Element("", {}, 0, None)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        position = 0
        while position < len(html):
            position = self._read_token(html, position)
        self._close_from(1)

    def elements(self, parent: Element) -> list[Element]:
        """Return all descendant elements of ``parent`` in document order."""
        return [
            node
            for node in self.nodes[parent.first : parent.last]
            if isinstance(node, Element)
        ]

    def text(self, element: Element) -> str:
        """Return the element's text content, with tags removed and entities decoded."""
        return "".join(
            unescape(node)
            for node in self.nodes[element.first : element.last]
            if type(node) is str
        )

    def inner_html(self, element: Element) -> str:
        """Return the element's inner HTML as a browser would serialize it."""
        end_tags = self.nodes[element.last][: element.closes] if element.closes else ""
        return (
            "".join(map(_serialize_node, self.nodes[element.first : element.last]))
            + end_tags
        )

    def _read_token(self, html: str, position: int) -> int:
        token = _TOKEN.match(html, position)
        text, slash, tag, attributes, closed, comment = token.groups()
        position = token.end()
        if text:
            self.nodes.append(text)
        if comment:
            self.nodes.append(Markup(comment))
        elif closed and slash:
            self._end(tag.lower())
        elif closed:
            is_foreign = (tag := tag.lower()) in _FOREIGN_TAGS or self._depth(
                _FOREIGN_TAGS, _HTML_INTEGRATION_TAGS
            )
            self._start(tag, attributes)
            if (
                is_foreign
                and self._open[-1].tag == tag
                and _ATTRIBUTE.sub("", attributes).endswith("/")
            ):
                self._close_from(len(self._open) - 1)
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END[tag].search(html, position)
                position = end_match.start() if end_match else len(html)
                self.nodes.append(Markup(html[token.end() : position]))
        return position

    def _start(self, tag: str, attributes: str) -> None:
        if tag in TABLE_PART_TAGS and not self._return_to_table(tag):
            return
        if tag == "a":
            self._end_link()
        if tag in _IMPLICIT_CLOSE_SCOPES:
            self._close_from(self._depth((tag,), _IMPLICIT_CLOSE_SCOPES[tag]))
        if tag in _BLOCK_TAGS:
            self._close_from(self._depth(("p",), _SCOPE_TAGS))
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._close_from(len(self._open) - 1)
        # For a block inside a link, add placeholders around its start tag in case the link ends inside the block.
        placeholders = (
            [Markup()] if tag in _BLOCK_TAGS and self._depths["a"][-1] else []
        )
        self.nodes += placeholders
        self._insert(tag, attributes)
        self.nodes += placeholders

    def _end_link(self) -> None:
        """Close the open link. If it contains an open block, end the link before the block and clone it inside."""
        if not (depth := self._depth(("a",), _SCOPE_TAGS)):
            return
        link = self._open[depth]
        pending_inlines = []
        blocks = []
        for element in self._open[depth:]:
            self._depths[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                end_tags = ""
                for inline in reversed(pending_inlines):
                    inline.last, inline.closes = element.first - 2, len(end_tags)
                    end_tags += f"</{inline.tag}>"
                self.nodes[element.first - 2] = Markup(end_tags)
                self.nodes[element.first] = Element(
                    "a", link.attributes, element.first + 1, element
                )
                pending_inlines = [self.nodes[element.first]]
                blocks.append(element)
            else:
                pending_inlines.append(element)
        self._open[depth:] = blocks + pending_inlines
        for element_depth, element in enumerate(self._open[depth:], start=depth):
            self._depths[element.tag].append(element_depth)
        self._close_from(depth + len(blocks))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._end_link()
        if tag in ("a", "body", "html"):
            return
        scope = (
            ("table",)
            if tag in TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS if tag in _BLOCK_TAGS else _INLINE_SCOPE_TAGS
        )
        self._close_from(
            self._depth(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), scope)
        )

    def _insert(self, tag: str, attributes: str = "") -> None:
        element = Element(
            tag, _parse_attributes(attributes), len(self.nodes) + 1, self._open[-1]
        )
        self.nodes.append(element)
        if "id" in element.attributes:
            self.by_id.setdefault(element.attributes["id"], element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _depth(self, tags: Iterable[str], scope: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if a ``scope`` element is nested deeper."""
        depth = max([self._depths[tag][-1] for tag in tags])
        if 0 < depth < len(self._open) - 1 and any(
            self._depths[tag][-1] > depth for tag in scope
        ):
            return 0
        return depth

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.last = len(self.nodes)
            self.nodes.append(Markup(f"</{element.tag}>"))

    def _return_to_table(self, tag: str) -> bool:
        """Close or insert elements until the table part's parent is current. Return False if no table is open."""
        if not (depth := self._depths["table"][-1]):
            return False
        levels = 2 if tag in _CELL_TAGS else 1 if tag == "tr" else 0
        for parent_tags, implied_tag in (
            (_TABLE_SECTION_TAGS, "tbody"),
            (("tr",), "tr"),
        )[:levels]:
            depth += 1
            if depth == len(self._open) or self._open[depth].tag not in parent_tags:
                self._close_from(depth)
                self._insert(implied_tag)
        self._close_from(depth + 1)
        return True


def _parse_attributes(source: str) -> dict[str, str]:
    """Return decoded attribute values keyed by lowercase name, keeping the first of any duplicates."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(source):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return attributes


def _serialize_node(node: str | Element) -> str:
    if isinstance(node, Element):
        attributes = node.attributes.items()
        pairs = (
            ' {}="{}"'.format(name, _escape_text(value).replace('"', "&quot;"))
            for name, value in attributes
        )
        return f"<{node.tag}{''.join(pairs)}>"
    return node if isinstance(node, Markup) else _escape_text(unescape(node))


def _escape_text(text: str) -> str:
    return escape(text, quote=False).replace("\xa0", "&nbsp;")
