"""Per-page parser that extracts the title, pager and listing from arbitrary HTML."""

from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

from dropsift.functions.markup import TABLE_PART_TAGS, Element, Page

WHITE_SPACE = " \t\n\f\r"


@dataclass(frozen=True)
class PageLayout:
    """Selectors for the parts of a listing page. Defaults to the listing site's ids, class and title."""

    title_id: str = "exp-title-text-TILE_NS11"
    pager_id: str = "tileTableTILE_NS11_paginate"
    listing_id: str = "tileTableTILE_NS11_wrapper"
    link_class: str = "exp-domain-link"
    expected_title: str = "Dropped Domains (PageRank > 0)"


class PageParts(NamedTuple):
    """Fields parsed from a page. ``names`` and ``rank_texts`` are parallel lists, or None without a listing table."""

    title: str | None
    pager_items: list[str]
    names: list[str] | None
    rank_texts: list[str] | None


def parse_page(html: str | None, layout: PageLayout = PageLayout()) -> PageParts:
    """Parse one page. Missing HTML is treated as an empty page."""
    page = Page(html or "")
    title = page.by_id.get(layout.title_id)
    pager = _find_first_element(page, layout.pager_id, "ul")
    table = _find_first_element(page, layout.listing_id, "table")
    links = _find_links(page, table, layout.link_class) if table else []
    return PageParts(
        title=page.text(title).strip(WHITE_SPACE) if title else None,
        pager_items=(
            [page.inner_html(item) for item in _find_leaf_elements(page, pager)]
            if pager
            else []
        ),
        names=[page.inner_html(link) for link in links] if table else None,
        rank_texts=(
            [_get_second_cell_text(page, link) for link in links] if table else None
        ),
    )


def _find_first_element(page: Page, parent_id: str, tag: str) -> Element | None:
    elements = page.elements(page.by_id[parent_id]) if parent_id in page.by_id else []
    return next((element for element in elements if element.tag == tag), None)


def _find_leaf_elements(page: Page, parent: Element) -> list[Element]:
    """Return the descendants with no child elements. Only these can be page numbers."""
    elements = page.elements(parent)
    return [
        elem
        for elem, next_elem in zip_longest(elements, elements[1:])
        if not next_elem or next_elem.first > elem.last
    ]


def _find_links(page: Page, table: Element, link_class: str) -> list[Element]:
    # Use bytes so lowercasing and splitting are ASCII-only, as for class names. Skip content between cells, which
    # browsers move out of the table (foster parenting).
    target_class = link_class.encode().lower()
    return [
        element
        for element in page.elements(table)
        if target_class in element.attributes.get("class", "").encode().lower().split()
        and (element.scope is not table or element.tag in TABLE_PART_TAGS)
    ]


def _get_second_cell_text(page: Page, link: Element) -> str:
    return page.text(link.cells[1]).strip(WHITE_SPACE) if len(link.cells) > 1 else ""
