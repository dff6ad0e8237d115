"""Tests for parsing a single page. All markup is synthetic, and much of it is deliberately malformed."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from dropsift.functions.pages import PageLayout, PageParts, parse_page
from dropsift.functions.regular_pages import RegexPageParser
from dropsift.sources.inputs import read_table
from tests.builders import LAYOUT, make_listing_page, make_df

LINK = 'class="exp-domain-link"'


def wrap_in_listing(markup: str) -> str:
    return f'<div id="{LAYOUT.listing_id}">{markup}</div>'


def wrap_in_cell(markup: str) -> str:
    return wrap_in_listing(f"<table><tr><td>{markup}</td></tr></table>")


def test_parses_all_page_parts():
    page = make_listing_page(
        ["a.com", "b.net", "a.com"], ranks=["1.5", " n/a ", "<b>2</b>"]
    )
    assert parse_page(page) == PageParts(
        LAYOUT.expected_title,
        ["1", "2", "Next"],
        ["a.com", "b.net", "a.com"],
        ["1.5", "n/a", "2"],
    )


@pytest.mark.parametrize(
    "html", [None, "", "just text", "<h1>Slow down", "<a href='", "<!-- never closed"]
)
def test_non_listing_page_returns_empty_parts(html):
    assert parse_page(html) == PageParts(None, [], None, None)


@pytest.mark.parametrize(
    ("markup", "names"),
    [
        ('<a class="x EXP-Domain-Link">a.com</a>', ["a.com"]),
        ("<A CLASS=exp-domain-link>A.com</A>", ["A.com"]),
        ("<a title='rank > 0' class='new\texp-domain-link'>a.com</a>", ["a.com"]),
        (f"<span {LINK}><b>a</b>.com</span>", ["<b>a</b>.com"]),
        (f"<a {LINK}><B Title=x>a</B><WBR/>.com</a>", ['<b title="x">a</b><wbr>.com']),
        (f"<a {LINK}> a.com\t\n</a>", [" a.com\t\n"]),
        (f"<a {LINK}>a&amp;b&nbsp;c</a>", ["a&amp;b&nbsp;c"]),
        (f'<a {LINK}>a&#38;b\xa0c>&eacute;"</a>', ['a&amp;b&nbsp;c&gt;é"']),
        (f"<a {LINK}></a>", [""]),
        (f"<a {LINK}><b>a.com", ["<b>a.com</b>"]),
        (f"<a {LINK}>a.com<a {LINK}>b.com", ["a.com", "b.com"]),
        (f"<i {LINK}>a<i {LINK}>b</i></i>", [f"a<i {LINK}>b</i>", "b"]),
        (
            f"<table><tr><td><a {LINK}>in.com</a></table><a {LINK}>after.com</a>",
            ["in.com", "after.com"],
        ),
        (f"</div><a {LINK}>a.com</a>", ["a.com"]),
        (f"<a {LINK}><svg/>a.com</a>", ["<svg></svg>a.com"]),
        (
            f"<a {LINK}><svg><title/><g x='1'/></svg>a.com</a>",
            ['<svg><title></title><g x="1"></g></svg>a.com'],
        ),
        (
            f"<a {LINK}><math x=1/>a</math><b/>.com</a>",
            ['<math x="1/">a</math><b>.com</b>'],
        ),
        (f"<a {LINK}><p>a.com</a> sold", ["", "a.com"]),
        (f"<a {LINK}><p>a.com</p></a> sold", ["<p>a.com</p>"]),
        (
            f"<a {LINK}><b>x<div>y<p><i>a.com</a> sold",
            ["<b>x</b>", "y", "<i>a.com</i>"],
        ),
        (f"<a {LINK}><div>a.com<a {LINK}>b.com", ["", "a.com", "b.com"]),
        ('<a class="exp-domain-links">a.com</a>', []),
        ('<a data-class="exp-domain-link" class="not-exp-domain-link">a.com</a>', []),
        ('<a class="x\xa0exp-domain-link">a.com</a>', []),
        ('<a class="exp-domain-lin\u212a">a.com</a>', []),
        (f'<a class="other" {LINK}>a.com</a>', []),
        (f"<!-- <a {LINK}>a.com</a> -->", []),
        (f"<script>write('</td></table><a {LINK}>a.com</a>')</script>", []),
        (f"<a title='<a {LINK}>'>a.com</a>", []),
    ],
)
def test_extracts_names_from_cell(markup, names):
    assert parse_page(wrap_in_cell(markup)).names == names


@pytest.mark.parametrize(
    ("html", "names"),
    [
        (wrap_in_listing("<table></table>"), []),
        (
            wrap_in_listing("<div><p>Loading</div>")
            + f"<table><tr><td><a {LINK}>outside.com</a></table>",
            None,
        ),
        (
            f"<table><tr><td><a {LINK}>before.com</a></table>"
            + wrap_in_cell(f"<a {LINK}>a.com</a>"),
            ["a.com"],
        ),
        (
            wrap_in_listing(
                f"<table><tr><td><a {LINK}>a.com</table><table><tr><td><a {LINK}>b.com</table>"
            ),
            ["a.com"],
        ),
        (wrap_in_listing("") + wrap_in_cell(f"<a {LINK}>second-wrapper.com</a>"), None),
        (
            wrap_in_listing(
                f"<table><a {LINK}>between-cells.com</a><tr><td {LINK}>cell.com</table>"
            ),
            ["cell.com"],
        ),
        (
            f"<!-- {wrap_in_listing('')} -->" + wrap_in_cell(f"<a {LINK}>a.com</a>"),
            ["a.com"],
        ),
        (
            f'<div id="{LAYOUT.listing_id}"><table><tr><td><a {LINK}>cut-off.co',
            ["cut-off.co"],
        ),
    ],
)
def test_parses_only_first_table_of_first_wrapper(html, names):
    assert parse_page(html).names == names


def test_rank_is_the_second_cell_of_the_nearest_row():
    page = wrap_in_listing(
        f"<table><tr><td><a {LINK}>a.com</a><td>1<td><table><tr><th><a {LINK}>b.com</a><td>2</table>"
        f"<tr><td>x<td>3<td><a {LINK}>c.com</a><tr><td><a {LINK}>d.com</a></table>"
    )
    assert parse_page(page)[2:] == (
        ["a.com", "b.com", "c.com", "d.com"],
        ["1", "2", "3", ""],
    )


def test_title_is_decoded_and_trimmed():
    assert parse_page(
        make_listing_page([], title="\n Dropped <small>(a &#62; b &amp; c)</small> ")
    ).title == ("Dropped (a > b & c)")


def test_parses_only_first_pager_list():
    page = f'<ul><li>2023</ul><div id="{LAYOUT.pager_id}"><ul><li><a>1</a><li>+7<li> 9</ul><ul><li>500</ul></div>'
    assert parse_page(page).pager_items == ["1", "+7", " 9"]


def test_parses_custom_layout():
    layout = PageLayout(title_id="t", pager_id="p", listing_id="l", link_class="Name#1")
    page = "<b id=t>Hi</b><nav id=p><ul><li>3</ul></nav><main id=l><table><tr><td><a class=name#1>x</a><td>4"
    assert parse_page(page, layout) == PageParts("Hi", ["3"], ["x"], ["4"])


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", "<b>", '<i x="', "<", "&", "<div>", "</i>", "<tr><td>", "<a><div>"],
)
def test_parses_pathological_markup_within_time_limit(piece):
    start_time = time.perf_counter()
    parse_page(wrap_in_cell(f"<a {LINK}>" + piece * 50_000))
    assert time.perf_counter() - start_time < 10


def assert_jvm_agrees_with_python(pages) -> float:
    """Assert that both parsers agree on pages the JVM parser supports, and return the fraction supported."""
    parser = RegexPageParser(LAYOUT)
    outline = F.col("outline")
    supported_pages = pages.select(
        "html", parser.outline(F.col("html")).alias("outline")
    ).filter(parser.is_regular(outline))
    rows = supported_pages.select("html", *parser.parts(outline).values()).collect()
    for html, *parts in rows:
        expected = parse_page(html)
        page_numbers = [
            item for item in expected.pager_items if re.fullmatch(r"\+?[0-9]+", item)
        ]
        assert PageParts(*parts) == expected._replace(pager_items=page_numbers), html
    return len(rows) / pages.count()


def test_jvm_parser_supports_most_captured_pages(spark, data_root):
    assert (
        assert_jvm_agrees_with_python(
            read_table(spark, str(data_root / "sf0.01"), "listing_pages")
        )
        > 0.9
    )


def test_jvm_parser_supports_very_long_page(spark):
    page = (
        f"<script>{'a<b;' * 100_000}</script>"
        + make_listing_page(["x&amp;" * 20_000, *map(str, range(20_000))])
        + "🌿"
    )
    assert assert_jvm_agrees_with_python(make_df(spark, "html string", [(page,)])) == 1


def test_jvm_parser_skips_page_with_reordered_parts(spark):
    page = (
        make_listing_page(["a.com"]).replace(LAYOUT.title_id, "other")
        + f"<h2 id={LAYOUT.title_id}>Last</h2>"
    )
    assert assert_jvm_agrees_with_python(make_df(spark, "html string", [(page,)])) == 0


def test_jvm_parser_matches_python_on_fuzzed_pages(spark):
    tags = "a b i span div p h2 ul li table tbody thead tr td th caption select script title wbr body".split()
    ids = (LAYOUT.title_id, LAYOUT.listing_id, LAYOUT.pager_id)
    fuzz_tokens = [
        *(f"<{slash}{tag}>" for tag in [*tags, "TD", "B"] for slash in ("", "/")),
        *(f"<{tag} {LINK}>" for tag in ("a", "span", "tr", "td")),
        *(
            f"<{tag} id={quote}{value}{quote}>"
            for value in ids
            for tag in ("div", "td")
            for quote in ("", "'")
        ),
        *(f" id={value}" for value in ids),
        *"<!-- --> <!--> <!--<tr>--> < > <1 <2> <4 / = ' 7 + é &amp; &GT; &gt; &#55; &nbsp; &plus; &".split(),
        *[
            " ",
            "\n",
            "\r",
            "\t",
            "\xa0",
            '"',
            " class=x",
            f" {LINK}",
            " title='<a>'",
            " title='1>2'",
        ],
    ]
    page = "<head><title>x</title></head><nav><ul><li>9</ul></nav>" + make_listing_page(
        ["a.com", "<b>b</b>.com", ""],
        title="A <small>&gt; 0</small>",
        ranks=["1", "<b>2</b>", ""],
    ).replace("<table>", "<div><label><input></label></div><table>")
    tokens = re.findall(
        r"</?\w+|>|[^<>]+",
        page.replace("2024-01-01", "<table><tr><td>x<br></table>", 1),
    )

    rng, pages = random.Random(10), []
    for _ in range(20_000):
        mutated = list(tokens)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(mutated) + 1)
            mutated[start : start + rng.choice([0, 0, 0, 1, 2, 3])] = rng.choices(
                fuzz_tokens, k=rng.randint(0, 2)
            )
        pages.append(("".join(mutated),))
    assert (
        0.1 < assert_jvm_agrees_with_python(make_df(spark, "html string", pages)) < 0.9
    )
