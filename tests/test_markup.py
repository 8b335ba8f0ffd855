"""Tests for the HTML helpers against a reference tree built by the standard library's parser."""

from __future__ import annotations

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from forumflow.functions.markup import Page, text_of
from tests.model.markup import parse_html

HTML_FRAGMENTS = [
    *(
        "<div>",
        '<div class="x y">',
        "<DIV CLASS=x>",
        "</div>",
        "<a class='y' href=\"1>2\">",
        "</A>",
    ),
    *(
        "<b>",
        "</b>",
        "<br>",
        "<b/>",
        "</p>",
        "<!-- <div> -->",
        "<script>'</div>'</script>",
    ),
    *("글", " ", "\n", "a < b", "&amp;", "&nbsp;", "&#x27;", ">"),
]
pages = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join)


@given(pages)
@settings(max_examples=500, deadline=None)
def test_page_text_matches_reference_parser(html):
    assert text_of(html) == parse_html(html).text("\n")


@given(pages, st.sampled_from(["div", ".x", "div.x.y", ".x a", "div div b", "a.y b"]))
@settings(max_examples=1000, deadline=None)
def test_selected_elements_match_reference_parser(html, selector):
    page = Page(html)
    actual = [
        (page.text(element, "|"), page.attribute(element, "href"))
        for element in page.all(selector)
    ]
    assert actual == [
        (node.text("|"), node.attribute("href"))
        for node in parse_html(html).all(selector)
    ]


@given(pages)
@settings(max_examples=500, deadline=None)
def test_removing_elements_preserves_remaining_content(html):
    root, page = parse_html(html), Page(html)
    for node in root.all(".y"):
        node.parent.children.remove(node)
    page = page.without(page.all(".y"))
    assert [page.text(div, "|") for div in page.all("div")] == [
        div.text("|") for div in root.all("div")
    ]


def test_url_parameters_resembling_entities_are_preserved():
    page = Page('<a href="?a=1&amp;b=2&section=3&copy=4&#38;c">')
    assert page.attribute(page.first("a"), "href") == "?a=1&b=2&section=3&copy=4&c"


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    start_time = time.process_time()
    page = Page("<p>x" * 100_000 + "</div>" * 100_000 + "<a " * 100_000)
    assert len(page.all("p p")) == 99_999
    assert time.process_time() - start_time < 20


def test_selector_matches_are_cached_across_rows():
    cells = (
        f'<th class="x">-</th><td class="x">{n}</td>' if n % 3 else ""
        for n in range(10)
    )
    page = Page("".join(f"<tr>{row}</tr>" for row in cells))
    rows = page.all("tr")
    assert page.first("td.x", rows[0]) is None
    page._tags = None
    actual = [page.text(page.first("td.x", row)) for row in rows]
    assert actual == [str(n) if n % 3 else "" for n in range(10)]
