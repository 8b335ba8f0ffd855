"""Column expressions for parsing HTML.

These are the library's only UDFs. They return raw strings; interpreting them (ids, counters, tags,
row filtering) is left to Spark expressions in the operators. A UDF is evaluated on every row, even
inside ``when``, so callers pass null for rows that should be skipped.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forumflow.functions import markup
from forumflow.functions.cases import first_where
from forumflow.functions.markup import ATTRIBUTES, MARKUP, Page, text_of

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python objects use far more memory than Arrow data, so limit how many are materialized at once.
_VALUES_PER_BATCH = 64

_LISTING_SCHEMA = """struct<
    rows: array<struct<row_class: string, title: string, href: string, viewer: string,
        replies: string, category: string, day: string, time: string, views: string>>,
    pager_links: array<string>>"""

_DETAIL_SCHEMA = """struct<
    content: string, category: string, date_text: string, tags: array<string>,
    counters: array<struct<label: string, figure: string>>, votes: array<string>>"""


def _map_values(parser: Callable, result_type: str, column: Column | str) -> Column:
    """Apply a parser to every non-null value of a column using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def read_html(batch: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(batch), _VALUES_PER_BATCH):
            values = batch.slice(start, _VALUES_PER_BATCH).to_pylist()
            results = [None if value is None else parser(value) for value in values]
            chunks.append(pa.array(results, arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(read_html, spark_type)(column)


def _map_pages(
    parser: Callable[[str], object], result_type: str, html: Column | str
) -> Column:
    """Apply a parser to HTML pages, passed as binary because captured pages may be invalid UTF-8."""
    html_bytes = (F.col(html) if isinstance(html, str) else html).cast("binary")
    return _map_values(
        lambda page: parser(page.decode(errors="replace")), result_type, html_bytes
    )


def html_text(html: Column | str) -> Column:
    """Convert HTML to plain text, with one decoded, trimmed text node per line."""
    return _map_pages(text_of, "string", html)


def clean_rich_texts(texts: Column | str) -> Column:
    """Strip HTML from an array of strings. Strings without both '<' and '>' are only trimmed."""
    return _map_values(_parse_rich_texts, "array<string>", texts)


def listing_cells(html: Column | str) -> Column:
    """Extract the cells of each table row and the pagination links from a board listing."""
    return _map_pages(_parse_listing, _LISTING_SCHEMA, html)


def detail_parts(html: Column | str) -> Column:
    """Extract the body text, category, date, tags, counters and votes from a post's detail page."""
    return _map_pages(_parse_detail, _DETAIL_SCHEMA, html)


def extract_body_html(html: Column | str) -> Column:
    """Extract a board post's body element as HTML, with scripts, styles and ads removed."""
    return _map_pages(_parse_body_html, "string", html)


def extract_script_by_id(html: Column | str, script_id: str) -> Column:
    """Return the content of the first script element with the given id, or null if none matches."""
    script_id = re.escape(script_id)
    id_attr = rf"""(?i:id)\s*+=\s*+(?:"{script_id}"|'{script_id}'|{script_id}[\s>])"""
    attr_token = r"""(?:[^\s>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|\s++)"""
    script_pattern = rf"\A<(?i:script)(?=\s)(?:(?!{id_attr}){attr_token})*+{id_attr}"
    script = first_where(
        F.regexp_extract_all(html, F.lit(MARKUP), 0),
        lambda tag: tag.rlike(script_pattern),
    )
    return F.regexp_replace(
        script, rf"(?i)\A<{ATTRIBUTES}>|</script(?=[\s/>])[^>]*+>?\z", ""
    )


def _parse_rich_texts(texts: list[str]) -> list[str]:
    return [
        text_of(text) if "<" in text and ">" in text else text.strip() for text in texts
    ]


def _parse_listing(html: str) -> dict:
    page = Page(html)
    hrefs = (page.attribute(link, "href") for link in page.all("a"))
    return {
        "rows": [_parse_row(page, row) for row in page.all("table tbody tr")],
        "pager_links": [href for href in hrefs if "page=" in href],
    }


def _parse_row(page: Page, row: int) -> dict:
    title_cell = page.first("td.title", row)
    time_cell = page.first("td.time", row)
    reply_links = page.all("a.replyNum", title_cell)
    title_links = (
        {*page.all("a", title_cell)}
        .difference(reply_links)
        .union(page.all("a.hx", title_cell))
    )
    title_link = min(title_links, default=None)
    return {
        "row_class": page.attribute(row, "class"),
        "title": page.text(title_link),
        "href": page.attribute(title_link, "href"),
        "viewer": page.attribute(title_link, "data-viewer"),
        "replies": page.text(min(reply_links, default=None)),
        "category": page.text(page.first("td.cate", row)),
        "day": page.text(time_cell),
        "time": page.attribute(time_cell, "title"),
        "views": page.text(page.first("td.m_no", row)),
    }


def _parse_and_clean_body(
    html: str, *excluded_selectors: str
) -> tuple[Page, int | None]:
    """Parse a post's page, remove excluded elements from its body, and return (page, body)."""
    page = Page(html)
    body = page.first(".xe_content")
    page = page.without(
        [element for path in excluded_selectors for element in page.all(path, body)]
    )
    return page, page.first(".xe_content")


def _parse_detail(html: str) -> dict:
    page, body = _parse_and_clean_body(html, ".ads")
    tags = {*page.all(".tag_list a"), *page.all(".tags a"), *page.all("a.tag")}
    return {
        "content": page.text(body, "\n"),
        "category": page.text(page.first("strong.cate")),
        "date_text": page.text(page.first("span.date.m_no")),
        "tags": [page.text(tag) for tag in sorted(tags)],
        "counters": [
            {
                "label": page.leading_text(span),
                "figure": page.text(page.first("b", span)),
            }
            for span in page.all("span", page.first(".btm_area .side.fr"))
        ],
        "votes": [page.text(vote) for vote in page.all("a b", page.first(".rd_vote"))],
    }


def _parse_body_html(html: str) -> str:
    page, body = _parse_and_clean_body(html, "script", "style", ".ads")
    return "" if body is None else page.html(body)
