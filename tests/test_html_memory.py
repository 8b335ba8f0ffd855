"""Tests that HTML UDFs hold only a few parsed pages as Python objects at a time."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from forumflow.functions import html


@pytest.fixture
def read_batch(spark, monkeypatch):
    """Provide an in-process Arrow UDF runner that returns the result and peak Python bytes."""
    monkeypatch.setattr(html.F, "arrow_udf", lambda udf_func, _: lambda col: udf_func)

    def profile_udf(column_function, pages):
        udf_func = column_function("body")
        batch = pa.array(pages, pa.binary())
        tracemalloc.start()
        try:
            return udf_func(batch), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return profile_udf


def make_listing_html(page_no):
    rows = (
        f'<tr><td class="title"><a href="/p">post {page_no}.{n}</a></td></tr>'
        for n in range(5)
    )
    return f"<table><tbody>{''.join(rows)}</tbody></table>"


def test_listing_parsing_uses_bounded_python_memory(read_batch):
    cells, peak_bytes = read_batch(
        html.listing_cells, [make_listing_html(page_no) for page_no in range(1_500)]
    )
    titles = [row["title"] for page in cells.to_pylist() for row in page["rows"]]
    assert titles == [
        f"post {page_no}.{n}" for page_no in range(1_500) for n in range(5)
    ]
    assert peak_bytes < 1e6


@pytest.mark.parametrize("count", [0, 1, 2_049])
def test_null_listings_keep_their_positions_for_any_batch_size(read_batch, count):
    pages = [
        make_listing_html(page_no) if page_no % 3 else None for page_no in range(count)
    ]
    cells, peak_bytes = read_batch(html.listing_cells, pages)
    first_titles = [page and page["rows"][0]["title"] for page in cells.to_pylist()]
    assert first_titles == [
        page and f"post {page_no}.0" for page_no, page in enumerate(pages)
    ]
    assert peak_bytes < 1e6


def test_detail_parsing_uses_bounded_python_memory(read_batch):
    texts = [f"{'word ' * 200}{page_no}" for page_no in range(1_500)]
    parts, peak_bytes = read_batch(
        html.detail_parts, [f'<p class="xe_content">{t}</p>' for t in texts]
    )
    assert parts.field("content").to_pylist() == texts
    assert peak_bytes < 1e6
