"""Pages are sent to Python workers in Arrow batches of a few megabytes. All pages are synthetic."""

from __future__ import annotations

from forumflow.functions import html
from forumflow.plans.extraction import board_records
from forumflow.session import using
from tests.made_up import feed, response
from tests.support import assert_rows, write_tables

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_listings(data_dir, page_count, size):
    template = '<!--{}--><table><tbody><tr><td class="title"><a>post {}</a></td></tr></tbody></table>'
    pages = [template.format("x" * size, number) for number in range(page_count)]
    responses = [response("board_list", feed_id=1, body=page) for page in pages]
    return write_tables(data_dir, responses=responses, feeds=[feed("board")])


def test_arrow_batch_size_is_limited_by_default(spark, tmp_path, monkeypatch):
    oversized_batches = spark.sparkContext.accumulator(0)
    arrow_udf = html.F.arrow_udf

    def arrow_udf_spy(parse, result_type):
        def check_size_and_parse(batch):
            oversized_batches.add(int(batch.nbytes > 3e6))
            return parse(batch)

        return arrow_udf(check_size_and_parse, result_type)

    monkeypatch.setattr(html.F, "arrow_udf", arrow_udf_spy)
    spark.conf.unset(BATCH_BYTES)
    records_df = board_records(spark, write_listings(tmp_path, 300, 40_000))
    assert_rows(
        records_df.select("title"), [(f"post {number}",) for number in range(300)]
    )
    assert oversized_batches.value == 0


def test_configured_batch_size_is_preserved_without_truncating_pages(spark, tmp_path):
    with using(spark, {BATCH_BYTES: "1000"}):
        records_df = board_records(spark, write_listings(tmp_path, 2, 40_000))
        assert_rows(records_df.select("title"), [("post 0",), ("post 1",)])
        assert spark.conf.get(BATCH_BYTES) == "1000"
