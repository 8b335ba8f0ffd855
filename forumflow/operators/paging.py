"""Feed pagination: page counts and early-stop conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import BOARD
from forumflow.operators.ordered import (
    BLOCK_WIDTH,
    Streak,
    order_by_number,
    find_first_streak,
)
from forumflow.session import get_shuffle_partitions

RUN_FEED_KEY = ["run_id", "feed_id"]

# A board uses the default page count if its pager reports none, or one at or above this limit.
BOARD_PAGE_SANITY_LIMIT = 5000
DEFAULT_BOARD_PAGES = 1100

# A board crawl stops after this many consecutive pages without table rows.
EMPTY_PAGE_LIMIT = 3

_MAX_PAGE_NUMBER = 2**31 - 1


def with_page_counts(run_feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``page_count`` to each run's feeds, based on their accepted first page.

    ``declared_pages`` is the reported value and ``basis`` is the source of the count: 'limit' or
    'default' for a board not sized by its pager, otherwise 'declared' or 'undeclared'. It is
    'overflow' if the range exceeds the maximum page number, so not all pages can be listed.
    """
    first_pages = pages.select(
        *RUN_FEED_KEY, "dataset", F.col("page").alias("first_page"), "declared_pages"
    )
    declared_pages = F.col("declared_pages")
    max_pages = F.col("max_pages")
    is_board = F.col("dataset") == BOARD.name
    use_limit = is_board & (max_pages > 0)
    use_default = is_board & (
        declared_pages.isNull() | (declared_pages >= BOARD_PAGE_SANITY_LIMIT)
    )
    page_count = (
        F.when(use_limit, max_pages)
        .when(use_default, DEFAULT_BOARD_PAGES)
        .otherwise(declared_pages)
    )
    basis = (
        F.when(page_count + F.col("first_page") >= _MAX_PAGE_NUMBER + 2, "overflow")
        .when(use_limit, "limit")
        .when(use_default, "default")
        .when(declared_pages >= 0, "declared")
        .otherwise("undeclared")
    )
    return run_feeds.join(
        first_pages, [*RUN_FEED_KEY, "dataset", "first_page"], "left"
    ).withColumns(
        {
            "page_count": F.greatest(page_count.try_cast("bigint"), F.lit(0)),
            "basis": basis,
        }
    )


def is_within_page_count(page: Column) -> Column:
    """Check whether a page is among the ``page_count`` pages starting at ``first_page``."""
    return (page.cast("bigint") - F.col("first_page")).between(
        0, F.col("page_count") - 1
    )


def empty_page_streak() -> Streak:
    """Return the streak of empty pages that stops a board crawl, regardless of ``streak_limit``."""
    return Streak(
        F.col("raw_rows") == 0, F.when(F.col("dataset") == BOARD.name, EMPTY_PAGE_LIMIT)
    )


def with_stop_pages(feeds_with_counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``stop_page`` and ``reason`` where a streak of empty or zero-hit pages stops a crawl.

    ``pages`` holds successfully read pages; a failed page neither extends nor resets a streak.
    """
    streaks = {
        "empty": empty_page_streak(),
        "no_hits": Streak(F.col("hits") == 0, F.col("streak_limit")),
    }
    stop_pages = find_first_streak(
        pages, order_by_number(RUN_FEED_KEY, "page"), streaks
    )
    is_in_range = is_within_page_count(F.col("page"))
    return (
        feeds_with_counts.join(stop_pages, RUN_FEED_KEY, "left")
        .withColumn("stop_page", F.when(is_in_range, F.col("page")))
        .withColumn("reason", F.when(is_in_range, F.col("streak")))
        .drop("page", "streak")
    )


def expand_pages(feeds: DataFrame, page_count: Column) -> DataFrame:
    """Explode each feed into ``page_count`` rows starting at ``first_page``, each with its ``url``.

    Feeds are first split into blocks and repartitioned to avoid skew from very long feeds.
    """
    first_page = F.col("first_page").cast("bigint")
    last_page = F.col("_last")
    blocks = (
        feeds.filter(page_count > 0)
        .withColumn(
            "_last", first_page + F.least(page_count - 1, _MAX_PAGE_NUMBER - first_page)
        )
        .withColumn(
            "_start", F.explode(F.sequence(first_page, last_page, F.lit(BLOCK_WIDTH)))
        )
    )
    block_start = F.col("_start")
    pages = F.sequence(
        block_start.cast("int"),
        F.least(block_start + BLOCK_WIDTH - 1, last_page).cast("int"),
    )
    url = F.replace("list_url_template", F.lit("{page}"), F.col("page").cast("string"))
    return (
        blocks.repartition(
            get_shuffle_partitions(feeds.sparkSession), *RUN_FEED_KEY, block_start
        )
        .withColumn("page", F.explode(pages))
        .withColumn("url", url)
        .drop("_start", "_last")
    )
