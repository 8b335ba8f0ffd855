"""Resolve the scope of a crawl run: its publication date window and the feeds it covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DATASETS,
    QUESTIONS,
    SOCIAL_DATASETS,
    Dataset,
    names,
)
from forumflow.functions import dates
from forumflow.functions.cases import evaluate_once, let, switch
from forumflow.functions.text import coalesce_to_empty, strip

DATE_WINDOW_COLUMNS = ("mode", "start_date", "end_date")


def with_date_windows(runs: DataFrame) -> DataFrame:
    """Add ``mode`` and the inclusive ``start_date`` and ``end_date`` derived from a run's settings.

    * 'year': a board run restricted to one year.
    * 'range': an articles or board run. Both dates are required, and are swapped if reversed.
    * 'open': a social run. Either date may be blank, and reversed dates give an empty window.
    * 'invalid': settings that the run's crawler would reject. Both dates are null.
    """
    crawler = F.col("crawler")
    year = F.col("only_year")
    start, end = (dates.loose_date(col_name) for col_name in ("start_text", "end_text"))
    bound_texts = [
        coalesce_to_empty(strip(col_name)) for col_name in ("start_text", "end_text")
    ]
    bounds = [dates.parse_exact_date(text) for text in bound_texts]
    is_valid_bound = [
        (text == "") | bound.isNotNull() for text, bound in zip(bound_texts, bounds)
    ]

    def build_window(mode: str, start_date: Column, end_date: Column) -> Column:
        return F.struct(
            F.lit(mode).alias("mode"),
            start_date.alias("start_date"),
            end_date.alias("end_date"),
        )

    def date_in_year(month: int, day_of_month: int) -> Column:
        return F.make_date(year, F.lit(month), F.lit(day_of_month))

    valid_window = (
        F.when(
            (crawler == BOARD.crawler) & year.isNotNull(),
            F.when(
                year.between(1, 9999),
                build_window("year", date_in_year(1, 1), date_in_year(12, 31)),
            ),
        )
        .when(
            crawler.isin(ARTICLES.crawler, BOARD.crawler)
            & start.isNotNull()
            & end.isNotNull(),
            build_window("range", F.least(start, end), F.greatest(start, end)),
        )
        .when(
            (crawler == QUESTIONS.crawler) & is_valid_bound[0] & is_valid_bound[1],
            build_window("open", *bounds),
        )
    )
    null_date = F.lit(None).cast("date")
    date_window = evaluate_once(
        F.coalesce(valid_window, build_window("invalid", null_date, null_date))
    )
    return runs.withColumn("window", date_window).select(*runs.columns, "window.*")


def is_valid() -> Column:
    return F.col("mode") != "invalid"


def join_run_feeds(
    runs: DataFrame, feeds: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Join each run to the feeds it covers, keeping columns of both. ``site`` comes from the run.

    A board run covers the board given by its ``feed_id``. Other runs cover all feeds on their site
    that their crawler reads.
    """
    crawler = F.col("crawler")
    scope = F.when(crawler == BOARD.crawler, F.col("feed_id").cast("string")).otherwise(
        F.col("site")
    )
    scoped_feeds = (
        feeds.filter(F.col("dataset").isin(names(datasets)))
        .withColumn(
            "crawler", switch(F.col("dataset"), {d.name: d.crawler for d in datasets})
        )
        .withColumn("scope", scope)
        .drop("site")
    )
    scoped_runs = runs.withColumn("scope", scope).drop("feed_id")
    return scoped_runs.join(scoped_feeds, ["crawler", "scope"]).drop("scope")


def post_date(date_text: Column) -> Column:
    """Parse a record's date text into a date, using the format of the row's ``dataset``."""
    is_social = F.col("dataset").isin(names(SOCIAL_DATASETS))
    return F.when(is_social, dates.iso_date(date_text)).otherwise(
        dates.loose_date(date_text)
    )


def in_window(day: Column) -> Column:
    """Check whether a date is in the row's window (null bounds are open); null for a null date."""
    return day.between(F.coalesce("start_date", day), F.coalesce("end_date", day))


def is_in_date_window(date_text: Column) -> Column:
    """Check whether a record's date text is in the run's window; null if it has no usable date.

    Reads the row's ``dataset``, ``fetched_at`` and window columns. Relative dates such as
    "3 minutes ago" resolve to a year but not a date, so they match only in year mode.
    """
    year = dates.infer_year(date_text, dates.utc_year("fetched_at"))
    in_year = year == F.year("start_date")
    return F.when(F.col("mode") == "year", in_year).otherwise(
        let(post_date(date_text), in_window)
    )
