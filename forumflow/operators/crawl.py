"""Replay all crawl runs from their captured responses in a single batch.

    responses -> accepted pages -> page counts and early stops -> in-window records
              -> deduplicated by post -> row numbers -> merged with details

Each step is a lazily evaluated property of ``Crawl``, so a job computes only the steps that it
needs. Response bodies are parsed in the scan stage and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    BOARD,
    DATASETS,
    DETAIL_DATASETS,
    RECORD_FIELDS,
    Dataset,
    names,
)
from forumflow.operators import paging
from forumflow.operators.checkpoints import DETAIL_STAGE
from forumflow.operators.details import (
    DETAIL_FIELDS,
    filter_details_in_passes,
    merge_detail,
    get_post_details,
)
from forumflow.operators.keyed import MAX_BROADCAST_ROWS, first_per_key, union_by_name
from forumflow.operators.listings import ListingParser
from forumflow.operators.ordered import Ordering, number_block, with_row_number
from forumflow.operators.paging import RUN_FEED_KEY
from forumflow.operators.runs import (
    DATE_WINDOW_COLUMNS,
    join_run_feeds,
    is_valid,
    is_in_date_window,
    with_date_windows,
)
from forumflow.sources.capture import Capture
from forumflow.sources.storage import stage, stage_with_metrics

# Sort key for the crawl order within a run. Records restored from a checkpoint have a null feed
# and page, so they sort first.
POSITION_COLUMNS = ("feed_rank", "feed_id", "page", "pos")
RUN_POST_KEY = ["run_id", "dataset", "post_id"]


@dataclass(frozen=True)
class Crawl:
    """A replay of the crawl runs for the given datasets and record fields.

    Every step requires ``date_text``; deduplication requires ``post_id``, plus ``url`` for boards.
    ``runs`` must include their date windows (``with_date_windows``). If ``saved`` holds the records
    of a ``RestartSearchResult``, ``runs`` must also include its restart points, from which
    interrupted runs resume.

    If ``stop_early`` is false, all captured pages are read, even those after a feed's stop page or
    beyond its page count. If ``read_listings`` is false, only checkpointed records are returned.
    If ``read_details`` is false, records are not enriched from their detail pages.
    If ``choose`` is given, it selects the ``chosen_records``, and only their details are parsed.
    If ``keep_unwanted`` is true, ``pages`` also retains posts outside their run's date window.
    """

    responses: DataFrame
    runs: DataFrame
    feeds: DataFrame
    datasets: Sequence[Dataset] = DATASETS
    fields: Sequence[str] = RECORD_FIELDS
    saved: DataFrame | None = None
    stop_early: bool = True
    read_listings: bool = True
    read_details: bool = True
    choose: Callable[[DataFrame], DataFrame] | None = None
    keep_unwanted: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        datasets: Sequence[Dataset] = DATASETS,
        fields: Sequence[str] = RECORD_FIELDS,
    ) -> Crawl:
        """Load all runs in a data directory, each replayed from its first page."""
        capture = Capture.load(spark, data_dir)
        return cls(
            capture.responses,
            with_date_windows(capture.runs),
            capture.feeds,
            datasets,
            fields,
        )

    @property
    def reader(self) -> ListingParser:
        return ListingParser(self.datasets, self.fields)

    @cached_property
    def run_feeds(self) -> DataFrame:
        """One row for each run and each feed that it covers."""
        return stage(join_run_feeds(self._runs, self.feeds, self.datasets), "run_feeds")

    @cached_property
    def page_counts(self) -> DataFrame:
        """``run_feeds`` with ``page_count``. Only first pages are parsed."""
        min_page, max_page = self.feeds.agg(
            F.min("first_page"), F.max("first_page")
        ).first()
        first_page_responses = self.responses.filter(
            F.col("page").between(min_page, max_page)
        )
        pages = ListingParser(self.datasets, ["date_text"]).accepted_pages(
            first_page_responses
        )
        return paging.with_page_counts(self.run_feeds, pages)

    @cached_property
    def pages(self) -> DataFrame:
        """The accepted pages of ``run_feeds``, with ``raw_rows``, ``hits`` and the run's settings.

        The ``wanted`` array flags the items within the run's date window. Other items lose their
        long text fields, and may be null unless ``keep_unwanted`` is set.
        """
        settings = self.run_feeds.select(
            *RUN_FEED_KEY,
            *DATE_WINDOW_COLUMNS,
            "dataset",
            "run_site",
            "code",
            "feed_rank",
            "first_page",
            "streak_limit",
            "fetch_detail",
            "stage",
            "last_page",
        )
        pages = self._accepted_pages().join(settings, [*RUN_FEED_KEY, "dataset"])
        in_window_flags = F.transform(
            "items", lambda item: is_in_date_window(item["date_text"])
        )
        is_new = F.col("stage").isNull() | (
            ~_stopped_in_detail_stage() & (F.col("page") > F.col("last_page"))
        )
        is_read = (
            is_valid()
            & F.col("is_page")
            & (F.col("page") >= F.col("first_page"))
            & is_new
        )
        items = F.zip_with(
            "items",
            "wanted",
            lambda item, in_window: F.when(in_window, item).otherwise(
                self.reader.without_texts(item)
            ),
        )
        pages_with_counts = pages.withColumn("wanted", in_window_flags).withColumns(
            {
                "items": items,
                "raw_rows": F.array_size("items").cast("bigint"),
                "hits": F.array_size(
                    F.filter("wanted", lambda in_window: in_window)
                ).cast("bigint"),
                "is_read": is_read,
            }
        )
        return stage(pages_with_counts, "pages")

    @cached_property
    def extents(self) -> DataFrame:
        """``run_feeds`` with ``page_count``, plus ``stop_page`` and ``reason`` for early stops."""
        first_pages = self.pages.filter(F.col("page") == F.col("first_page"))
        feeds_with_counts = paging.with_page_counts(self.run_feeds, first_pages)
        return stage(
            paging.with_stop_pages(feeds_with_counts, self.pages.filter("is_read")),
            "extents",
        )

    @cached_property
    def listed_pages(self) -> DataFrame:
        """The pages of valid runs within their page counts; ``is_cut`` if after the stop page."""
        if not self.stop_early:
            return self.pages.filter("is_read").withColumn("is_cut", F.lit(False))
        limits = self.extents.select(*RUN_FEED_KEY, "page_count", "stop_page", "reason")
        is_after_stop = F.coalesce(F.col("page") > F.col("stop_page"), F.lit(False))
        pages = self.pages.filter("is_read").join(limits, RUN_FEED_KEY)
        return pages.filter(paging.is_within_page_count(F.col("page"))).withColumn(
            "is_cut", is_after_stop
        )

    @cached_property
    def records(self) -> DataFrame:
        """Each run's in-window records, including duplicates; ``site`` comes from the run."""
        record_dfs = []
        if self.read_listings:
            pages = self.listed_pages.filter(~F.col("is_cut") & (F.col("hits") > 0))
            listing_records = self.reader.records(pages).filter(F.get("wanted", "pos"))
            record_dfs.append(
                listing_records.withColumnRenamed("fetched_at", "crawled_at")
            )
        if self.saved is not None:
            record_dfs.append(self._saved_records())
        metadata_columns = [
            "run_id",
            "dataset",
            F.col("run_site").alias("site"),
            "fetch_detail",
            "stage",
        ]
        return union_by_name(
            df.select(*metadata_columns, *POSITION_COLUMNS, *self.fields, "crawled_at")
            for df in record_dfs
        )

    @cached_property
    def unique_records(self) -> DataFrame:
        """``records`` deduplicated to the first record of each post in each run.

        Board runs that fetch details require a post id and drop records without one. Other board
        runs deduplicate by URL.
        """
        dedup_key = F.col("post_id")
        records = self.records
        if BOARD in self.datasets:
            records = records.filter(~is_missing_required_id())
            dedup_key = F.when(_is_detail_fetch_enabled(), dedup_key).otherwise(
                F.col("url")
            )
        keyed_records = records.withColumn("_key", dedup_key)
        return first_per_key(
            keyed_records, ["run_id", "dataset", "_key"], F.struct(*POSITION_COLUMNS)
        ).drop("_key")

    @cached_property
    def chosen_records(self) -> DataFrame:
        """``unique_records`` with ``choose`` applied, if it is set."""
        return self.choose(self.unique_records) if self.choose else self.unique_records

    def posts(self, numbered: bool = False) -> DataFrame:
        """Return the rows to export: ``chosen_records`` enriched with their details.

        If ``numbered`` is true, ``row_no`` numbers the rows of each run and dataset in crawl order.
        ``origin`` is the source of a row's latest values: 'listing', 'checkpoint' or 'detail', or
        'pending' if its detail is still missing.
        """
        requested_fields = set(self.fields) if self.read_details else set()
        detail_datasets = [
            d
            for d in self.datasets
            if requested_fields.intersection(DETAIL_FIELDS.get(d, ()))
        ]
        records = self._settled_records[0] if detail_datasets else self.chosen_records
        if numbered:
            block_index = F.coalesce(number_block("page"), number_block("pos"))
            block = F.struct("feed_rank", "feed_id", block_index.alias("stretch"))
            ordering = Ordering(["run_id", "dataset"], POSITION_COLUMNS, block)
            records = with_row_number(records, ordering, "row_no")
        if not detail_datasets:
            return records.withColumn("origin", F.lit("listing"))
        fields = sorted(
            requested_fields
            & {field for dataset in detail_datasets for field in DETAIL_FIELDS[dataset]}
        )
        return merge_detail(self._join_details(records, fields, detail_datasets))

    def detail_outcomes(self) -> DataFrame:
        """Return ``chosen_records`` with ``origin`` and ``filled``, true if the detail has content.

        The result has the columns of ``get_post_details`` but no detail fields, so no text is
        shuffled.
        """
        detail_datasets = [
            dataset for dataset in self.datasets if dataset in DETAIL_FIELDS
        ]
        joined = self._join_details(self._settled_records[0], [], detail_datasets)
        return joined.withColumn("filled", F.col("detail.filled").eqNullSafe(True))

    def needy_posts(self) -> DataFrame:
        """Return the keys of the ``chosen_records`` that require a detail response."""
        return (
            self._settled_records[0].filter(self._needs_detail()).select(RUN_POST_KEY)
        )

    @cached_property
    def _settled_records(self) -> tuple[DataFrame, int]:
        """``chosen_records``, staged for cheap key scans, and the number that require a detail."""
        needs_detail_count = F.count_if(self._needs_detail())
        records, metrics = stage_with_metrics(
            self.chosen_records, "records", needy=needs_detail_count
        )
        return records, metrics["needy"]

    def _accepted_pages(self) -> DataFrame:
        """Parse the accepted pages, pruning posts outside their run's date window where possible.

        If the date windows are small enough to broadcast, those posts are neither cleaned nor
        shuffled. Runs with multiple date windows are not pruned here.
        """
        if self.keep_unwanted or self.runs.count() > MAX_BROADCAST_ROWS:
            return self.reader.accepted_pages(self.responses)
        windows_by_run = self.run_feeds.groupBy("run_id").agg(
            F.collect_set(F.struct(*DATE_WINDOW_COLUMNS)).alias("all")
        )
        date_windows = windows_by_run.filter(F.array_size("all") == 1).select(
            "run_id", F.inline("all")
        )
        parser = replace(
            self.reader,
            date_test=lambda text: F.isnull("mode") | is_in_date_window(text),
        )
        responses = self.responses.join(F.broadcast(date_windows), "run_id", "left")
        return parser.accepted_pages(responses).drop(*DATE_WINDOW_COLUMNS)

    def _saved_records(self) -> DataFrame:
        null_positions = dict.fromkeys(
            ("feed_rank", "feed_id", "page"), F.lit(None).cast("int")
        )
        saved_records = self.saved.join(self._runs.filter(is_valid()), "checkpoint_id")
        return saved_records.withColumns(
            {"dataset": F.lit(BOARD.name), **null_positions}
        )

    def _join_details(
        self,
        records: DataFrame,
        fields: Sequence[str],
        detail_datasets: Sequence[Dataset],
    ) -> DataFrame:
        post_keys = self.needy_posts().select(
            "run_id", F.col("post_id").alias("item_id")
        )
        detail_passes = filter_details_in_passes(
            self.responses, post_keys, self._settled_records[1]
        )
        joined = records.join(
            get_post_details(detail_passes, fields, detail_datasets),
            RUN_POST_KEY,
            "left",
        )
        origin = (
            F.when(self._was_finished(), "checkpoint")
            .when(
                ~_is_detail_fetch_enabled()
                | ~F.col("dataset").isin(names(detail_datasets)),
                "listing",
            )
            .when(F.col("detail").isNotNull(), "detail")
            .otherwise("pending")
        )
        detail = F.when(F.col("origin") == "detail", F.col("detail"))
        return joined.withColumn("origin", origin).withColumn("detail", detail)

    def _needs_detail(self) -> Column:
        return (
            F.col("dataset").isin(names(DETAIL_DATASETS))
            & _is_detail_fetch_enabled()
            & ~self._was_finished()
        )

    def _was_finished(self) -> Column:
        """Whether a record was checkpointed with its content."""
        if self.saved is None:
            return F.lit(False)
        return _stopped_in_detail_stage() & (F.col("content") != "")

    @cached_property
    def _runs(self) -> DataFrame:
        runs = self.runs.withColumn("run_site", F.col("site"))
        if self.saved is not None:
            return runs
        null = F.lit(None)
        return runs.withColumns(
            {"stage": null.cast("string"), "last_page": null.cast("bigint")}
        )


def is_missing_required_id() -> Column:
    """Whether a board record lacks the post id that its run needs to fetch the detail page."""
    return (
        (F.col("dataset") == BOARD.name)
        & _is_detail_fetch_enabled()
        & (F.col("post_id") == "")
    )


def _stopped_in_detail_stage() -> Column:
    """Whether the row's run was interrupted after reading all of its listings."""
    return F.col("stage").eqNullSafe(DETAIL_STAGE)


def _is_detail_fetch_enabled() -> Column:
    """Whether the row's run fetches details. Only board runs can disable this."""
    return (
        (F.col("dataset") != BOARD.name)
        | F.col("fetch_detail")
        | _stopped_in_detail_stage()
    )
