"""Parse listing pages into records for all four datasets in a single scan.

Each page stays a single row, with its records in the ``items`` array, for as long as possible.
This avoids shuffling individual records when resolving retries, counting hits and truncating feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DATASETS,
    FEED_POSTS,
    RECORD_FIELDS,
    Dataset,
    listing_kinds,
)
from forumflow.functions.cases import switch
from forumflow.functions.html import html_text, listing_cells
from forumflow.functions.text import null_if_empty
from forumflow.operators import requests
from forumflow.operators.keyed import join_static
from forumflow.operators.layouts import JSON_LAYOUTS, read_board_page


@dataclass(frozen=True)
class ListingParser:
    """Parses the selected fields from the listings of the selected datasets.

    Spark cannot prune fields of records nested in an array, so each job lists the fields it needs.
    If ``date_test`` is given, only items whose date text passes it count as posts. The predicate
    may reference the page's columns.
    """

    datasets: Sequence[Dataset] = DATASETS
    fields: Sequence[str] = RECORD_FIELDS
    date_test: Callable[[Column], Column] | None = None

    def loaded_pages(self, responses: DataFrame) -> DataFrame:
        """Parse and deduplicate the listing responses with status 200. Supports streaming input."""
        successful = requests.filter_successful(responses, listing_kinds(self.datasets))
        return requests.deduplicate_responses(self.parse(successful))

    def accepted_pages(self, responses: DataFrame) -> DataFrame:
        """Return the parsed, accepted response for each listing request."""
        candidates = requests.get_candidate_attempts(
            responses, listing_kinds(self.datasets)
        )
        return requests.accepted(self.parse(candidates))

    def parse(self, responses: DataFrame) -> DataFrame:
        """Replace the body and URL of listing responses with the parsed page columns.

        * ``readable``: the body is HTML or valid JSON. ``is_page``: it is HTML or a JSON object.
        * ``declared_pages``: the feed's page count as reported by this page.
        * ``items``: a record for each raw item, or null if the item is not a post.
        """
        kind = F.col("kind")
        body = F.col("body")
        content = F.col("page_content")

        def switch_on_kind(get_value: Callable[[Dataset], object]) -> Column:
            return switch(
                kind,
                {dataset.listing_kind: get_value(dataset) for dataset in self.datasets},
            )

        def read_page(dataset: Dataset) -> Column:
            if dataset is BOARD:
                cells = listing_cells(F.when(kind == BOARD.listing_kind, body))
                return read_board_page(cells, self._item_fields, self.date_test)
            return JSON_LAYOUTS[dataset].read_page(
                body, self._item_fields, self.date_test
            )

        page_columns = {
            "readable": content.isNotNull(),
            "is_page": content["is_page"],
            "declared_pages": content["declared_pages"],
            "items": F.coalesce(content["items"], F.array()),
        }
        with_dataset = responses.withColumn(
            "dataset", switch_on_kind(lambda dataset: dataset.name)
        )
        parsed = with_dataset.withColumn("page_content", switch_on_kind(read_page))
        return parsed.withColumns(page_columns).drop("url", "body", "page_content")

    def records(self, pages: DataFrame) -> DataFrame:
        """Explode parsed pages into one row per record, with the page columns, ``pos`` and fields.

        Building a board post's URL requires the board's ``code`` column; see ``with_feed_codes``.
        """
        return self.items(pages).filter("is_post")

    def items(self, pages: DataFrame) -> DataFrame:
        """Like ``records``, but keep non-post items, with ``is_post`` false and null fields."""
        items = pages.select("*", F.posexplode("items").alias("pos", "item"))
        items = items.select("*", "item.*", F.col("item").isNotNull().alias("is_post"))
        if "url" in self.fields:
            code = F.col("code") if BOARD in self.datasets else F.lit("")
            items = items.withColumn("url", _canonical_url(code))
        if "content_html" in self._item_fields:
            content = F.coalesce(html_text(null_if_empty("content_html")), "content")
            items = items.withColumn("content", content)
        return items.drop("items", "item", "content_html")

    def without_texts(self, item: Column) -> Column:
        """Blank an item's long text fields, for callers that only need to track the item."""
        for field in ("title", "content", "content_html"):
            if field in self._item_fields:
                item = item.withField(field, F.lit(""))
        return item

    @property
    def _item_fields(self) -> list[str]:
        needs_html = "content" in self.fields and FEED_POSTS in self.datasets
        return [*self.fields, "content_html"] if needs_html else list(self.fields)


def with_feed_codes(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each feed's ``code``. Drop board pages of unknown feeds, as their URLs can't be built."""
    joined = join_static(pages, feeds.select("feed_id", "code"), "feed_id", "left")
    return joined.filter((F.col("dataset") != BOARD.name) | F.col("code").isNotNull())


def _canonical_url(code: Column) -> Column:
    """Build a post's canonical URL. Without a post id, fall back to its link as an absolute URL."""
    host = F.concat(F.lit("https://"), "site")
    post_id = F.col("post_id")
    link = F.col("url")
    dataset = F.col("dataset")
    board_path = F.format_string("/xe/index.php?mid=%s&document_srl=%s", code, post_id)
    return (
        F.when(dataset == ARTICLES.name, F.concat(host, F.lit("/articles/"), post_id))
        .when((dataset == BOARD.name) & (post_id != ""), F.concat(host, board_path))
        .when(link.startswith("/"), F.concat(host, link))
        .otherwise(link)
    )
