"""Definitions of the four post datasets: their source response kinds and export schemas.

Internally, all datasets share the same field names (``RECORD_FIELDS``), so the same operators work
on all four. Dataset-specific column names appear only in outputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumflow.functions.cases import switch

# Record fields. All are raw strings as displayed by the site, with '' for missing values.
RECORD_FIELDS = (
    "post_id",
    "title",
    "url",
    "category",
    "author",
    "author_headline",
    "date_text",
    "views",
    "likes",
    "dislikes",
    "comments",
    "saves",
    "tags",
    "content",
)

# Exported column name -> record field, where the two differ.
_FIELD_OF_COLUMN = {
    "article_id": "post_id",
    "document_srl": "post_id",
    "id": "post_id",
    "created_at": "date_text",
    "date": "date_text",
    "view_count": "views",
    "assent": "likes",
    "like_count": "likes",
    "dissent": "dislikes",
    "answer_count": "comments",
    "comment_count": "comments",
    "save_count": "saves",
    "content_text": "content",
    "description": "content",
}


@dataclass(frozen=True)
class Dataset:
    """A type of post, with the crawler and response kinds that produce it."""

    name: str
    crawler: str
    listing_kind: str
    detail_kinds: tuple[str, ...]
    csv_header: str

    @property
    def csv_columns(self) -> list[str]:
        return self.csv_header.split(",")


ARTICLES = Dataset(
    name="articles",
    crawler="articles",
    listing_kind="article_list",
    detail_kinds=("article_json", "article_html"),
    csv_header=(
        "title,url,category,author,created_at,views,assent,dissent,comments,"
        "tags,content_text,crawled_at"
    ),
)
BOARD = Dataset(
    name="board",
    crawler="board",
    listing_kind="board_list",
    detail_kinds=("board_detail",),
    csv_header="title,url,category,date,views,assent,dissent,comments,tags,content_text,crawled_at",
)
QUESTIONS = Dataset(
    name="questions",
    crawler="social",
    listing_kind="question_list",
    detail_kinds=(),
    csv_header=(
        "id,title,description,author,author_headline,answer_count,like_count,view_count,created_at"
    ),
)
FEED_POSTS = Dataset(
    name="feed_posts",
    crawler="social",
    listing_kind="post_list",
    detail_kinds=(),
    csv_header=(
        "id,title,description,author,author_headline,"
        "comment_count,like_count,view_count,save_count,created_at"
    ),
)

DATASETS = (ARTICLES, BOARD, QUESTIONS, FEED_POSTS)
DETAIL_DATASETS = (ARTICLES, BOARD)
SOCIAL_DATASETS = (QUESTIONS, FEED_POSTS)


def names(datasets: Sequence[Dataset]) -> list[str]:
    return [dataset.name for dataset in datasets]


def listing_kinds(datasets: Sequence[Dataset] = DATASETS) -> list[str]:
    return [dataset.listing_kind for dataset in datasets]


def detail_kinds(datasets: Sequence[Dataset] = DATASETS) -> list[str]:
    return [kind for dataset in datasets for kind in dataset.detail_kinds]


def dataset_of_kind(kind: Column) -> Column:
    """Map a listing or detail kind to its dataset name."""
    dataset_by_kind = {
        response_kind: dataset.name
        for dataset in DATASETS
        for response_kind in (dataset.listing_kind, *dataset.detail_kinds)
    }
    return switch(kind, dataset_by_kind)


def field_of(column: str) -> str:
    """Return the record field that an exported column maps to."""
    return _FIELD_OF_COLUMN.get(column, column)


def select_export_columns(columns: Iterable[str]) -> list[Column]:
    """Select record fields aliased to a dataset's export column names."""
    return [F.col(field_of(column)).alias(column) for column in columns]
