"""Per-dataset mappings from listing payloads to cleaned record fields.

Parsing a page returns a struct of ``is_page``, ``declared_pages`` and ``items``. ``items`` holds a
record for each raw item, or null if the item is not a post. Fields missing from a dataset are ''.
If ``date_test`` is given, posts whose date text fails it are also null and are not parsed further.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumflow.datasets import ARTICLES, FEED_POSTS, QUESTIONS
from forumflow.functions import variants as V
from forumflow.functions.cases import let
from forumflow.functions.text import digits, is_digits, null_if_empty, strip
from forumflow.operators.keyed import alias_columns

# Substrings of the class attribute that mark a board row as a notice or a header.
NON_POST_ROW_CLASSES = ("notice", "head", "bd_hd")
MIN_TITLE_LENGTH = 2

Reader = Callable[[Column], Column]


def _parse_records(
    items: Column,
    is_post: Reader,
    readers: Mapping[str, Reader],
    fields: Sequence[str],
    date_filter: Reader | None,
) -> Column:
    def parse_record(item: Column) -> Column:
        values = {
            name: readers[name](item) if name in readers else F.lit("")
            for name in fields
        }
        matches_date = (
            date_filter(readers["date_text"](item)) if date_filter else F.lit(True)
        )
        return F.when(matches_date & is_post(item), F.struct(*alias_columns(values)))

    return F.transform(items, parse_record)


class JsonField:
    """A field computed from one or more JSON object members, each declared with its type."""

    def __init__(self, compute: Callable[..., Column], **types: str):
        self.compute = compute
        self.types = types

    def __call__(self, parent: Column) -> Column:
        return self.compute(*[parent[key] for key in self.types])


def _build_member_schema(*json_fields: JsonField) -> str:
    types = {
        key: data_type
        for field in json_fields
        for key, data_type in field.types.items()
    }
    return ", ".join(f"{key} {data_type}" for key, data_type in types.items())


@dataclass(frozen=True)
class JsonLayout:
    """The layout of a JSON listing, including the keys of its item array and feed size."""

    items_key: str
    size_key: str
    pages_for_size: Callable[[Column, Column], Column]
    fields: Mapping[str, JsonField]
    requirement: JsonField | None = None

    def read_page(
        self, body: Column, fields: Sequence[str], date_test: Reader | None = None
    ) -> Column:
        """Parse a page, reading only the members ``fields`` need. Return null for invalid JSON."""
        json_fields = filter(None, [self.requirement, *map(self.fields.get, fields)])
        schema = f"{self.size_key} {V.ANY}, {self.items_key} array<struct<{_build_member_schema(*json_fields)}>>"

        def build_page(document: Column) -> Column:
            page = document["object"]
            items = page[self.items_key]
            page_fields = [
                page.isNotNull().alias("is_page"),
                self.pages_for_size(page[self.size_key], items).alias("declared_pages"),
                _parse_records(
                    items,
                    self.requirement or F.isnotnull,
                    self.fields,
                    fields,
                    date_test,
                ).alias("items"),
            ]
            return F.when(document.isNotNull(), F.struct(*page_fields))

        return let(V.parse_document(body, schema), build_page)

    def raw_objects(self, body: Column) -> Column:
        """Return the items that are JSON objects, as maps of all their members."""
        schema = f"{self.items_key} array<map<string, {V.ANY}>>"
        return F.array_compact(V.parse_document(body, schema)["object"][self.items_key])


def _declared_page_count(total: Column, items: Column) -> Column:
    numeric_text = F.regexp_extract(V.as_string(total), r"\A[0-9]+\z", 0)
    return F.coalesce(V.as_number(total), numeric_text.try_cast("double"))


def _pages_for_item_count(count: Column, items: Column) -> Column:
    page_size = F.greatest(F.array_size(items), F.lit(1))
    return F.ceil(V.as_number(count) / page_size).cast("double")


def _author_field(key: str, parse_plain_name: Reader) -> JsonField:
    """Build a field for an author given as an object, a JSON-encoded object or a plain name."""

    def parse_author(author: Column) -> Column:
        text = V.as_string(author)

        def parse_author_string(document: Column) -> Column:
            decoded_value = V.label_text(document["object"][key])
            return F.when(document.isNull(), parse_plain_name(text)).otherwise(
                decoded_value
            )

        return F.when(text.isNull(), V.label_text(V.at(author, f"$.{key}"))).otherwise(
            let(V.parse_document(text, f"{key} {V.ANY}"), parse_author_string)
        )

    return JsonField(parse_author, author=V.ANY)


def _fallback_html(description: Column, html: Column) -> Column:
    return F.when(V.trimmed(description) == "", V.raw_string(html)).otherwise("")


def _nested_string_field(key: str, inner_key: str) -> JsonField:
    member_types = {key: f"struct<{inner_key} {V.STRING}>"}
    return JsonField(lambda nested: V.raw_string(nested[inner_key]), **member_types)


def _build_social_layout(**extra_fields: JsonField) -> JsonLayout:
    shared_fields = {
        "post_id": JsonField(V.truncated_text, id=V.ANY),
        "title": JsonField(V.trimmed, title=V.STRING),
        "content": JsonField(V.trimmed, description=V.STRING),
        "date_text": JsonField(V.trimmed, createdat=V.STRING),
        "views": JsonField(V.truncated_text, view_count=V.ANY),
        "likes": JsonField(V.truncated_text, like_count=V.ANY),
    }
    return JsonLayout(
        "results", "count", _pages_for_item_count, shared_fields | extra_fields
    )


JSON_LAYOUTS = {
    ARTICLES: JsonLayout(
        items_key="content",
        size_key="totalPages",
        pages_for_size=_declared_page_count,
        requirement=JsonField(
            lambda post_id: is_digits(V.label_text(post_id)), id=V.ANY
        ),
        fields={
            "post_id": JsonField(V.label_text, id=V.ANY),
            "title": JsonField(V.trimmed, title=V.STRING),
            "category": _nested_string_field("category", "defaultLabel"),
            "author": _nested_string_field("displayAuthor", "nickname"),
            "date_text": JsonField(V.trimmed, dateCreated=V.STRING),
            "views": JsonField(V.filled_text, viewCount=V.ANY),
            "likes": JsonField(V.filled_text, assentCount=V.ANY),
            "dislikes": JsonField(V.filled_text, dissentCount=V.ANY),
            "comments": JsonField(V.filled_text, noteCount=V.ANY),
        },
    ),
    QUESTIONS: _build_social_layout(
        author=JsonField(V.trimmed, author_name=V.STRING),
        author_headline=JsonField(V.trimmed, author_headline=V.STRING),
        comments=JsonField(V.truncated_text, answer_count=V.ANY),
    ),
    FEED_POSTS: _build_social_layout(
        content_html=JsonField(
            _fallback_html, description=V.STRING, descriptionhtml=V.STRING
        ),
        author=_author_field("name", strip),
        author_headline=_author_field("headline", lambda name: F.lit("")),
        comments=JsonField(V.truncated_text, comment_count=V.ANY),
        saves=JsonField(V.truncated_text, save_count=V.ANY),
    ),
}


def read_board_page(
    cells: Column, fields: Sequence[str], date_filter: Reader | None = None
) -> Column:
    """Parse a board listing page from the output of ``listing_cells``."""
    readers = {
        "post_id": _board_post_id,
        "title": lambda row: row["title"],
        "url": lambda row: row["href"],
        "category": lambda row: row["category"],
        "date_text": _board_date,
        "views": lambda row: digits(row["views"]),
        "comments": lambda row: digits(row["replies"]),
    }

    def build_page(page: Column) -> Column:
        page_fields = [
            F.lit(True).alias("is_page"),
            F.array_max(F.transform(page["pager_links"], _extract_page_number)).alias(
                "declared_pages"
            ),
            _parse_records(
                page["rows"], _is_board_post, readers, fields, date_filter
            ).alias("items"),
        ]
        return F.struct(*page_fields)

    return let(cells, build_page)


def _extract_page_number(address: Column) -> Column:
    return F.regexp_extract(address, r"page=(\d+)", 1).try_cast("double")


def _is_board_post(row: Column) -> Column:
    is_notice = row["row_class"].rlike("|".join(NON_POST_ROW_CLASSES))
    return ~is_notice & (F.char_length(row["title"]) >= MIN_TITLE_LENGTH)


def _board_post_id(row: Column) -> Column:
    return F.regexp_extract(
        F.concat_ws(" ", row["href"], row["viewer"]), r"document_srl=(\d+)", 1
    )


def _board_date(row: Column) -> Column:
    """Return the displayed date, with the time appended if the cell's tooltip is exactly HH:MM."""
    time = F.regexp_extract(strip(row["time"]), r"\A\d\d:\d\d\z", 0)
    return F.concat_ws(" ", row["day"], null_if_empty(time))
