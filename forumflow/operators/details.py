"""Parse post content, tags and counters from detail responses and merge them into records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import ARTICLES, BOARD, DETAIL_DATASETS, Dataset
from forumflow.functions import variants as V
from forumflow.functions.cases import first_where, let
from forumflow.functions.html import (
    detail_parts,
    clean_rich_texts,
    extract_script_by_id,
)
from forumflow.functions.text import (
    digits,
    has_text,
    null_if_empty,
    coalesce_to_empty,
    strip,
)
from forumflow.operators import bloom, requests
from forumflow.operators.bitmaps import semi_join_in_passes
from forumflow.operators.keyed import union_by_name
from forumflow.sources.capture import BUCKET_KEY, detail_key
from forumflow.sources.storage import stage

log = logging.getLogger(__name__)

# JSON keys used to locate an article's content, each tuple in priority order: the article object,
# its content field, and the nested field to read when the content is itself an object.
ARTICLE_CONTAINERS = ("result", "article", "data", "post", "question", "initialData")
CONTENT_KEYS = (
    "content",
    "contentText",
    "contentHtml",
    "contentHTML",
    "contentMarkdown",
    "mdxSource",
)
PART_KEYS = ("value", "html", "text", "body", "content")

_ARTICLE_ROOTS = f"pageProps {V.ANY}, props struct<pageProps {V.ANY}>"

EMBEDDED_JSON_ID = "__NEXT_DATA__"
FALLBACK_KIND = "article_html"

# Counter name -> label keyword. Order matters: the dislikes keyword contains the likes keyword.
COUNTER_LABELS = {
    "views": "조회",
    "dislikes": "비추천",
    "likes": "추천",
    "comments": "댓글",
}

# Which source takes precedence when both the listing and the detail page have a value.
DETAIL_PRIORITY_FIELDS = ("content", "tags")
LISTING_PRIORITY_FIELDS = (
    "category",
    "date_text",
    "views",
    "likes",
    "dislikes",
    "comments",
)
DETAIL_FIELDS = {
    ARTICLES: ("content",),
    BOARD: (*DETAIL_PRIORITY_FIELDS, *LISTING_PRIORITY_FIELDS),
}


def filter_details_in_passes(
    responses: DataFrame, posts: DataFrame, post_count: int
) -> list[DataFrame]:
    """Filter like ``filter_details_for_posts``, in multiple passes if that avoids shuffling bodies.

    Multiple passes require responses stored roughly in id order, as they are in a log.
    """
    would_shuffle = (
        BUCKET_KEY not in responses.columns and post_count > bloom.MAX_BROADCAST_KEYS
    )
    passes = (
        semi_join_in_passes(responses, posts, "response_id") if would_shuffle else []
    )
    return passes or [filter_details_for_posts(responses, posts, post_count)]


def filter_details_for_posts(
    responses: DataFrame, posts: DataFrame, post_count: int
) -> DataFrame:
    """Filter responses to the details of ``posts`` (``run_id``, ``item_id``) before parsing.

    * Bucketed responses use an exact semi join at any size, and only the post keys are shuffled.
    * Others use a broadcast Bloom filter sized for ``post_count``, with about 1% false positives.
    * If that filter would be too large, they use an exact semi join, which shuffles the bodies.
    """
    if BUCKET_KEY in responses.columns:
        keys = posts.select(detail_key().alias(BUCKET_KEY)).hint("shuffle_hash")
        return responses.join(keys, BUCKET_KEY, "left_semi")
    if post_count <= bloom.MAX_BROADCAST_KEYS:
        return bloom.bloom_prefilter(responses, posts, post_count)
    log.warning(
        "Shuffling the details of %d posts; bucket_capture would spare that.",
        post_count,
    )
    return responses.join(posts, posts.columns, "left_semi")


def parse_articles(responses: DataFrame) -> DataFrame:
    """Replace the body of article details with ``content``, ``readable`` and ``body_bytes``."""
    is_html = F.col("kind") == FALLBACK_KIND
    json_text = F.when(
        is_html, extract_script_by_id("body", EMBEDDED_JSON_ID)
    ).otherwise(F.col("body"))
    parsed = _replace_body_with_parsed(
        responses, ARTICLES, document=V.parse_document(json_text, _ARTICLE_ROOTS)
    )
    document = F.col("document")
    extracted = parsed.withColumns(
        {
            "readable": is_html | document.isNotNull(),
            "content": _extract_raw_texts(document["object"]),
        }
    )
    return extracted.drop("document").withColumn(
        "content", coalesce_to_empty(_first_non_empty_text(clean_rich_texts("content")))
    )


def _members(value: Column, keys: Sequence[str]) -> Column:
    """Return an object's non-null values for ``keys``, in the order of ``keys``."""
    return F.array_compact(F.array(*[V.at(value, f"$.{key}") for key in keys]))


def _first_non_empty_text(texts: Column) -> Column:
    return first_where(texts, lambda text: text != "")


def _extract_raw_texts(document: Column) -> Column:
    """Return the first non-blank text of each article container, before cleaning."""
    top_level_props = document["pageProps"]
    nested_props = document["props"]["pageProps"]
    root = F.when(
        nested_props.isNull() | (V.filled_text(top_level_props) != ""), top_level_props
    ).otherwise(nested_props)
    containers = let(root, lambda value: _members(value, ARTICLE_CONTAINERS))
    texts = F.transform(
        containers,
        lambda container: _first_non_empty_text(
            F.transform(_members(container, CONTENT_KEYS), _flatten_text)
        ),
    )
    return F.array_compact(texts)


def _flatten_text(value: Column) -> Column:
    """Extract trimmed text from a string, an object, or an array of strings and objects."""

    def to_trimmed_string(part: Column) -> Column:
        return strip(V.as_string(part))

    def extract_entry_text(entry: Column) -> Column:
        member = first_where(
            _members(entry, PART_KEYS), lambda part: V.filled_text(part) != ""
        )
        return to_trimmed_string(F.coalesce(member, entry))

    array_text = F.array_join(
        F.array_remove(F.transform(V.as_array(value), extract_entry_text), ""), "\n"
    )
    object_text = _first_non_empty_text(
        F.transform(_members(value, PART_KEYS), to_trimmed_string)
    )
    return F.coalesce(to_trimmed_string(value), array_text, object_text)


def parse_board(responses: DataFrame) -> DataFrame:
    """Replace the body of board details with parsed fields, ``readable`` and ``body_bytes``."""
    parts = F.col("parts")
    parsed = _replace_body_with_parsed(responses, BOARD, parts=detail_parts("body"))
    tags = F.transform(
        F.array_remove(parts["tags"], ""), lambda tag: F.ltrim(tag, F.lit("#"))
    )
    counters = F.transform(parts["counters"], _with_counter_name)
    extracted = parsed.withColumn("counters", counters).withColumns(
        {
            "readable": F.lit(True),
            "content": parts["content"],
            "category": parts["category"],
            "date_text": parts["date_text"],
            "tags": F.array_join(tags, ", "),
            **{name: _last_counter_value("counters", name) for name in COUNTER_LABELS},
        }
    )
    has_votes = (F.col("likes") != "") | (F.col("dislikes") != "")
    vote_columns = {
        name: F.when(has_votes, F.col(name)).otherwise(
            digits(F.get(parts["votes"], index))
        )
        for index, name in enumerate(("likes", "dislikes"))
    }
    return extracted.withColumns(vote_columns).drop("parts", "counters")


def _with_counter_name(counter: Column) -> Column:
    """Add a counter's ``name``, from the first keyword that matches its label's first line."""
    first_line = F.substring_index(counter["label"], "\n", 1)
    name_matches = [
        F.when(first_line.contains(keyword), name)
        for name, keyword in COUNTER_LABELS.items()
    ]
    return counter.withField("name", F.coalesce(*name_matches))


def _last_counter_value(counters: str, name: str) -> Column:
    """Return the digits of the last counter with this name, even if it is blank."""
    matching = F.filter(counters, lambda counter: counter["name"] == name)
    return digits(F.try_element_at(matching, F.lit(-1))["figure"])


def _replace_body_with_parsed(
    responses: DataFrame, dataset: Dataset, **parsed_columns: Column
) -> DataFrame:
    new_columns = {
        "dataset": F.lit(dataset.name),
        "body_bytes": F.octet_length("body"),
        **parsed_columns,
    }
    return responses.withColumns(new_columns).drop("url", "body")


_PARSERS = {ARTICLES: parse_articles, BOARD: parse_board}


def parse_successful_details(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse and deduplicate detail responses with status 200 and a body. Supports streaming."""
    successful = requests.filter_successful(responses, dataset.detail_kinds)
    return requests.deduplicate_responses(_PARSERS[dataset](successful))


def get_accepted_details(
    responses: DataFrame | list[DataFrame],
    fields: Sequence[str | Column],
    datasets: Sequence[Dataset] = DETAIL_DATASETS,
) -> DataFrame:
    """Return the accepted response of each detail request, with the given parsed fields."""
    return requests.accepted(_parse_candidate_attempts(responses, fields, datasets))


def _parse_candidate_attempts(
    responses: DataFrame | list[DataFrame],
    fields: Sequence[str | Column],
    datasets: Sequence[Dataset],
) -> DataFrame:
    """Parse a DataFrame of responses, or the passes from ``filter_details_in_passes``.

    Multiple passes are staged so that they run one at a time.
    """
    metadata_columns = [
        "response_id",
        "site",
        "dataset",
        "attempt",
        "status",
        "fetched_at",
        "readable",
    ]

    def parse_pass(df: DataFrame) -> DataFrame:
        parsed = union_by_name(
            _PARSERS[dataset](requests.get_candidate_attempts(df, dataset.detail_kinds))
            for dataset in datasets
        )
        return parsed.select(*requests.REQUEST_KEY, *metadata_columns, *fields)

    passes = responses if isinstance(responses, list) else [responses]
    if len(passes) == 1:
        return parse_pass(passes[0])
    return union_by_name(stage(parse_pass(df), "details") for df in passes)


def get_post_details(
    responses: DataFrame | list[DataFrame],
    fields: Sequence[str],
    datasets: Sequence[Dataset] = DETAIL_DATASETS,
) -> DataFrame:
    """Return a ``detail`` struct per run and post: the ``kind`` and fields of its best response.

    An article's HTML page is used only if its JSON detail failed or has no content.
    ``main_status`` and ``main_fetched_at`` give the outcome of the primary request. Both requests
    are resolved in one aggregation, so the text is shuffled only once, on the post key.
    """
    is_fallback = F.col("kind") == FALLBACK_KIND
    response = F.struct("kind", "status", "fetched_at", "filled", *fields)
    terminal_responses = (
        _parse_candidate_attempts(
            responses, [has_text("content").alias("filled"), *fields], datasets
        )
        .groupBy("run_id", "dataset", F.col("item_id").alias("post_id"))
        .agg(
            requests.first_terminal_value(response, ~is_fallback).alias("main"),
            requests.first_terminal_value(response, is_fallback).alias("fallback"),
        )
    )
    main, fallback = (
        F.when(F.col(f"{name}.status") == 200, F.col(name))
        for name in ("main", "fallback")
    )
    return terminal_responses.select(
        "run_id",
        "dataset",
        "post_id",
        F.coalesce(F.when(main["filled"], main), fallback, main).alias("detail"),
        F.col("main.status").alias("main_status"),
        F.col("main.fetched_at").alias("main_fetched_at"),
    )


def merge_detail(records: DataFrame) -> DataFrame:
    """Merge the nullable ``detail`` struct into each record. '0' is not treated as missing."""
    available_fields = records.schema["detail"].dataType.names
    return records.withColumns(
        {
            **{
                f: coalesce_to_empty(null_if_empty(f"detail.{f}"), f)
                for f in DETAIL_PRIORITY_FIELDS
                if f in available_fields
            },
            **{
                f: coalesce_to_empty(null_if_empty(f), f"detail.{f}")
                for f in LISTING_PRIORITY_FIELDS
                if f in available_fields
            },
        }
    )
