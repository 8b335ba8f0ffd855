"""Jobs that import CSV exports from earlier crawls into tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DATASETS,
    FEED_POSTS,
    QUESTIONS,
    SOCIAL_DATASETS,
    names,
)
from forumflow.functions import dates
from forumflow.functions.cases import evaluate_once, switch
from forumflow.functions.csv import csv_fields, split_csv_records, is_complete
from forumflow.functions.text import digest, null_if_empty
from forumflow.operators.keyed import alias_columns, last_per_key, join_summary
from forumflow.operators.posts import POST_KEY, POST_VALUE_COLUMNS, cast_post_fields
from forumflow.plans.post_table import PostTable
from forumflow.sources.storage import Table, save, stage
from forumflow.sources.tables import read_table

# Header columns that identify a file's dataset, in order of precedence.
DATASET_BY_SIGNATURE_COLUMN = {
    "save_count": FEED_POSTS,
    "id": QUESTIONS,
    "created_at": ARTICLES,
    "url": BOARD,
}

# Imported field -> accepted header aliases.
_HEADER_NAMES = {
    "title": ("title",),
    "author": ("author",),
    "date_text": ("created_at", "date"),
    "content": ("content_text", "description"),
    "views": ("views", "view_count"),
}

# Extends the mapping with the remaining fields of the typed post schema.
_POST_HEADER_NAMES = _HEADER_NAMES | {
    "url": ("url",),
    "category": ("category",),
    "likes": ("assent", "like_count"),
    "dislikes": ("dissent",),
    "comments": ("comments", "answer_count", "comment_count"),
    "tags": ("tags",),
    "crawled_at": ("crawled_at",),
}

# The prefix that precedes the post ID in each dataset's URLs.
_ID_PREFIXES = {ARTICLES.name: "/articles/", BOARD.name: "document_srl="}

_RECORD_KEY = ("file_id", "record_no")

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_CRAWL_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?\z"
)
_EXPORT_NAME_PATTERN = (
    rf"\A({'|'.join(names(DATASETS))})_(?:({_DATE_PATTERN})_to_({_DATE_PATTERN})_|(20\d\d)_)?"
    r"(\d{8})_([01]\d|2[0-3])([0-5]\d)\.csv\z"
)


def parse_exports(
    files: DataFrame, header_names: Mapping[str, Sequence[str]] = _HEADER_NAMES
) -> DataFrame:
    """Parse each ``file_text`` into one row per CSV record, keeping the file's other columns.

    Row 0 represents the header or the file as a whole. ``problem`` is null for valid rows, and
    ``record`` holds the raw text of invalid ones.
    """
    header = F.col("header")
    dataset = F.coalesce(
        *[
            F.when(F.array_contains(header, name), d.name)
            for name, d in DATASET_BY_SIGNATURE_COLUMN.items()
        ]
    )

    def find_header_position(*aliases: str) -> Column:
        positions = [
            F.nullif(F.array_position(header, alias), F.lit(0)) for alias in aliases
        ]
        return F.coalesce(*positions).cast("int")

    field_positions = {
        "post_key": F.when(
            dataset.isin(names(SOCIAL_DATASETS)), find_header_position("id")
        ).otherwise(find_header_position("url")),
        **{
            field: find_header_position(*aliases)
            for field, aliases in header_names.items()
        },
    }
    metadata_columns = [name for name in files.columns if name != "file_text"]
    layout_columns = [
        dataset.alias("dataset"),
        F.array_size(header).alias("width"),
        F.struct(*alias_columns(field_positions)).alias("places"),
    ]
    records = (
        files.withColumn("records", split_csv_records("file_text"))
        .withColumn("header", csv_fields(F.get("records", 0)))
        .select(*metadata_columns, "records", *layout_columns)
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .withColumn("values", evaluate_once(csv_fields("record")))
    )
    parse_error = (
        F.when(F.col("dataset").isNull(), "unrecognized_file")
        .when(~is_complete(F.col("record")), "unclosed_quote")
        .when(F.array_size("values") != F.col("width"), "field_count")
    )
    fields = {
        name: null_if_empty(F.try_element_at("values", f"places.{name}"))
        for name in field_positions
    }
    return records.withColumn("problem", parse_error).select(
        *metadata_columns,
        F.zeroifnull("record_no").cast("bigint").alias("record_no"),
        "dataset",
        *alias_columns(fields),
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("record")).alias("record"),
    )


def is_valid_record() -> Column:
    """Return whether a ``parse_exports`` row is a well-formed data record of a known dataset."""
    return (F.col("record_no") > 0) & F.col("problem").isNull()


def with_file_name_parts(files: DataFrame) -> DataFrame:
    """Add the dataset, write timestamp and date window parsed from a valid ``file_name``."""
    dataset, start_date, end_date, year, day, hour, minute = (
        null_if_empty(F.regexp_extract("file_name", _EXPORT_NAME_PATTERN, group))
        for group in range(1, 8)
    )
    timestamp_text = F.format_string(
        "%sT%s:%s", dates.parse_exact_date(day).cast("string"), hour, minute
    )
    name_parts = {
        "named_dataset": dataset,
        "written_at": dates.parse_iso_timestamp(timestamp_text),
        "start_date": dates.parse_exact_date(
            F.coalesce(start_date, F.concat(year, F.lit("0101")))
        ),
        "end_date": dates.parse_exact_date(
            F.coalesce(end_date, F.concat(year, F.lit("1231")))
        ),
    }
    has_valid_dates = start_date.isNull() | (
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    is_valid_name = F.col("written_at").isNotNull() & has_valid_dates
    return files.withColumns(name_parts).withColumns(
        {name: F.when(is_valid_name, F.col(name)) for name in name_parts}
    )


def import_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import earlier CSV exports of all four layouts into one table. The import is idempotent.

    Malformed records and files with an unrecognized layout go to a quarantine table.
    """
    files = read_table(spark, data_dir, "csv_exports").drop("file_name")
    rows = stage(parse_exports(files), "records")
    _quarantine_invalid_records(
        rows, Table.of_job(spark, output_dir, "import_quarantine")
    )
    columns = [*_RECORD_KEY, "site", "dataset", "post_key", *_HEADER_NAMES]
    table = Table.of_job(spark, output_dir, "imported_records")
    return table.append_unseen(
        rows.filter(is_valid_record()).select(columns), *_RECORD_KEY
    )


def migrate_csv_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert posts from earlier CSV exports into the current posts table, with types and IDs.

    A missing or unparseable crawl time falls back to the file's write time. Each post's latest
    record is merged as in ``upsert_posts``, using the latest non-null content and tags. Malformed
    records and records without an ID are quarantined. Returns the full table, with the ``file_id``
    of each post's latest record.
    """
    files = with_file_name_parts(read_table(spark, data_dir, "csv_exports"))
    url_id_by_dataset = {
        dataset: F.regexp_extract("post_key", f"{prefix}([0-9]*)", 1)
        for dataset, prefix in _ID_PREFIXES.items()
    }
    post_id = null_if_empty(
        switch(F.col("dataset"), url_id_by_dataset).otherwise(F.col("post_key"))
    )
    crawled_at = dates.parse_iso_timestamp(
        F.regexp_extract("crawled_at", _CRAWL_TIME_PATTERN, 0)
    )
    parsed_df = parse_exports(files, _POST_HEADER_NAMES).withColumns(
        {
            "post_id": post_id,
            "crawled_at": F.coalesce(crawled_at, "written_at"),
            "problem": F.when(is_valid_record() & post_id.isNull(), "no_id").otherwise(
                F.col("problem")
            ),
        }
    )
    rows = stage(parsed_df, "records")
    _quarantine_invalid_records(
        rows, Table.of_job(spark, output_dir, "migration_quarantine")
    )

    recency_key = F.struct("crawled_at", "file_id", -F.col("record_no"))
    latest_non_null_aggs = {
        f"newest_{name}": F.max_by(name, F.when(F.col(name).isNotNull(), recency_key))
        for name in ("content", "tags")
    }
    records = cast_post_fields(rows.filter(is_valid_record())).select(
        *POST_KEY, *POST_VALUE_COLUMNS, *_RECORD_KEY
    )
    latest_df = last_per_key(records, POST_KEY, recency_key, **latest_non_null_aggs)
    updates_df = latest_df.withColumns(
        {"content": latest_df.newest_content, "tags": latest_df.newest_tags}
    )
    source_files = records.groupBy(*POST_KEY).agg(
        F.max_by("file_id", recency_key).alias("file_id")
    )
    merged_df = PostTable.started(spark, data_dir, output_dir).merge(updates_df)
    return merged_df.join(source_files, POST_KEY, "left")


def _quarantine_invalid_records(rows: DataFrame, table: Table) -> None:
    # Report an unrecognized file once rather than once per record.
    should_report = F.col("dataset").isNotNull() | (F.col("record_no") == 0)
    invalid_df = rows.filter(F.col("problem").isNotNull() & should_report)
    table.append_unseen(
        invalid_df.select(*_RECORD_KEY, "problem", "record"), *_RECORD_KEY
    )


def csv_export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each earlier export's file name metadata, record counts and the file it duplicates."""
    files = with_file_name_parts(read_table(spark, data_dir, "csv_exports"))
    file_name_columns = ["named_dataset", "written_at", "start_date", "end_date"]
    is_in_window = dates.loose_date("date_text").between(
        F.col("start_date"), F.col("end_date")
    )
    record_counts = (
        parse_exports(files.withColumn("digest", digest("file_text")))
        .groupBy("file_id", "site", "digest", *file_name_columns)
        .agg(
            F.count_if(is_valid_record()).alias("records"),
            F.count_if(is_valid_record() & ~is_in_window).alias("outside"),
        )
    )
    catalog = stage(record_counts, "catalog")
    originals = catalog.groupBy("site", "digest").agg(
        F.min("file_id").alias("original")
    )
    copy_of = F.when(F.col("original") < F.col("file_id"), F.col("original")).alias(
        "copy_of"
    )
    return join_summary(catalog, originals, ["site", "digest"], "left").select(
        "file_id", *file_name_columns, "records", "outside", copy_of
    )


def merge_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping exports, keeping each post's record from the latest file.

    The latest non-null content is selected separately, so a failed detail fetch in a newer file
    never overwrites it.
    """
    records = parse_exports(
        with_file_name_parts(read_table(spark, data_dir, "csv_exports"))
    )
    recency_key = F.struct("written_at", "file_id", -F.col("record_no"))
    merged_df = (
        records.filter(is_valid_record() & F.col("post_key").isNotNull())
        .groupBy("site", "dataset", "post_key")
        .agg(
            F.max_by(
                F.struct("file_id", "title", "author", "date_text", "views"),
                recency_key,
            ).alias("newest"),
            F.max_by(
                "content", F.when(F.col("content").isNotNull(), recency_key)
            ).alias("content"),
            F.count_distinct("file_id").alias("files"),
        )
    )
    flattened_df = merged_df.select("*", "newest.*")
    columns = ["site", "dataset", "post_key", "file_id", *_HEADER_NAMES, "files"]
    return save(flattened_df.select(columns), output_dir, "merged_exports")
