"""Reference implementations of the jobs that read historical CSV exports, using `csv.reader`."""

from __future__ import annotations

import csv
import io
import re
from contextlib import suppress
from datetime import UTC, date, datetime

from tests.model.crawl import by, group_rows
from tests.model.payloads import iso_day, loose_day

POST_KEY = ("site", "dataset", "post_id")
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
DATASET_BY_MARKER_COLUMN = {
    "save_count": "feed_posts",
    "id": "questions",
    "created_at": "articles",
    "url": "board",
}
EXPORT_NAME_PATTERN = re.compile(
    r"(articles|board|questions|feed_posts)_(?:(\d{4}-\d\d-\d\d)_to_(\d{4}-\d\d-\d\d)_|(20\d\d)_)?"
    r"(\d{8}_\d{4})\.csv"
)


def import_csv_exports(model):
    rows = []
    for file in model.table("csv_exports"):
        # Append a sentinel line. An unclosed quoted field consumes it, so the last record is
        # either the sentinel or malformed and can always be dropped.
        text = (file["file_text"] or "").removeprefix("\ufeff") + "\nend"
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        dataset = next(
            (
                DATASET_BY_MARKER_COLUMN[name]
                for name in DATASET_BY_MARKER_COLUMN
                if name in header
            ),
            None,
        )
        for record_no, values in enumerate(records[:-1], 1):
            if dataset and len(values) == len(header):
                get = {name: value or None for name, value in zip(header, values)}.get
                fields = {
                    "post_key": get(
                        "id" if dataset in ("questions", "feed_posts") else "url"
                    ),
                    "title": get("title"),
                    "author": get("author"),
                    "date_text": get("created_at", get("date")),
                    "content": get("content_text", get("description")),
                    "views": get("views", get("view_count")),
                }
                rows.append(
                    file
                    | fields
                    | {"record_no": record_no, "dataset": dataset, "get": get}
                )
    return rows


def parse_export_name(name):
    match = EXPORT_NAME_PATTERN.fullmatch(name)
    try:
        dataset, start, end, year, timestamp = match.groups()
        date_range = (f"{year}-01-01", f"{year}-12-31") if year else (start, end)
        written_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        return (
            dataset,
            written_at,
            *(day and date.fromisoformat(day) for day in date_range),
        )
    except (AttributeError, ValueError):
        return None, None, None, None


def csv_export_catalog(model):
    records_by_file = group_rows(import_csv_exports(model), "file_id")
    files = sorted(model.table("csv_exports"), key=by("file_id"))
    for original, *duplicates in group_rows(files, "site", "file_text").values():
        for file in (original, *duplicates):
            *name_fields, start, end = parse_export_name(file["file_name"])
            post_dates = [
                loose_day(row["date_text"])
                for row in records_by_file[(file["file_id"],)]
            ]
            out_of_window_count = sum(
                not start <= day <= end for day in post_dates if day and start
            )
            is_duplicate = file is not original and file["file_text"] is not None
            yield file["file_id"], *name_fields, start, end, len(
                post_dates
            ), out_of_window_count, (original["file_id"] if is_duplicate else None)


def merge_csv_exports(model):
    def latest_first_key(row):
        written_at = parse_export_name(row["file_name"])[1]
        return (
            -written_at.timestamp() if written_at else 0,
            -row["file_id"],
            row["record_no"],
        )

    keyed_rows = sorted(
        (row for row in import_csv_exports(model) if row["post_key"]),
        key=latest_first_key,
    )
    for rows in group_rows(keyed_rows, "site", "dataset", "post_key").values():
        content = next((row["content"] for row in rows if row["content"]), None)
        yield rows[0] | {"content": content, "files": len(group_rows(rows, "file_id"))}


def migrate_csv_history(model):
    posts_by_key = {
        key: max(rows, key=by("crawled_at", "snapshot_id"))
        | {"action": "kept", "file_id": None}
        for key, rows in group_rows(model.table("post_snapshots"), *POST_KEY).items()
    }
    csv_posts = [
        post
        for post in map(_parse_post_record, import_csv_exports(model))
        if post["post_id"]
    ]
    csv_posts.sort(
        key=lambda post: (
            post["crawled_at"] or MIN_TIMESTAMP,
            post["file_id"],
            -post["record_no"],
        )
    )
    for key, rows in group_rows(reversed(csv_posts), *POST_KEY).items():
        incoming = rows[0]
        existing = posts_by_key.get(key)
        if (
            existing
            and (incoming["crawled_at"] or MIN_TIMESTAMP) <= existing["crawled_at"]
        ):
            existing["file_id"] = incoming["file_id"]
            continue
        for column in ("content", "tags"):
            incoming[column] = next(
                (row[column] for row in rows if row[column]),
                existing and existing[column],
            )
        posts_by_key[key] = incoming | {"action": "updated" if existing else "inserted"}
    return posts_by_key.values()


def _parse_post_record(record):
    get, dataset = record["get"], record["dataset"]

    def parse_count(*columns):
        text = next(filter(None, map(get, columns)), "")
        return int(text) if re.fullmatch("[0-9]{1,18}", text) else None

    id_prefix = {"articles": "/articles/", "board": "document_srl="}.get(dataset)
    key = record["post_key"] or ""
    _, crawled_at, *_ = parse_export_name(record["file_name"])
    if re.fullmatch(r"[0-9-]{10}T[0-9:]{8}(\.[0-9]{1,6})?", get("crawled_at") or ""):
        with suppress(ValueError):
            crawled_at = datetime.fromisoformat(get("crawled_at")).replace(tzinfo=UTC)
    return record | {
        "post_id": (
            re.match("[0-9]*", key.partition(id_prefix)[2])[0] if id_prefix else key
        ),
        "post_date": (loose_day if id_prefix else iso_day)(record["date_text"] or ""),
        "url": get("url"),
        "category": get("category"),
        "views": parse_count("views", "view_count"),
        "likes": parse_count("assent", "like_count"),
        "dislikes": parse_count("dissent"),
        "comments": parse_count("comments", "answer_count", "comment_count"),
        "tags": [tag for tag in (get("tags") or "").split(", ") if tag] or None,
        "crawled_at": crawled_at,
    }
