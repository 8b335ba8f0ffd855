"""Expected rows for the CSV delivery jobs. Each function is named after its job."""

from __future__ import annotations

from datetime import date, datetime

from forumflow.datasets import DATASETS
from tests.model import payloads as P
from tests.model.crawl import (
    DATASET_BY_DETAIL_KIND,
    by,
    deduplicate,
    group_rows,
    add_row_numbers,
)

CSV_COLUMNS = {dataset.name: dataset.csv_columns for dataset in DATASETS}


def csv_records(dataset, rows):
    """Return an export's header and records as lists of strings."""

    def format_value(value):
        is_timestamp = isinstance(value, datetime)
        return value.replace(tzinfo=None).isoformat() if is_timestamp else value or ""

    header = CSV_COLUMNS[dataset]
    return [header, *([format_value(row[name]) for name in header] for row in rows)]


def deliver_csv_files(model):
    for export in model.export_all_runs:
        records = (
            csv_records(export["dataset"], export["rows"]) if export["rows"] else []
        )
        for record_no, fields in enumerate(records):
            file_name = f"{export['export_name']}.csv"
            yield export | {
                "record_no": record_no,
                "file_name": file_name,
                "fields": fields,
            }


def export_site_dates(model, start=date(2026, 1, 10), end=date(2026, 2, 5)):
    latest_first = sorted(
        model.runs.values(), key=by("started_at", "run_id"), reverse=True
    )
    run_order = {run["run_id"]: index for index, run in enumerate(latest_first)}
    feed_order = {feed_id: index for index, feed_id in enumerate(model.feeds)}
    pages = model.all_accepted(*P.DATASET_BY_KIND)
    pages = [
        page
        for page in pages
        if page["run_id"] in run_order and page["feed_id"] in feed_order
    ]
    pages.sort(
        key=lambda page: (
            run_order[page["run_id"]],
            feed_order[page["feed_id"]],
            page["page"],
        )
    )
    records = [
        record
        for record in model.records(pages)
        if start <= (P.day_of(record) or date.min) <= end
        and (record["post_id"] or record["dataset"] != "board")
    ]
    responses = [
        r
        for r in model.all_accepted(*DATASET_BY_DETAIL_KIND)
        if r["run_id"] in run_order
    ]
    responses.sort(key=lambda r: (run_order[r["run_id"]], r["kind"] == "article_html"))
    details = group_rows(responses, "site", "item_id")

    for (site, dataset), rows in group_rows(records, "site", "dataset").items():
        null_columns = {name for names in CSV_COLUMNS.values() for name in names}
        null_columns -= set(CSV_COLUMNS[dataset])
        for row in add_row_numbers(deduplicate(rows, "post_id")):
            post_details = [
                r
                for r in details[site, row["post_id"]]
                if DATASET_BY_DETAIL_KIND[r["kind"]] == dataset
            ]
            same_run = [r for r in post_details if r["run_id"] == row["run_id"]]
            detail = next(iter([*filter(model.text_of, post_details), *same_run]), None)
            if dataset == "board":
                row = model.merged(row, detail)
            elif dataset == "articles":
                row |= {"tags": "", "content_text": model.text_of(detail)}
            yield row | dict.fromkeys(null_columns)


def stream_exports(model):
    return model.export_all_runs
