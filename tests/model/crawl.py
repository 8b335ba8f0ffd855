"""Reference model that replays each crawl run independently, page by page.

A property named after a job returns that job's expected rows.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from functools import cached_property

import pyarrow.parquet as pq

from tests.model import payloads as P
from tests.model.markup import parse_html

DATASET_BY_DETAIL_KIND = {
    "article_json": "articles",
    "article_html": "articles",
    "board_detail": "board",
}
KIND_BY_DATASET = {dataset: kind for kind, dataset in P.DATASET_BY_KIND.items()}
DATASETS_BY_CRAWLER = {
    "articles": ["articles"],
    "board": ["board"],
    "social": ["questions", "feed_posts"],
}
SAVED_FIELDS = "document_srl title url category date views assent dissent comments tags content_text"


def by(*columns):
    return lambda row: tuple(row[column] for column in columns)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[by(*key_columns)(row)].append(row)
    return groups


def deduplicate(rows, *key_columns):
    return [group[0] for group in group_rows(rows, *key_columns).values()]


def add_row_numbers(rows):
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]


def parse_run_window(run):
    bounds = run["start_text"], run["end_text"]
    if run["crawler"] == "board" and run["only_year"] is not None:
        return "year", date(run["only_year"], 1, 1), date(run["only_year"], 12, 31)
    if run["crawler"] in ("articles", "board") and all(map(P.loose_day, bounds)):
        return "range", *sorted(map(P.loose_day, bounds))
    bounds = [(text or "").strip() for text in bounds]
    date_pattern = re.compile(r"\d{8}|\d{4}[-./]\d\d[-./]\d\d", re.ASCII)
    if run["crawler"] == "social" and all(
        date_pattern.fullmatch(t) and P.iso_day(t) for t in bounds if t
    ):
        return "open", *map(P.iso_day, bounds)
    return "invalid", None, None


def is_in_window(day, run):
    return day and (run["start_date"] or day) <= day <= (run["end_date"] or day)


def is_record_in_scope(record, run):
    if run["mode"] == "year":
        year = P.infer_year(record["date_text"], record["crawled_at"].year)
        return year and year == run["only_year"]
    return is_in_window(P.day_of(record), run)


def final_outcome(response):
    kind = response["kind"]
    status = response["status"]
    if response["attempt"] > {"board_list": 1, "board_detail": 3}.get(kind, 4):
        return None
    if status == 200 and response["body"] is not None:
        is_html = kind in ("home", "article_html", "board_list", "board_detail")
        return "ok" if is_html or P.load(response["body"]) is not P.INVALID else None
    if status in (403, 404) and kind.startswith(("home", "article")):
        return "missing"
    return (
        "auth_failed"
        if status == 401 and kind in ("question_list", "post_list")
        else None
    )


class CrawlModel:
    def __init__(self, data_dir, stop_early=True):
        self.data_dir = data_dir
        self.stop_early = stop_early
        self._items = {}

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def responses(self):
        return {row["response_id"]: row for row in self.table("responses")}

    @cached_property
    def feeds(self):
        rows = sorted(self.table("feeds"), key=by("feed_rank", "feed_id"))
        return {row["feed_id"]: row for row in rows}

    @cached_property
    def run_windows(self):
        columns = ("mode", "start_date", "end_date")
        return [
            run | dict(zip(columns, parse_run_window(run)))
            for run in self.table("crawl_runs")
        ]

    @cached_property
    def runs(self):
        return {run["run_id"]: run for run in self.run_windows}

    def valid_runs(self, crawler=None):
        runs = [run for run in self.run_windows if run["mode"] != "invalid"]
        return [run for run in runs if crawler in (None, run["crawler"])]

    @cached_property
    def requests(self):
        attempts = defaultdict(list)
        for row in sorted(self.responses.values(), key=by("attempt", "response_id")):
            keys_by_kind = dict.fromkeys(P.DATASET_BY_KIND, ("feed_id", "page"))
            keys_by_kind |= dict.fromkeys(DATASET_BY_DETAIL_KIND, ("item_id",)) | {
                "home": ()
            }
            if row["kind"] in keys_by_kind and None not in by(
                *keys_by_kind[row["kind"]]
            )(row):
                key_columns = ("run_id", "kind", *keys_by_kind[row["kind"]])
                attempts[key_columns, by(*key_columns)(row)].append(row)
        requests = {}
        for (key_columns, key), rows in attempts.items():
            final_response = next(filter(final_outcome, rows), None)
            requests[key] = {
                **dict.fromkeys(("feed_id", "page", "item_id")),
                **dict(zip(key_columns, key)),
                "request_id": min(row["response_id"] for row in rows),
                "attempts": len(rows),
                "outcome": (
                    final_outcome(final_response) if final_response else "exhausted"
                ),
                "response_id": final_response and final_response["response_id"],
                "final": final_response,
                "history": rows,
            }
        return requests

    @property
    def resolve_responses(self):
        return list(self.requests.values())

    def accepted(self, *key):
        request = self.requests.get(key)
        return request["final"] if request and request["outcome"] == "ok" else None

    def all_accepted(self, *kinds):
        responses = filter(None, (self.accepted(*key) for key in self.requests))
        matching_responses = [
            row for row in responses if not kinds or row["kind"] in kinds
        ]
        return sorted(matching_responses, key=by("fetched_at", "response_id"))

    def with_status_200(self, *kinds):
        return [
            r
            for r in self.responses.values()
            if r["kind"] in kinds and r["status"] == 200
        ]

    def items(self, response):
        if response["response_id"] not in self._items:
            feed_code = self.feeds.get(response["feed_id"], {}).get("code")
            can_parse = feed_code is not None or response["kind"] != "board_list"
            self._items[response["response_id"]] = (
                P.parse_listing_items(response, feed_code) if can_parse else []
            )
        return self._items[response["response_id"]]

    def records(self, responses):
        return [
            record
            for response in responses
            for record in self.items(response)
            if record
        ]

    def feeds_of(self, run):
        join_key = "feed_id" if run["crawler"] == "board" else "site"
        datasets = DATASETS_BY_CRAWLER.get(run["crawler"], [])
        return [
            f
            for f in self.feeds.values()
            if f["dataset"] in datasets and f[join_key] == run[join_key]
        ]

    def page(self, run, feed, page_no):
        return self.accepted(
            run["run_id"], KIND_BY_DATASET[feed["dataset"]], feed["feed_id"], page_no
        )

    def page_count(self, run, feed):
        body = (self.page(run, feed, feed["first_page"]) or {}).get("body")
        if feed["dataset"] == "board":
            page_params = [
                re.findall("page=([0-9]+)", a.attribute("href"))
                for a in parse_html(body).all("a")
            ]
            max_page = max(
                (int(matches[0]) for matches in page_params if matches), default=5000
            )
            return max(run["max_pages"] or 0, 0) or (
                max_page if max_page < 5000 else 1100
            )
        document = P.load(body)
        if feed["dataset"] == "articles":
            total_pages = P.get_nested(document, "totalPages")
            is_numeric = type(total_pages) in (int, float) or re.fullmatch(
                "[0-9]+", P.string_or_empty(total_pages)
            )
            return max(int(total_pages), 0) if is_numeric else 0
        count = P.get_nested(document, "count")
        results = P.get_nested(document, "results")
        page_size = len(results) if isinstance(results, list) and results else 1
        return (
            max(math.ceil(count / page_size), 0) if type(count) in (int, float) else 0
        )

    @cached_property
    def requested_pages(self):
        pages = defaultdict(list)
        page_keys = {
            by("run_id", "feed_id", "page")(row) for row in self.responses.values()
        }
        for run_id, feed_id, page in sorted(
            key for key in page_keys if None not in key
        ):
            pages[run_id, feed_id].append(page)
        return pages

    def walk(self, run, feed, after_page=-1):
        """Return the feed's parseable pages with in-scope counts, plus the stop page and reason."""
        pages = []
        stop = {"stop_page": None, "reason": None}
        first_page = feed["first_page"]
        end_page = (
            first_page + self.page_count(run, feed) if self.stop_early else math.inf
        )
        for page_no in self.requested_pages[run["run_id"], feed["feed_id"]]:
            if not max(first_page, after_page + 1) <= page_no < end_page:
                continue
            response = self.page(run, feed, page_no)
            if not response or not (
                feed["dataset"] == "board" or isinstance(P.load(response["body"]), dict)
            ):
                continue
            items = self.items(response)
            hits = sum(bool(item and is_record_in_scope(item, run)) for item in items)
            pages.append(
                response
                | {"raw_rows": len(items), "hits": hits, "cut": bool(stop["reason"])}
            )
            stop_rules = {"no_hits": ("hits", feed["streak_limit"])}
            if feed["dataset"] == "board":
                stop_rules["empty"] = ("raw_rows", 3)
            for reason, (metric, limit) in stop_rules.items():
                if (
                    not pages[-1]["cut"]
                    and [page[metric] for page in pages[-limit:]] == [0] * limit
                ):
                    stop = {"stop_page": page_no, "reason": reason}
        return pages, stop

    @cached_property
    def walks(self):
        return [
            (run, feed, *self.walk(run, feed))
            for run in self.valid_runs()
            for feed in self.feeds_of(run)
        ]

    def collected(self, run, dataset, after_page=-1):
        feeds = [feed for feed in self.feeds_of(run) if feed["dataset"] == dataset]
        pages = [page for feed in feeds for page in self.walk(run, feed, after_page)[0]]
        included_pages = [
            page for page in pages if not (page["cut"] and self.stop_early)
        ]
        return [
            record
            for record in self.records(included_pages)
            if is_record_in_scope(record, run)
        ]

    def text_of(self, response):
        if response and response["kind"] == "board_detail":
            return P.board_detail(response["body"])["content_text"]
        return P.extract_article_text(response) if response else ""

    @cached_property
    def articles_export(self):
        rows = []
        for run in self.valid_runs("articles"):
            for row in add_row_numbers(
                deduplicate(self.collected(run, "articles"), "post_id")
            ):
                kinds = ("article_json", "article_html")
                text_by_kind = {
                    k: self.text_of(self.accepted(run["run_id"], k, row["post_id"]))
                    for k in kinds
                }
                source = next(filter(text_by_kind.get, kinds), None)
                rows.append(
                    row
                    | {
                        "tags": "",
                        "content_text": text_by_kind.get(source, ""),
                        "source": source,
                    }
                )
        return rows

    def social_export(self, dataset):
        exports = (
            deduplicate(self.collected(run, dataset), "post_id")
            for run in self.valid_runs("social")
        )
        return [row for export in exports for row in add_row_numbers(export)]

    @cached_property
    def questions_export(self):
        return self.social_export("questions")

    @cached_property
    def feed_posts_export(self):
        return self.social_export("feed_posts")

    @staticmethod
    def merged(row, response):
        detail = P.board_detail(response["body"]) if response else {}
        overrides = ("content_text", "tags")
        return row | {
            k: v for k, v in detail.items() if v and (k in overrides or not row[k])
        }

    def board_detail_of(self, row):
        return self.accepted(row["run_id"], "board_detail", row["document_srl"])

    def finish_board(self, run, rows):
        if not run["fetch_detail"]:
            return add_row_numbers(deduplicate(rows, "url"))
        unique_rows = deduplicate(
            [row for row in rows if row["document_srl"]], "document_srl"
        )
        return add_row_numbers(
            self.merged(row, self.board_detail_of(row)) for row in unique_rows
        )

    def fresh_boards(self, fetch_detail):
        runs = [
            run
            for run in self.valid_runs("board")
            if run["fetch_detail"] == fetch_detail
        ]
        return [
            row
            for run in runs
            for row in self.finish_board(run, self.collected(run, "board"))
        ]

    @cached_property
    def board_export(self):
        return self.fresh_boards(True)

    @cached_property
    def board_listing_export(self):
        return self.fresh_boards(False)

    @cached_property
    def checkpoint_audit(self):
        rows = sorted(
            self.table("crawl_checkpoints"),
            key=by("saved_at", "checkpoint_id"),
            reverse=True,
        )
        for row in rows:
            last_page, saved_records = (
                P.get_nested(P.load(row["payload"]), key)
                for key in ("last_page", "records")
            )
            row |= dict.fromkeys(("last_page", "records", "finished")) | {
                "chosen": False
            }
            row["usable"] = (
                type(last_page) is int
                and last_page >= 0
                and isinstance(saved_records, list)
            )
            if row["usable"]:
                row["saved"] = [
                    record for record in saved_records if isinstance(record, dict)
                ]
                finished_count = sum(
                    bool(P.string_or_empty(record.get("content_text")))
                    for record in row["saved"]
                )
                row |= {
                    "last_page": last_page,
                    "records": len(row["saved"]),
                    "finished": finished_count,
                }
        for row in deduplicate(
            [row for row in rows if row["usable"]], "run_id", "stage"
        ):
            row["chosen"] = True
        return rows

    def restarts(self, stage):
        runs = {run["run_id"]: run for run in self.valid_runs("board")}
        for checkpoint in self.checkpoint_audit:
            if (
                checkpoint["chosen"]
                and checkpoint["stage"] == stage
                and checkpoint["run_id"] in runs
            ):
                saved_records = [
                    {
                        name: P.string_or_empty(record.get(name))
                        for name in SAVED_FIELDS.split()
                    }
                    | {
                        "run_id": checkpoint["run_id"],
                        "crawled_at": _parse_utc_timestamp(record.get("crawled_at")),
                    }
                    for record in checkpoint["saved"]
                ]
                yield runs[checkpoint["run_id"]], checkpoint["last_page"], saved_records

    @cached_property
    def board_resumed_export(self):
        return [
            row
            for run, last_page, saved_records in self.restarts("list")
            for row in self.finish_board(
                run, saved_records + self.collected(run, "board", last_page)
            )
        ]

    @cached_property
    def board_resumed_details(self):
        rows = []
        for _, _, saved_records in self.restarts("detail"):
            for row in add_row_numbers(
                deduplicate(
                    [row for row in saved_records if row["document_srl"]],
                    "document_srl",
                )
            ):
                response = not row["content_text"] and self.board_detail_of(row)
                origin = (
                    "checkpoint"
                    if row["content_text"]
                    else "detail" if response else "pending"
                )
                rows.append(self.merged(row, response) | {"origin": origin})
        return rows

    @cached_property
    def export_all_runs(self):
        job_by_run = {
            run["run_id"]: "board_resumed_export" for run, _, _ in self.restarts("list")
        }
        job_by_run |= {
            run["run_id"]: "board_resumed_details"
            for run, _, _ in self.restarts("detail")
        }
        manifest = []
        for run in self.run_windows:
            for dataset in DATASETS_BY_CRAWLER.get(run["crawler"], []):
                is_listing_only = dataset == "board" and not run["fetch_detail"]
                job = job_by_run.get(
                    run["run_id"],
                    "board_listing_export" if is_listing_only else f"{dataset}_export",
                )
                rows = [
                    row for row in getattr(self, job) if row["run_id"] == run["run_id"]
                ]
                window_template = {
                    "range": "{start_date}_to_{end_date}_",
                    "year": "{only_year}_",
                }.get(run["mode"], "")
                export_name = f"{dataset}_{window_template.format(**run)}{run['started_at']:%Y%m%d_%H%M}"
                entry = {
                    "dataset": dataset,
                    "outcome": (
                        "invalid"
                        if run["mode"] == "invalid"
                        else "written" if rows else "empty"
                    ),
                    "export_name": export_name if rows else None,
                    "records": len(rows),
                    "with_content": sum(
                        bool(r.get("content_text") or r.get("description"))
                        for r in rows
                    ),
                    "rows": rows,
                }
                manifest.append(run | entry)
        return manifest

    @cached_property
    def unify_posts(self):
        board_rows = self.board_export + self.board_listing_export
        posts = []
        for row in (
            self.articles_export
            + board_rows
            + self.questions_export
            + self.feed_posts_export
        ):
            comment_columns = {
                "questions": "answer_count",
                "feed_posts": "comment_count",
            }
            counters = {
                "views": row.get("views") or row.get("view_count"),
                "likes": row.get("assent") or row.get("like_count"),
                "dislikes": row.get("dissent"),
                "comments": row[comment_columns.get(row["dataset"], "comments")],
            }
            post = {
                name: row.get(name) or None
                for name in ("post_id", "title", "author", "url", "category")
            }
            post |= {
                k: int(v) if re.fullmatch("[0-9]{1,18}", v or "") else None
                for k, v in counters.items()
            }
            post["content"] = row.get("content_text") or row.get("description") or None
            post["tags"] = [
                tag for tag in row.get("tags", "").split(", ") if tag
            ] or None
            posts.append(
                row
                | post
                | {"site": self.runs[row["run_id"]]["site"], "post_date": P.day_of(row)}
            )
        return posts


def _parse_utc_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
