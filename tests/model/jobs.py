"""Expected rows for the remaining crawl jobs. Each function is named after its job."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

from tests.model import payloads as P
from tests.model.crawl import (
    DATASET_BY_DETAIL_KIND,
    KIND_BY_DATASET,
    CrawlModel,
    by,
    final_outcome,
    deduplicate,
    group_rows,
    is_in_window,
    is_record_in_scope,
)
from tests.model.markup import parse_html

POST_KEY = ("site", "dataset", "post_id")
COLLECTED_OUTCOMES = ("no_id", "repeat", "kept")

# Sentinel for "no lower bound"; it is earlier than any window in the inputs.
EARLIEST_DATE = date(2020, 1, 1)


def article_records(m):
    return m.records(m.with_status_200("article_list"))


def board_records(m):
    return m.records(m.with_status_200("board_list"))


def question_records(m):
    return m.records(m.with_status_200("question_list"))


def feed_post_records(m):
    return m.records(m.with_status_200("post_list"))


def article_bodies(m):
    return [
        r | {"content_text": m.text_of(r)}
        for r in m.with_status_200("article_json", "article_html")
    ]


def board_details(m):
    return [
        r | P.board_detail(r["body"])
        for r in m.with_status_200("board_detail")
        if r["body"] is not None
    ]


board_detail_counters = board_details


def html_page_text(m):
    return [
        page | {"page_text": parse_html(page["html"]).text("\n")}
        for page in m.table("pages")
    ]


def listing_dates(m):
    records = m.records(m.with_status_200(*P.DATASET_BY_KIND))
    counts = Counter(
        (r["dataset"], r["date_text"], r["crawled_at"].year) for r in records
    )
    for (dataset, text, year), count in counts.items():
        yield dataset, text, year, count, P.loose_day(text), P.iso_day(
            text
        ), P.infer_year(text, year)


def build_ids(m):
    home_responses = [row for row in m.responses.values() if row["kind"] == "home"]
    for (run_id,), rows in group_rows(home_responses, "run_id").items():
        successful = [
            r
            for r in rows
            if r["attempt"] <= 4 and r["status"] == 200 and r["body"] is not None
        ]
        home = min(
            successful,
            key=by("attempt", "response_id"),
            default={"response_id": None, "body": ""},
        )
        matches = re.findall(r'"buildId"\s*:\s*"([^"]+)"', home["body"])
        yield run_id, home["response_id"], matches[0] if matches else None


def feed_page_counts(m):
    return [
        feed | {"run_id": run["run_id"], "page_count": m.page_count(run, feed)}
        for run in m.run_windows
        for feed in m.feeds_of(run)
    ]


def _build_page_urls(feed, count):
    pages = range(feed["first_page"], feed["first_page"] + count)
    return [
        (page, feed["list_url_template"].replace("{page}", str(page))) for page in pages
    ]


def page_frontier(m):
    for feed in feed_page_counts(m):
        for page, url in _build_page_urls(feed, feed["page_count"]):
            yield feed["run_id"], feed["feed_id"], page, url


def missing_pages(m):
    restarted_runs = {row["run_id"] for row in m.checkpoint_audit}
    for run, feed, _, stop in m.walks:
        count = (
            stop["stop_page"] - feed["first_page"] + 1
            if stop["reason"]
            else m.page_count(run, feed)
        )
        for page, url in _build_page_urls(feed, max(count, 1)):
            request = m.requests.get(
                (
                    run["run_id"],
                    KIND_BY_DATASET[feed["dataset"]],
                    feed["feed_id"],
                    page,
                ),
                {},
            )
            if request.get("outcome") != "ok" and run["run_id"] not in restarted_runs:
                yield run["run_id"], feed["feed_id"], page, url, request.get(
                    "outcome", "never_requested"
                )


def page_hits(m):
    return [page for _, _, pages, _ in m.walks for page in pages]


def listing_cutoffs(m):
    for run, feed, pages, stop in m.walks:
        retained_hits, dropped_hits = (
            [page["hits"] for page in pages if page["cut"] == is_cut]
            for is_cut in (False, True)
        )
        if pages:
            yield run["run_id"], feed["feed_id"], *stop.values(), len(
                retained_hits
            ), sum(retained_hits), len(dropped_hits), sum(dropped_hits)


def listing_item_fates(m):
    rows, seen_keys = [], set()
    for run, feed, pages, stop in m.walks:
        is_board = feed["dataset"] == "board"
        for page in pages:
            for pos, item in enumerate(m.items(page)):
                key = item and (
                    run["run_id"],
                    feed["dataset"],
                    item["url" if is_board else "post_id"],
                )
                reasons = {
                    "invalid": not item,
                    "undated": item and is_record_in_scope(item, run) is None,
                    "outside": item and not is_record_in_scope(item, run),
                    "after_stop": page["cut"],
                    "no_id": item
                    and is_board
                    and run["fetch_detail"]
                    and not item["post_id"],
                    "repeat": key in seen_keys,
                }
                outcome = next(filter(reasons.get, reasons), "kept")
                if outcome == "kept":
                    seen_keys.add(key)
                item_fields = {
                    "pos": pos,
                    "post_id": item and item["post_id"],
                    "fate": outcome,
                    "site": run["site"],
                }
                rows.append(page | stop | item_fields | {"dataset": feed["dataset"]})
    return rows


def record_counts(m):
    page_counts = Counter(map(by("run_id", "feed_id"), page_hits(m)))
    items = listing_item_fates(m)
    items_by_feed = group_rows(items, "run_id", "feed_id")
    retained_counts = Counter(
        (item["run_id"], item["dataset"]) for item in items if item["fate"] == "kept"
    )
    for feed in feed_page_counts(m):
        key = feed["run_id"], feed["feed_id"]
        outcomes = Counter(item["fate"] for item in items_by_feed[key])
        counts = (
            page_counts[key],
            outcomes.total(),
            sum(outcomes[outcome] for outcome in COLLECTED_OUTCOMES),
            outcomes["kept"],
        )
        yield *key, feed["dataset"], *counts, retained_counts[
            feed["run_id"], feed["dataset"]
        ]


def cutoff_loss(m):
    items = [item for item in listing_item_fates(m) if item["post_id"]]
    retained_by_post = group_rows(
        [item for item in items if item["fate"] == "kept"], *POST_KEY
    )
    for item in deduplicate(
        [item for item in items if item["fate"] == "after_stop"], "run_id", *POST_KEY
    ):
        run_ids = {row["run_id"] for row in retained_by_post[by(*POST_KEY)(item)]}
        if item["run_id"] not in run_ids:
            yield item | {"kept_elsewhere": bool(run_ids)}


def detail_frontier(m):
    build_id_by_run = {run_id: build_id for run_id, _, build_id in build_ids(m)}
    yield from (row | {"tier": 1} for row in m.board_export)
    for row in m.articles_export:
        yield row | {"tier": 2}
        site, build_id = m.runs[row["run_id"]]["site"], build_id_by_run.get(
            row["run_id"]
        )
        if build_id:
            yield row | {
                "tier": 1,
                "url": f"https://{site}/_next/data/{build_id}/articles/{row['post_id']}.json",
            }


def detail_refetch_queue(m):
    for export, kind in (
        (m.articles_export, "article_html"),
        (m.board_export, "board_detail"),
    ):
        sorted_rows = sorted(export, key=by("crawled_at", "run_id"))
        content_run_by_url = {
            row["url"]: row["run_id"] for row in sorted_rows if row["content_text"]
        }
        for row in export:
            outcome = m.requests.get((row["run_id"], kind, row["post_id"]), {}).get(
                "outcome"
            )
            reason = {"ok": "no_text", None: "never_requested"}.get(outcome, outcome)
            if not row["content_text"]:
                yield row | {
                    "reason": reason,
                    "donor_run_id": content_run_by_url.get(row["url"]),
                }


def _snapshots(m):
    return group_rows(
        sorted(m.table("post_snapshots"), key=by("crawled_at", "snapshot_id")),
        *POST_KEY,
    )


def changed_post_frontier(m):
    snapshots = _snapshots(m)
    for post in m.unify_posts:
        history = [
            s
            for s in snapshots[by(*POST_KEY)(post)]
            if s["crawled_at"] <= post["crawled_at"]
        ]
        previous = history[-1] if history else {}
        reasons = {
            "new": not previous,
            "no_content": not previous.get("content"),
            "title": previous.get("title") != post["title"],
            "comments": (previous.get("comments") or 0) != (post["comments"] or 0),
        }
        if (
            post["dataset"] in ("articles", "board")
            and post["post_id"]
            and any(reasons.values())
        ):
            yield post | {
                "snapshot_id": previous.get("snapshot_id"),
                "reason": next(filter(reasons.get, reasons)),
            }


def upsert_posts(m):
    target = {key: rows[-1] | {"action": "kept"} for key, rows in _snapshots(m).items()}
    for key, rows in group_rows(
        [post for post in m.unify_posts if post["post_id"]], *POST_KEY
    ).items():
        incoming, existing = max(
            rows, key=by("crawled_at", "run_id", "row_no")
        ), target.get(key)
        if not existing:
            target[key] = incoming | {"action": "inserted"}
        elif incoming["crawled_at"] > existing["crawled_at"]:
            preserved = {
                name: existing[name]
                for name in ("content", "tags")
                if incoming[name] is None
            }
            target[key] = incoming | preserved | {"action": "updated"}
    return target.values()


def backfill_posts(m):
    text_by_post = {}
    for response in m.all_accepted("article_html") + m.all_accepted(
        "article_json", "board_detail"
    ):
        if text := m.text_of(response):
            text_by_post[
                response["site"],
                DATASET_BY_DETAIL_KIND[response["kind"]],
                response["item_id"],
            ] = text
    records = [
        record
        for record in m.records(m.all_accepted(*P.DATASET_BY_KIND))
        if record["post_id"]
    ]
    for key, rows in group_rows(records, *POST_KEY).items():
        content = next(
            (row["description"] for row in rows[::-1] if row.get("description")),
            text_by_post.get(key),
        )
        crawl_stats = (
            rows[0]["crawled_at"],
            rows[-1]["crawled_at"],
            len(group_rows(rows, "run_id")),
        )
        yield *key, rows[-1]["title"], rows[-1]["date_text"], content, *crawl_stats


def compact_responses(m):
    for rows in group_rows(m.all_accepted(), "url").values():
        yield rows[-1] | {
            "body_bytes": len(rows[-1]["body"].encode()),
            "copies": len(rows),
            "versions": len(group_rows(rows, "body")),
            "first_fetched_at": rows[0]["fetched_at"],
        }


def category_coverage(m):
    articles = [
        {
            "category": rows[-1]["category"],
            "body": any(row["content_text"] for row in rows),
        }
        for rows in group_rows(
            sorted(m.articles_export, key=by("crawled_at", "run_id")), "url"
        ).values()
    ]
    for (category,), rows in group_rows(articles, "category").items():
        with_body = sum(row["body"] for row in rows)
        yield category, len(rows), with_body, with_body / len(rows)


def needless_details(m):
    exported_keys = set(
        map(by("run_id", "dataset", "post_id"), m.articles_export + m.board_export)
    )
    details = [
        row for row in m.responses.values() if row["kind"] in DATASET_BY_DETAIL_KIND
    ]
    for (run_id, kind), rows in group_rows(details, "run_id", "kind").items():
        unused = [
            r
            for r in rows
            if (run_id, DATASET_BY_DETAIL_KIND[kind], r["item_id"]) not in exported_keys
        ]
        sizes = [
            sum(len((r["body"] or "").encode()) for r in group)
            for group in (rows, unused)
        ]
        yield run_id, kind, len(rows), sizes[0], len(unused), sizes[1]


def article_tier_report(m):
    build_id_by_run = {run_id: build_id for run_id, _, build_id in build_ids(m)}
    for (run_id,), rows in group_rows(m.articles_export, "run_id").items():
        sources = Counter(row["source"] for row in rows)
        fallback_ids = [
            row["post_id"] for row in rows if row["source"] == "article_html"
        ]
        final_responses = [
            m.requests.get((run_id, "article_json", post_id), {}).get("final")
            for post_id in fallback_ids
        ]
        stale_times = [
            r["fetched_at"] for r in final_responses if r and r["status"] == 404
        ]
        counts = (
            len(rows),
            sources["article_json"],
            sources["article_html"],
            sources[None],
        )
        yield run_id, build_id_by_run.get(run_id), *counts, len(stale_times), min(
            stale_times, default=None
        )


def crossposted_articles(m):
    records = [
        r for r in m.records(m.all_accepted("article_list")) if r["feed_id"] in m.feeds
    ]
    for key, rows in group_rows(records, "site", "post_id").items():
        feed_ids = {row["feed_id"] for row in rows}
        feeds = [feed for feed in m.feeds.values() if feed["feed_id"] in feed_ids]
        if len(feeds) > 1:
            yield *key, len(feeds), [feed["code"] for feed in feeds], feeds[0][
                "feed_id"
            ], len(rows)


def listing_detail_conflicts(m):
    records = sorted(
        m.records(m.all_accepted("board_list")), key=by("feed_id", "page", "pos")
    )
    matched = [
        r
        for r in deduplicate(records, "run_id", "post_id")
        if r["post_id"] and m.board_detail_of(r)
    ]
    for (site,), rows in group_rows(matched, "site").items():
        details = [P.board_detail(m.board_detail_of(row)["body"]) for row in rows]
        for name in ("category", "date", "views", "comments"):
            counts = Counter(
                (bool(r[name]), bool(d[name]), r[name] == d[name])
                for r, d in zip(rows, details)
            )
            yield site, name, counts[1, 1, 1], counts[1, 1, 0], counts[1, 0, 0], counts[
                0, 1, 0
            ], counts[0, 0, 1]


def run_diff(m):
    exports = group_rows([post for post in m.unify_posts if post["post_id"]], "run_id")
    sorted_runs = sorted(m.valid_runs(), key=by("started_at", "run_id"))
    for runs in group_rows(sorted_runs, "site", "crawler", "feed_id").values():
        for pair in pairwise(runs):
            posts_in_overlap = (
                [
                    p
                    for p in exports[(run["run_id"],)]
                    if all(is_in_window(p["post_date"], r) for r in pair)
                ]
                for run in pair
            )
            old, new = (
                group_rows(posts, "dataset", "post_id") for posts in posts_in_overlap
            )
            for key in old.keys() | new.keys():
                change = (
                    "added" if key not in old else "removed" if key not in new else None
                )
                if not change:
                    contents = {old[key][0]["content"], new[key][0]["content"]} - {None}
                    change = (
                        old[key][0]["title"] != new[key][0]["title"]
                        or len(contents) > 1
                    ) and "changed"
                if change:
                    yield pair[1]["run_id"], *key, pair[0]["run_id"], change


def listing_order_audit(m):
    pages = sorted(m.all_accepted(*P.DATASET_BY_KIND), key=by("page"))
    for feed_pages in group_rows(pages, "run_id", "kind", "feed_id").values():
        previous_page = previous_max_date = None
        for page in feed_pages:
            if days := list(filter(None, map(P.day_of, m.records([page])))):
                out_of_order = (
                    sum(day > previous_max_date for day in days)
                    if previous_max_date
                    else 0
                )
                page_key = by("response_id", "run_id", "feed_id", "page")(page)
                yield *page_key, len(days), max(days), min(
                    days
                ), previous_page, out_of_order
                previous_page, previous_max_date = page["page"], max(days)


def expired_logins(m):
    auth_failures = [
        request["final"]
        for request in m.resolve_responses
        if request["outcome"] == "auth_failed"
    ]
    for first_failure in deduplicate(
        sorted(auth_failures, key=by("fetched_at", "response_id")), "run_id"
    ):
        run = m.runs.get(first_failure["run_id"], {})
        if run.get("crawler") == "social":
            pages = [
                p
                for p in m.all_accepted("question_list", "post_list")
                if p["run_id"] == run["run_id"]
            ]
            pages_before = sum(
                page["fetched_at"] < first_failure["fetched_at"] for page in pages
            )
            declared_pages = sum(m.page_count(run, feed) for feed in m.feeds_of(run))
            yield *by("run_id", "fetched_at", "feed_id", "page")(
                first_failure
            ), pages_before, declared_pages


def payload_field_profile(m):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    for kind in ("article_list", "question_list", "post_list"):
        items = [
            (r, item)
            for r in m.with_status_200(kind)
            for item in P.extract_raw_items(r)
            if type(item) is dict
        ]
        fields = [
            r | {"name": k, "type": json_types.get(type(v), "number")}
            for r, item in items
            for k, v in item.items()
        ]
        for key, rows in group_rows(fields, "name", "type").items():
            fetch_times = [row["fetched_at"] for row in rows]
            yield kind, *key, len(rows), len(rows) / len(items), len(
                group_rows(rows, "site")
            ), min(fetch_times), max(fetch_times)


def unchanged_refetches(m):
    for key, rows in group_rows(
        m.all_accepted(*DATASET_BY_DETAIL_KIND), "site", "kind"
    ).items():
        pairs = [
            pair
            for fetches in group_rows(rows, "item_id").values()
            for pair in pairwise(fetches)
        ]
        unchanged_sizes = [
            len(new["body"].encode())
            for old, new in pairs
            if "" != m.text_of(new) == m.text_of(old)
        ]
        yield *key, len(rows), len(pairs), len(unchanged_sizes), sum(unchanged_sizes)


def layout_change_alerts(m):
    for key, rows in group_rows(
        m.all_accepted(*DATASET_BY_DETAIL_KIND), "site", "kind"
    ).items():
        blank_flags = [(row["fetched_at"].date(), not m.text_of(row)) for row in rows]
        for fetch_date in {day for day, _ in blank_flags}:
            current = [is_blank for day, is_blank in blank_flags if day == fetch_date]
            history = [is_blank for day, is_blank in blank_flags if day < fetch_date]
            blank_rate = sum(current) / len(current)
            baseline = sum(history) / len(history) if history else None
            alert = len(current) >= 10 and blank_rate >= 0.5 and (baseline or 0) < 0.25
            yield *key, fetch_date, len(current), sum(
                current
            ), blank_rate, baseline, alert


def stream_request_outcomes(m):
    return m.resolve_responses


def stream_listing_records(m):
    runs = {run["run_id"]: run for run in m.valid_runs()}
    records = m.records(m.with_status_200(*P.DATASET_BY_KIND))
    return [
        r
        for r in records
        if r["run_id"] in runs and is_record_in_scope(r, runs[r["run_id"]])
    ]


def stream_board_enrichment(m):
    details = group_rows(
        [r for r in m.with_status_200("board_detail") if r["body"] is not None],
        "run_id",
        "item_id",
    )
    for row in board_records(m):
        for detail in details[row["run_id"], row["post_id"]] if row["post_id"] else ():
            if (
                timedelta()
                <= detail["fetched_at"] - row["crawled_at"]
                <= timedelta(hours=1)
            ):
                response_ids = {
                    "listing_response_id": row["response_id"],
                    "detail_response_id": detail["response_id"],
                }
                yield m.merged(row, detail) | response_ids


def window_coverage_gaps(m):
    windows_by_feed = defaultdict(list)
    for run in m.valid_runs():
        end = min(run["end_date"] or date.max, run["started_at"].date())
        days = range(
            (run["start_date"] or EARLIEST_DATE).toordinal(), end.toordinal() + 1
        )
        for feed in m.feeds_of(run) if days else ():
            windows_by_feed[feed["feed_id"]].append(days)
    for feed_id, windows in windows_by_feed.items():
        covered = set().union(*windows)
        for is_covered, interval in groupby(
            range(min(covered), max(covered) + 1), covered.__contains__
        ):
            interval = list(interval)
            start = date.fromordinal(interval[0])
            end = date.fromordinal(interval[-1])
            run_count = sum(days[0] in interval for days in windows)
            yield feed_id, (
                None if start == EARLIEST_DATE else start
            ), end, is_covered, run_count


def export_whole_windows(m):
    return CrawlModel(m.data_dir, stop_early=False).export_all_runs


def streak_limit_advice(m):
    stats_by_feed = defaultdict(list)
    for _, feed, pages, _ in m.walks:
        empty_marker = "_" if feed["dataset"] == "board" else "."
        markers = "".join(
            "x" if p["hits"] else "." if p["raw_rows"] else empty_marker for p in pages
        )
        reachable, _, unreachable = markers.partition("___")
        if "x" in markers:
            required_limit = max(map(len, re.findall("[._]*x", reachable)), default=0)
            stats_by_feed[feed["feed_id"]].append((required_limit, "x" in unreachable))
    for feed_id, run_stats in stats_by_feed.items():
        limit, (required_limits, unreachable_flags) = m.feeds[feed_id][
            "streak_limit"
        ], zip(*run_stats)
        truncated_runs = sum(
            required_limit > limit for required_limit in required_limits
        )
        yield feed_id, limit, max(required_limits) or None, len(
            required_limits
        ), truncated_runs, sum(unreachable_flags)


def undated_post_recovery(m):
    units = {
        "분 전": timedelta(minutes=1),
        "시간 전": timedelta(hours=1),
        "일 전": timedelta(days=1),
    }
    for item in listing_item_fates(m):
        if item["fate"] != "undated":
            continue
        text, local_time = m.items(item)[item["pos"]]["date_text"], item[
            "fetched_at"
        ] + timedelta(hours=9)
        offsets = [
            int(amount) * units[unit]
            for amount, unit in re.findall(f"([0-9]+)({'|'.join(units)})", text)
        ]
        date_by_rule = {
            "unpadded": P.parse_date(r"(20\d\d)[-./](\d+)[-./](\d+)", text),
            "compact": P.iso_day(text),
            "relative": (
                (local_time - offsets[0]).date()
                if offsets
                else re.search("방금|오늘", text) and local_time.date()
            ),
        }
        rule = next(filter(date_by_rule.get, date_by_rule), None)
        if rule and is_in_window(date_by_rule[rule], m.runs[item["run_id"]]):
            yield item | {
                "date_text": text,
                "rule": rule,
                "post_date": date_by_rule[rule],
            }


def retry_yield(m):
    request_counts = Counter()
    for request in m.requests.values():
        results = [
            (final_outcome(row | {"attempt": 1}), row) for row in request["history"]
        ]
        outcome, row = next((result for result in results if result[0]), (None, None))
        success_key = (
            (row["attempt"], row is request["final"])
            if outcome == "ok"
            else (None, None)
        )
        request_counts[request["kind"], *success_key] += 1
    return [
        (kind, attempt, count, in_budget)
        for (kind, attempt, in_budget), count in request_counts.items()
    ]


def publish_current_posts(m):
    details = [
        row for row in m.responses.values() if row["kind"] in DATASET_BY_DETAIL_KIND
    ]
    with_dataset = [
        row | {"dataset": DATASET_BY_DETAIL_KIND[row["kind"]]} for row in details
    ]
    details_by_post = group_rows(with_dataset, "site", "dataset", "item_id")
    for post in upsert_posts(m):
        rows = details_by_post[by(*POST_KEY)(post)]
        last_seen_at = max(
            [post["crawled_at"], *(r["fetched_at"] for r in rows if r["status"] == 200)]
        )
        not_found = [
            r for r in rows if r["status"] == 404 and r["kind"] != "article_json"
        ]
        day = str(post["post_date"])
        if day.startswith("2026-01-") and all(
            row["fetched_at"] <= last_seen_at for row in not_found
        ):
            yield {name: value or "" for name, value in post.items()} | {"date": day}
