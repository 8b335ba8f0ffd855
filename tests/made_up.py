"""Row builders for small test inputs. All sites and posts are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import count

from tests.support import at

NOON = at("2026-02-01T12:00")
JANUARY = date(2026, 1, 1)
EDGE_CASE_TEXTS = (
    '"',
    '""',
    "a\rb",
    "a\r\nb\n",
    "\n",
    " x\t",
    "\\",
    '\\"',
    "#1",
    ",",
    "\ufeff",
    "\x00a",
    "null",
    "",
    "가나",
)
_ID_COUNTER = count(1000)


def after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def response(kind, seconds=0, **fields):
    defaults = {
        "response_id": next(_ID_COUNTER),
        "run_id": 1,
        "site": "s",
        "url": "u",
        "attempt": 1,
    }
    return (
        defaults
        | {"kind": kind, "status": 200, "fetched_at": after_noon(seconds)}
        | fields
    )


def snapshot(post_id, seconds=0, **fields):
    defaults = {
        "snapshot_id": next(_ID_COUNTER),
        "site": "s",
        "dataset": "questions",
        "post_date": JANUARY,
    }
    return defaults | {"post_id": post_id, "crawled_at": after_noon(seconds)} | fields


def run(crawler, **fields):
    defaults = {
        "run_id": 1,
        "site": "s",
        "feed_id": 1,
        "started_at": NOON,
        "fetch_detail": False,
    }
    window = {"start_text": "2026-01-01", "end_text": "2026-01-31"}
    return defaults | window | {"crawler": crawler} | fields


def feed(dataset, first_page=1):
    defaults = {
        "feed_id": 1,
        "site": "s",
        "code": "c",
        "feed_rank": 1,
        "list_url_template": "{page}",
    }
    return defaults | {"dataset": dataset, "first_page": first_page, "streak_limit": 5}


def article_list_response(page, *ids, total=1, **fields):
    items = [{"id": n, "title": f"t{n}", "dateCreated": "2026-01-05"} for n in ids]
    body = json.dumps({"totalPages": total, "content": items})
    return response("article_list", feed_id=1, page=page, body=body, **fields)


def article_detail_response(item_id, text, **fields):
    body = json.dumps({"pageProps": {"article": {"content": text}}})
    return response("article_json", item_id=str(item_id), body=body, **fields)


def question_list_response(*titles, **fields):
    items = [
        {"id": n, "title": title, "createdat": "20260105"}
        for n, title in enumerate(titles, 1)
    ]
    body = json.dumps({"count": len(items), "results": items})
    return response("question_list", feed_id=1, page=1, body=body, **fields)


def checkpoint(run_id, seconds, *records, stage="list", cut=False):
    """Build a checkpoint row with `last_page` set to `seconds`; `cut` truncates its payload."""
    payload = json.dumps({"last_page": seconds, "records": records})
    metadata = {"checkpoint_id": next(_ID_COUNTER), "run_id": run_id, "stage": stage}
    return metadata | {
        "saved_at": after_noon(seconds),
        "payload": payload[:-1] if cut else payload,
    }
