"""Generate a small capture of mostly edge cases. All sites, people and texts are synthetic.

Values are sampled from pools of edge cases so that their combinations are tested as well.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, timedelta

from tests.support import at

ABSENT = object()
SITES = ["a.example.org", "b.example.org:8080"]
TEXTS = [
    "연봉 질문",
    " padded\u3000",
    "",
    " ",
    'say "hi", ok',
    "a\r\nb",
    "x\\y",
    "🙂",
    "a &amp; <b>",
    None,
    7,
    ABSENT,
]
COUNTS = [0, 3, 1200, -4, "0", " 7 ", "1,234", "", None, False, ABSENT]
NUMBERS = [*COUNTS, 3.9, -0.5, True, [1], {"n": 1}, 12345678901234567890123]
IN_WINDOW_DATES = [
    "2026-01-15T09:30:00+09:00",
    "2026.01.10",
    "작성 2026/01/20",
    " 2026-01-12 ",
    "20260115",
]
OUT_OF_WINDOW_DATES = [
    "2025-12-31",
    "2026-02-30",
    "2026-1-5",
    "1999.12.31",
    "3분 전",
    "어제",
    "",
    "２０２６-01-15",
]
AUTHORS = [
    *(
        {"name": " 김 ", "headline": "백엔드"},
        {"name": 5},
        {"name": None},
        [],
        3,
        None,
        ABSENT,
    ),
    *(
        '{"name": "lee", "headline": null}',
        '{"name": "cut',
        '{"name": "x"} y',
        "123",
        "123 kim",
        " 박 ",
        "null",
        "",
    ),
]
CONTENTS = [
    *(
        "<p>a <b>b</b></p>",
        "a &amp; b",
        "<p></p>",
        " ",
        "x < y > z",
        "<i>&nbsp;</i>&copy 2026",
        None,
        5,
    ),
    *({"value": " ", "text": "b"}, {"html": "<p>c</p>"}, {"value": 7}, {}, []),
    [
        "a",
        {"value": " ", "text": "b"},
        {"value": 0, "html": "<b>c</b>"},
        {"value": [], "body": "d"},
        7,
        ["e"],
    ],
]
MALFORMED_BODIES = [
    "",
    "<html>점검 중</html>",
    '{"content": [',
    "[]",
    "null",
    '{"count": 3} trailing',
    "{},{}",
]
BODIES = [
    '<div class="xe_content"><p>첫 줄<script>x("</div>")</script>'
    '<div class="ads"><a class="tag">광고</a></div>둘째</div>',
    '<DIV CLASS="doc xe_content">a<span class="ads">b</span>c<img alt="1 > 0"><br/>d &lt; e</DIV>',
    '<div class="xe_content_v2">other layout</div>',
    '<div class="xe_content"><!-- <p>old</p> --></span><p>unclosed <b>text',
]
COUNTER_SPANS = [
    *(
        "<span>조회 수 <b>1,300</b></span>",
        "<span>추천 수 <b>0</b></span>",
        "<span>비추천 <b>2</b></span>",
    ),
    *(
        "<span>댓글 <b>4</b></span>",
        "<span>\n조회 <b>9</b></span>",
        "<span>추천</span>",
        "<span><i>댓글</i><b>8</b></span>",
    ),
]
WINDOWS = [
    *[("2026-01-10", "2026-01-20"), ("2026.01.12", " 2026/01/31 ")] * 5,
    *(
        ("2026-01-20", "2026-01-10"),
        ("20260110", ""),
        (None, None),
        ("2025-11-01", "2025-12-31"),
        ("2026-02-30", "어제"),
    ),
]
RETRY_AFTER_VALUES = ("1", " 2.5\u3000", "0", "9" * 30, "", "-1", "1.", "soon", None)


class MessyCapture:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.clock = at("2026-01-31T23:30:00")
        self.responses = []
        self.runs = []
        self.feeds = []
        self.checkpoints = []
        for site in SITES:
            for dataset in (
                "articles",
                "articles",
                "articles",
                "board",
                "questions",
                "feed_posts",
            ):
                self._add_feed(site, dataset)
        for crawler in ["articles", "board", "board", "social"] * 16 + ["unknown"]:
            self._add_run(crawler)

    def tables(self):
        duplicates = (
            self.random.choices(self.responses, k=40) + self.responses[5:6] * 300
        )
        return {
            "responses": self._shuffled(self.responses + duplicates),
            "retry_headers": [
                {
                    "response_id": row["response_id"],
                    "retry_after": RETRY_AFTER_VALUES[response_id % 9],
                }
                for row in self.responses + duplicates
                if (response_id := row["response_id"]) % 10
            ],
            "crawl_runs": self.runs[1:],
            "feeds": self.feeds,
            "crawl_checkpoints": self.checkpoints,
            "csv_exports": self._csv_files(),
            "post_snapshots": self._snapshots(),
            "pages": [
                {"page_id": n, "html": html}
                for n, html in enumerate([*BODIES, *MALFORMED_BODIES, None])
            ],
        }

    def _chance(self, probability):
        return self.random.random() < probability

    def _shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def _some(self, pool, max_size):
        return self.random.choices(pool, k=self.random.randint(0, max_size))

    def _object(self, **pools):
        sampled = {key: self.pick(pool) for key, pool in pools.items()}
        return {key: value for key, value in sampled.items() if value is not ABSENT}

    def _add_feed(self, site, dataset):
        feed_id = len(self.feeds) + 1
        self.feeds.append(
            {
                "feed_id": feed_id,
                "site": site,
                "dataset": dataset,
                "code": f"code{feed_id}",
                "feed_rank": self.pick([0, 1]),
                "first_page": 0 if dataset == "articles" else 1,
                "list_url_template": f"https://{site}/{feed_id}?page={{page}}&x=$1%s{{page}}",
                "streak_limit": self.pick([2, 3, 4]),
            }
        )

    def _add_run(self, crawler):
        site, (start, end) = self.pick(SITES), self.pick(WINDOWS)
        datasets = {"social": ["questions", "feed_posts"]}.get(crawler, [crawler])
        feeds = [
            feed
            for feed in self.feeds
            if feed["site"] == site and feed["dataset"] in datasets
        ]
        run = {
            "run_id": len(self.runs) + 1,
            "site": site,
            "crawler": crawler,
            "feed_id": (
                self.pick([feeds[0]["feed_id"]] * 12 + [1, None])
                if crawler == "board"
                else None
            ),
            "started_at": self.clock - timedelta(days=self.pick([0, 0, 0, 15, 40])),
            "start_text": start,
            "end_text": end,
            "only_year": self.pick([None, None, None, 2026]),
            "max_pages": self.pick([None, None, 0, -1, 4, 9000]),
            "fetch_detail": self._chance(0.6),
        }
        self.runs.append(run)
        for feed in feeds:
            self._fetch_feed(run, feed)
        if crawler == "articles":
            self._fetch(
                run,
                "home",
                lambda: self.pick(['"buildId":"","buildId" :\n"b1"', '"buildid":"x"']),
            )
            for post_id in self._some(range(12), 14):
                self._fetch(
                    run, "article_json", self._article_json, item_id=str(post_id)
                )
                self._fetch(
                    run, "article_html", self._article_html, item_id=str(post_id)
                )
        if crawler == "board":
            for post_id in self._some(range(12), 14):
                self._fetch(
                    run, "board_detail", self._board_detail, item_id=str(post_id)
                )
        for _ in range(self.pick([0, 0, 0, 3, 5])):
            self._save_checkpoint(run)
        self._fetch(run, self.pick(["robots", "Home"]), lambda: "User-agent: *")

    def _fetch_feed(self, run, feed):
        kind_by_dataset = {
            "articles": "article_list",
            "board": "board_list",
            "questions": "question_list",
        }
        kind = kind_by_dataset.get(feed["dataset"], "post_list")
        render = self._board_list if kind == "board_list" else self._json_list
        for page in [*range(9), 4094, 4095, 4096, 4097, 8192]:
            feed_id = self.pick([feed["feed_id"]] * 25 + [99, 4, None])
            self._fetch(
                run,
                kind,
                render,
                feed_id=feed_id,
                page=page if self._chance(0.95) else None,
            )

    def _fetch(self, run, kind, render, **request):
        for attempt in self.pick(
            [[1], [1], [1], [1], [1, 2], [2, 1], [1, 1], [1, 2, 3, 4, 5], [5], []]
        ):
            status = self.pick([200] * 24 + [None, 401, 403, 404, 404, 408, 429, 503])
            if len(self.responses) % 90 < 5:
                status = self.pick([None, 429, 500])
            body = (
                render() if self._chance(0.9) else self.pick([*MALFORMED_BODIES, None])
            )
            self.clock += timedelta(
                microseconds=self.pick(
                    [0, 0, 1, 10_000, 250_000, 999_999] * 9 + [10**9]
                )
            )
            response = {
                "response_id": len(self.responses) + 1,
                "run_id": run["run_id"],
                "site": run["site"] if self._chance(0.95) else "mirror.example.org",
                "kind": kind,
                "url": f"https://{run['site']}/{kind}/{'/'.join(map(str, request.values()))}",
                "attempt": attempt,
                "status": status,
                "body": body,
                "fetched_at": self.clock,
            }
            extra_key_fields = (
                {"feed_id": 1, "page": 1, "item_id": "1"} if self._chance(0.1) else {}
            )
            self.responses.append(response | extra_key_fields | request)

    def _dates(self):
        return self.pick(
            [
                IN_WINDOW_DATES * 3 + OUT_OF_WINDOW_DATES,
                IN_WINDOW_DATES,
                OUT_OF_WINDOW_DATES,
            ]
        )

    def _json_list(self):
        dates = [*self._dates(), None]
        ids = [
            *range(12),
            " 3 ",
            "7",
            5.0,
            -1,
            "ad-1",
            "",
            "１",
            None,
            True,
            12345678901234567890123,
        ]

        def make_article():
            return self._object(
                id=ids,
                title=TEXTS,
                dateCreated=dates,
                category=[
                    {"defaultLabel": "질문 "},
                    {"defaultLabel": "질문"},
                    {"defaultLabel": 4},
                    "자유",
                    None,
                ],
                displayAuthor=[{"nickname": " kim"}, {}, "lee", ABSENT],
                **dict.fromkeys(
                    ["viewCount", "assentCount", "dissentCount", "noteCount"], COUNTS
                ),
            )

        def make_post():
            return self._object(
                id=ids,
                createdat=dates,
                author=AUTHORS,
                descriptionhtml=CONTENTS,
                **dict.fromkeys(
                    ["title", "description", "author_name", "author_headline"], TEXTS
                ),
                **{
                    f"{name}_count": NUMBERS
                    for name in ("answer", "comment", "like", "view", "save")
                },
            )

        def make_items_pool(make_item):
            items = [
                make_item() if self._chance(0.9) else self.pick([None, "ad", [1]])
                for _ in range(4)
            ]
            return [items] * 8 + [[], None, {"id": 1}]

        page = self._object(
            totalPages=[*[6, 9, "7", 5.9, 4200] * 4, 0, -2, True, "many", ABSENT],
            count=[*[21, 36, 17.5, 16_500] * 4, 0, -3, "40", None],
            content=make_items_pool(make_article),
            results=make_items_pool(make_post),
        )
        text = json.dumps(page, ensure_ascii=self._chance(0.5))
        return self.pick([text] * 8 + [f" {text}\n", '{"count": 1, ' + text[1:]])

    def _board_list(self):
        dates = self._dates()
        rows = "".join(
            self._board_row(dates) for _ in range(self.pick([0, 0, 3, 5, 5]))
        )
        pagination_links = "".join(
            f'<a href="?x=1&amp;page={n}&page=2">' + "끝</a>"
            for n in self._some([7, 8, 4999, 5000], 2)
        )
        return (
            '<!-- <a href="?page=3"> --><table><tr><td>head</td></tr>'
            f"<tbody>{rows}</tbody></table>{pagination_links}"
        )

    def _board_row(self, dates):
        post_id = self.random.randrange(12)
        link_attrs = self.pick(
            [f'href="/xe/index.php?mid=x&amp;document_srl={post_id}"'] * 4
            + [
                f"href='/free/{post_id}' data-viewer='?document_srl={post_id}'",
                f"href=/free/{post_id % 3}",
            ]
            + ['href="https://other.example.org/1"', 'name="x"']
        )
        title = self.pick(
            ["연봉 질문", " a <b>b</b> ", "Q&amp;A, &quot;x&quot;", "🙂🙂", "🙂", ""]
        )
        link = f'<a {self.pick(["", "class=hx", "class=\'hx replyNum\'"])} {link_attrs}>{title}</a>'
        replies = self.pick(["", '<a class="replyNum">[1,2]</a>'])
        time = self.pick(["09:30", " 09:30 ", "9:30", ""])
        row_class = self.pick([""] * 9 + ["Notice", "bg1 notice", "subheader"])
        cells = [
            self.pick(['<td class="cate"><span>질문</span></td>', ""]),
            f'<TD CLASS="new title">{"".join(self._shuffled([link, replies]))}</TD>',
            f'<td class="time" title="{time}">{self.pick(dates)}</td>',
            self.pick(
                [
                    '<td class="m_no">1.2k</td><td class="m_no">5</td>',
                    '<td class="m_no">0</td>',
                    "",
                ]
            ),
        ]
        return f'<tr class="{row_class}">{"".join(cells)}</tr>'

    def _article_json(self):
        def make_container():
            keys = ["content", "contentText", "contentHtml", "contentHTML", "mdxSource"]
            return self._object(**dict.fromkeys(self._some(keys, 3), CONTENTS))

        def make_page_props():
            return {
                name: make_container()
                for name in self._some(["result", "data", "post", "initialData"], 3)
            }

        page_props_pool = [
            make_page_props(),
            make_page_props(),
            make_page_props(),
            {},
            None,
            "text",
            ABSENT,
        ]
        return json.dumps(
            self._object(
                pageProps=page_props_pool, props=[{"pageProps": make_page_props()}, 3]
            )
        )

    def _article_html(self):
        attributes = [
            'id="__NEXT_DATA__"',
            "type='a>b' ID='__NEXT_DATA__' async",
            "id=__NEXT_DATA__",
        ]
        non_matching_scripts = (
            '<!-- <script id="__NEXT_DATA__">{}</script> -->'
            '<script data-id="__NEXT_DATA__">1</script>'
        )
        data = self._article_json().replace("</", "<\\/")
        return f"{non_matching_scripts}<script {self.pick(attributes)}>{data}</SCRIPT><p>after</p>"

    def _board_detail(self):
        tags = "".join(
            f'<a class="tag">{tag}</a>'
            for tag in self._some(["#연봉", "##b", "#", " ", "a, b"], 4)
        )
        votes = "".join(f"<a><b>♥ {n}</b></a>" for n in self._some([9, 8, ""], 3))
        counters = "".join(self._some(COUNTER_SPANS, 5))
        tag_class = self.pick(["tag_list", "tags", "foot"])
        parts = [
            self.pick(
                [
                    '<strong class="cate fl">상담</strong>',
                    '<strong class="cate">질문</strong>',
                    "",
                ]
            ),
            self.pick(
                [
                    '<span class="date">no</span><span class="m_no date">2026.01.10 09:30</span>',
                    "",
                ]
            ),
            f'<div class="btm_area"><div class="side fr">{counters}</div></div>',
            f'<div class="rd_vote">{votes}</div><div class="{tag_class}">{tags}</div>',
            self.pick(BODIES),
        ]
        return "".join(parts)

    def _save_checkpoint(self, run):
        timestamps = [
            "2026-01-05T11:19:52.004228",
            "2026-01-05 11:19",
            "2026-01-05T11:19:52+09:00",
            "2026-01-05",
        ]
        records = [
            self._object(
                document_srl=[*map(str, range(12)), "", 3, ABSENT],
                url=[
                    f"https://{run['site']}/free/1",
                    "https://other.example.org/1",
                    "",
                    None,
                ],
                crawled_at=[*timestamps, "2026-13-01T00:00:00", "now", 5],
                **dict.fromkeys(
                    ["title", "category", "date", "tags", "content_text"], TEXTS
                ),
                **dict.fromkeys(["views", "assent", "dissent", "comments"], COUNTS),
            )
            for _ in range(6)
        ]
        state = self._object(
            last_page=[0, 2, 2, 3, 3, -1, 2.0, "2"],
            records=[[*records, None, "x"]] * 5 + [[], {}],
        )
        payload = json.dumps(state)
        self.checkpoints.append(
            {
                "checkpoint_id": len(self.checkpoints) + 1,
                "run_id": run["run_id"],
                "stage": self.pick(["list", "list", "detail", "detail", "other"]),
                "saved_at": self.clock + timedelta(seconds=self.pick([0, 1])),
                "payload": self.pick(
                    [payload] * 6 + [payload[:-9], payload + "}", "", None]
                ),
            }
        )

    def _csv_files(self):
        headers = [
            "title,url,author,created_at,views,content_text",
            "content_text,date,url,title",
            "id,title,description,view_count,created_at",
            "save_count,id,author",
            "note,total",
        ]
        file_names = [
            *(
                "articles_2026-01-11_to_2026-01-16_20260201_0930.csv",
                "board_2025_20260202_2359.csv",
            ),
            *(
                "questions_20260201_0930.csv",
                "board_2026-02-30_to_2026-03-01_20260201_0930.csv",
            ),
            *(
                "feed_posts_20260201_2460.csv",
                "Board_2026_20260201_0930.csv",
                "questions_20260201_0930 (1).csv",
            ),
        ]
        pools = {
            "id": ["1", "2", ""],
            "url": ["u1", "u2", ""],
            "date": IN_WINDOW_DATES,
            "created_at": IN_WINDOW_DATES,
        }
        file_texts = [None, None, "", "", "\ufeff\r\n"]
        for header in [header.split(",") for header in headers * 4]:
            records = [
                [self.pick(pools.get(name, TEXTS[:9])) for name in header]
                for _ in range(5)
            ]
            buffer = io.StringIO()
            lines = [
                header,
                *self._shuffled([*records, [], records[0][1:], [*records[1], "extra"]]),
            ]
            csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n"])).writerows(
                lines
            )
            trailing_record = self.pick(
                [
                    "",
                    "," * (len(header) - 1) + '"cut ""off""',
                    "," * (len(header) - 1) + '5" nail',
                ]
            )
            file_texts += [
                self.pick(["\ufeff", ""]) + buffer.getvalue() + trailing_record
            ] * self.pick([1, 1, 3])
        return [
            {
                "file_id": file_id,
                "site": self.pick(SITES),
                "file_name": self.pick(file_names),
                "file_text": text,
            }
            for file_id, text in enumerate(self._shuffled(file_texts))
        ]

    def _snapshots(self):
        urls = [f"https://a.example.org/{n}" for n in range(60)] + ["/relative", "x"]
        words = [
            "AI는",
            "mail",
            "Remote",
            "junior2",
            "offer!",
            "_contract",
            "연봉",
            "İş",
            "ΟΔΟΣ",
            "٣",
            "x²",
            "ai",
        ]
        rows = []
        for snapshot_id in range(700):
            separator = self.pick([" ", "\n", "\u00a0", "\u3000"])
            texts = [separator.join(self._some(words, 9) + self._some(urls, 1))] * 3 + [
                "same",
                "",
                None,
            ]
            time_offset = timedelta(
                seconds=self.pick([0, 0, 1, 59, 60, 4000, 90_000, -90_000])
            )
            row = self._object(
                site=SITES,
                dataset=["articles", "board", "questions", "feed_posts"],
                post_id=[str(n) for n in range(40)],
                title=["AI", "ai ", None, ""],
                author=["익명", "익명", " kim", "kim\u3000", "Kim", " ", None],
                post_date=[
                    None,
                    *(
                        date(2025, 12, 31) + timedelta(n)
                        for n in (-70, -8, -2, 0, 1, 5, 6, 24, 25, 32)
                    ),
                ],
                url=[*urls, None, ""],
                content=texts,
                category=["질문", " 질문", "*", "", None],
                **dict.fromkeys(
                    ["views", "likes", "dislikes", "comments"],
                    [None, 0, 0, 1, 5, 4096, 10**12, -2],
                ),
                tags=[
                    None,
                    self._some(
                        [
                            "a",
                            " A",
                            "b",
                            "연봉",
                            "𝒳",
                            "ｚ",
                            "",
                            None,
                            f"rare{snapshot_id}",
                        ],
                        5,
                    ),
                ],
            )
            hot_key = (
                {"site": SITES[0], "dataset": "board", "post_id": "1"}
                if snapshot_id % 3 == 0
                else {}
            )
            rows.append(
                row
                | hot_key
                | {
                    "snapshot_id": snapshot_id,
                    "crawled_at": at("2026-01-31T23:30:00") + time_offset,
                }
            )
        return self._shuffled(rows + self.random.choices(rows, k=60))
