"""Reference parsers for individual response payloads and text values."""

from __future__ import annotations

import json
import re
from datetime import date

from tests.model.markup import parse_html

INVALID = object()
DATASET_BY_KIND = {
    "article_list": "articles",
    "board_list": "board",
    "question_list": "questions",
    "post_list": "feed_posts",
}
NESTED_TEXT_KEYS = ("value", "html", "text", "body", "content")


def load(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def string_or_empty(value):
    return value if isinstance(value, str) else ""


def label(value):
    return str(value) if type(value) is int else string_or_empty(value).strip()


def to_integer_string(value):
    return (
        str(int(value))
        if isinstance(value, (int, float))
        else string_or_empty(value).strip()
    )


def extract_digits(text):
    return "".join(re.findall("[0-9]", text))


def parse_date(pattern, text):
    match = re.search(pattern, text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def loose_day(text):
    return parse_date(r"(20\d\d)[-./](\d\d)[-./](\d\d)", text)


def iso_day(text):
    return parse_date(r"(\d{4})[-./]?(\d\d)[-./]?(\d\d)", text)


def infer_year(text, crawl_year):
    years = re.findall("20[0-9]{2}", text)
    if years:
        return int(years[0])
    return crawl_year if re.search("분 전|시간 전|일 전|방금|오늘", text) else None


def day_of(record):
    return (loose_day if record["dataset"] in ("articles", "board") else iso_day)(
        record["date_text"]
    )


def extract_raw_items(response):
    if response["kind"] == "board_list":
        return parse_html(response["body"]).all("table tbody tr")
    key = "content" if response["kind"] == "article_list" else "results"
    items = get_nested(load(response["body"]), key)
    return items if isinstance(items, list) else []


def parse_listing_items(response, code):
    """Parse each raw item into a record with dataset-specific and common field names, or None."""
    dataset = DATASET_BY_KIND[response["kind"]]
    parse_item = {"articles": _parse_article, "board": _board_row}.get(
        dataset, _parse_social_item
    )
    records = [parse_item(item, response, code) for item in extract_raw_items(response)]
    metadata = {
        name: response[name]
        for name in ("response_id", "run_id", "site", "feed_id", "page")
    }
    metadata |= {"dataset": dataset, "crawled_at": response["fetched_at"]}
    return [
        record and record | metadata | {"pos": pos}
        for pos, record in enumerate(records)
    ]


def _parse_article(item, response, code):
    post_id = label(get_nested(item, "id"))
    if not re.fullmatch("[0-9]+", post_id):
        return None
    counter_fields = zip(
        ("views", "assent", "dissent", "comments"),
        ("viewCount", "assentCount", "dissentCount", "noteCount"),
    )
    return {
        **dict.fromkeys(("article_id", "post_id"), post_id),
        **dict.fromkeys(
            ("created_at", "date_text"),
            string_or_empty(item.get("dateCreated")).strip(),
        ),
        **{
            name: f"{item[key]}" if item.get(key) else ""
            for name, key in counter_fields
        },
        "title": string_or_empty(item.get("title")).strip(),
        "url": f"https://{response['site']}/articles/{post_id}",
        "category": string_or_empty(get_nested(item, "category", "defaultLabel")),
        "author": string_or_empty(get_nested(item, "displayAuthor", "nickname")),
    }


def _parse_social_item(item, response, code):
    if not isinstance(item, dict):
        return None
    text_values = {key: string_or_empty(value).strip() for key, value in item.items()}
    numeric_fields = (
        "id",
        "answer_count",
        "comment_count",
        "like_count",
        "view_count",
        "save_count",
    )
    record = {name: to_integer_string(item.get(name)) for name in numeric_fields}
    record |= {
        name: text_values.get(name, "")
        for name in ("title", "description", "author_headline")
    }
    record |= dict.fromkeys(
        ("created_at", "date_text"), text_values.get("createdat", "")
    )
    record |= {"post_id": record["id"], "author": text_values.get("author_name", "")}
    if response["kind"] == "post_list":
        author = item.get("author")
        author = load(author) if isinstance(author, str) else author
        record["author"] = (
            text_values["author"]
            if author is INVALID
            else label(get_nested(author, "name"))
        )
        record["author_headline"] = label(get_nested(author, "headline"))
        markup = parse_html(string_or_empty(item.get("descriptionhtml")))
        record["description"] = record["description"] or markup.text("\n")
    return record


def _board_row(row, response, code):
    title_cell = row.first("td.title")
    time_cell = row.first("td.time")
    links = [
        a for a in title_cell.all("a") if a.matches(".hx") or not a.matches(".replyNum")
    ]
    if (
        re.search("notice|head|bd_hd", row.attribute("class"))
        or not links
        or len(links[0].text()) < 2
    ):
        return None
    href = links[0].attribute("href")
    base_url = f"https://{response['site']}"
    ids = [
        post_id
        for url in (href, links[0].attribute("data-viewer"))
        for post_id in re.findall("document_srl=([0-9]+)", url)
    ]
    time_matches = re.findall(
        r"\A[0-9]{2}:[0-9]{2}\Z", time_cell.attribute("title").strip()
    )
    path = f"/xe/index.php?mid={code}&document_srl={ids[0]}" if ids else href
    return {
        **dict.fromkeys(("document_srl", "post_id"), ids[0] if ids else ""),
        **dict.fromkeys(
            ("date", "date_text"), " ".join([time_cell.text(), *time_matches])
        ),
        **dict.fromkeys(("assent", "dissent", "tags", "content_text"), ""),
        "title": links[0].text(),
        "url": base_url + path if path[:1] == "/" else path,
        "category": row.first("td.cate").text(),
        "views": extract_digits(row.first("td.m_no").text()),
        "comments": extract_digits(title_cell.first("a.replyNum").text()),
    }


def board_detail(body):
    page = parse_html(body)
    content = page.first(".xe_content")
    for ad in content.all(".ads"):
        ad.parent.children.remove(ad)
    field_by_keyword = {
        "조회": "views",
        "비추천": "dissent",
        "추천": "assent",
        "댓글": "comments",
    }
    detail = dict.fromkeys(field_by_keyword.values(), "")
    for span in page.first(".btm_area .side.fr").all("span"):
        caption = next(span.pieces(), "").partition("\n")[0]
        for name in [
            name for keyword, name in field_by_keyword.items() if keyword in caption
        ][:1]:
            detail[name] = extract_digits(span.first("b").text())
    if detail["assent"] + detail["dissent"] == "":
        vote_counts = [
            extract_digits(b.text()) for b in page.first(".rd_vote").all("a b")
        ]
        detail |= dict(zip(("assent", "dissent"), vote_counts))
    tags = filter(None, (a.text() for a in page.all(".tag_list a", ".tags a", "a.tag")))
    return detail | {
        "content_text": content.text("\n"),
        "category": page.first("strong.cate").text(),
        "date": page.first("span.date.m_no").text(),
        "tags": ", ".join(re.sub("^#+", "", tag) for tag in tags),
    }


def extract_article_text(response):
    source = response["body"]
    if response["kind"] == "article_html":
        scripts = [
            s
            for s in parse_html(source).all("script")
            if s.attribute("id") == "__NEXT_DATA__"
        ]
        source = "".join(scripts[0].children) if scripts else None
    document = load(source)
    root = get_nested(document, "pageProps") or get_nested(
        document, "props", "pageProps"
    )
    keys = (
        "content",
        "contentText",
        "contentHtml",
        "contentHTML",
        "contentMarkdown",
        "mdxSource",
    )
    raw_texts = (
        next(
            filter(
                None,
                (_extract_raw_text(get_nested(root, container, key)) for key in keys),
            ),
            "",
        )
        for container in (
            "result",
            "article",
            "data",
            "post",
            "question",
            "initialData",
        )
    )
    cleaned = (
        parse_html(raw).text("\n") if {"<", ">"} <= set(raw) else raw
        for raw in raw_texts
    )
    return next(filter(None, cleaned), "")


def _extract_raw_text(value):
    match value:
        case dict():
            return next(
                filter(
                    None,
                    (
                        string_or_empty(value.get(key)).strip()
                        for key in NESTED_TEXT_KEYS
                    ),
                ),
                "",
            )
        case list():
            entries = [
                next(filter(None, (get_nested(e, key) for key in NESTED_TEXT_KEYS)), e)
                for e in value
            ]
            return "\n".join(
                filter(None, (string_or_empty(entry).strip() for entry in entries))
            )
    return string_or_empty(value).strip()


def tokenize_post(post):
    text = f"{post['title'] or ''} {post['content'] or ''}"
    return (
        "".join(c if c.isalpha() or c.isdecimal() else " " for c in text)
        .lower()
        .split()
    )
