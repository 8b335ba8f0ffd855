"""Tests for column expressions using hand-written cases. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from forumflow.functions import csv, dates, html, text
from forumflow.functions import variants as V
from tests.support import at, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def check_cases(expression, cases):
        input_df = spark.createDataFrame([(case,) for case in cases], "given string")
        rows = collect_rows(
            input_df.select("given", expression(F.col("given")).alias("found"))
        )
        assert {row["given"]: row["found"] for row in rows} == cases

    return check_cases


def test_strip_removes_unicode_whitespace(check):
    check(
        text.strip,
        {"\u3000 a b\u00a0\n": "a b", "\x1c\x85": "", "\u200ba": "\u200ba", None: None},
    )


def test_digits_and_counts(check):
    check(
        text.digits, {"[1,234]": "1234", "1.2k": "12", "없음": "", "３": "", None: ""}
    )
    check(
        text.to_count,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "-3": None, "3\n": None},
    )


def test_blank_counts_and_dates_do_not_trigger_failed_casts(check, monkeypatch):
    column_cls = type(F.col("given"))
    monkeypatch.setattr(column_cls, "try_cast", column_cls.cast)
    check(text.to_count, {"12": 12, "": None, "1.2k": None, "9" * 19: None})
    check(
        dates.loose_date,
        {"2026.01.05 2026.02.06": date(2026, 1, 5), "": None, "3분 전": None},
    )
    check(lambda col: dates.infer_year(col, F.lit(2026)), {"3분 전": 2026, "": None})


def test_words_are_tokenized_before_lowercasing(check):
    check(
        text.words,
        {"AI는 x²_b2": ["ai는", "x", "b2"], "İş": ["i̇ş"], "?!": [], None: []},
    )


def test_loose_date(check):
    expected = date(2026, 1, 5)
    unparseable = [
        "2026-1-5",
        "20260105",
        "1999-12-31",
        "2026-02-30 2026-01-05",
        "3분 전",
        None,
    ]
    check(
        dates.loose_date,
        {"2026.01.05 09:30": expected, "작성 2026/01-05": expected}
        | dict.fromkeys(unparseable),
    )


def test_iso_date_ignores_utc_offset(check):
    cases = {
        "2026-02-01T00:30:00+09:00": date(2026, 2, 1),
        "19991231": date(1999, 12, 31),
    }
    check(dates.iso_date, cases | dict.fromkeys(["2026-02-30", "0000-01-01", ""]))


def test_infer_year(check):
    cases = {"2025.12.31": 2025, "3시간 전": 2026, "방금": 2026, "어제": None}
    check(lambda col: dates.infer_year(col, F.lit(2026)), cases)


def test_relative_dates_resolve_in_site_time_zone(check):
    just_after_midnight = F.lit(at("2026-01-09T15:10:00"))
    cases = {
        "3분 전": date(2026, 1, 10),
        "11분 전": date(2026, 1, 9),
        "2일 전": date(2026, 1, 8),
    }
    cases |= {"오늘": date(2026, 1, 10), "몇 분 전": None, "": None}
    check(
        lambda col: dates.parse_relative_date(col, just_after_midnight, "Asia/Seoul"),
        cases,
    )


def test_timestamps_are_parsed_and_formatted_in_utc(check):
    cases = {
        "2026-01-05T23:19:52.0042": "2026-01-05T23:19:52.004200",
        "2026-01-05 08:00+09:00": "2026-01-04T23:00:00",
        "2026-01-05": "2026-01-05T00:00:00",
    }
    check(
        lambda col: dates.format_iso_timestamp(dates.parse_iso_timestamp(col)),
        cases | dict.fromkeys(["now", "2026"]),
    )


def test_is_json_validates_entire_string(check):
    valid = ['{"a": 1}', " [1]\n", "null", '{"a": 1, "a": 2}']
    invalid = [
        "",
        "123 kim",
        '{"a": 1} x',
        "{},{}",
        "1],[2",
        '{"a": ',
        "NaN",
        "{'a': 1}",
        None,
    ]
    check(V.is_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            V.truncated_text,
            {"0": "0", "3.9": "3", "-0.5": "0", "true": "1", '" 7 "': "7", "[1]": ""},
        ),
        (
            V.filled_text,
            {"0": "", "false": "", "null": "", "10": "10", '"0"': "0", '" a"': " a"},
        ),
        (
            V.label_text,
            {"12": "12", "12.0": "", '" 12 "': "12", "9" * 25: "9" * 25, "true": ""},
        ),
        (
            V.json_type,
            {"null": "null", "1e2": "number", '""': "string", "{}": "object"},
        ),
    ],
)
def test_json_scalars(check, reader, cases):
    check(lambda col: reader(F.parse_json(col)), cases)


def test_html_text(check):
    cases = {
        "a <b>b</b>": "a\nb",
        "<!DOCTYPE html><P title='1 > 0'>x &amp;amp; y &amp z</P>": "x &amp; y & z",
        "a<!-- <p>hidden</p> -->b<SCRIPT>t('</p>')</SCRIPT><style>p{}</style>": "a\nb",
        "<p>&nbsp;</p>1 < 2  ok": "1 < 2  ok",
        'text<a href="cut off': "text",
        None: None,
    }
    check(html.html_text, cases)


def test_extract_script_by_id_ignores_false_matches(check):
    cases = {
        "<script>1</script><script type='a>b' ID=data>2</script><script id='data'>3</script>": "2",
        '<!-- <script id="data">1</script> --><script data-id="data">2</script>': None,
        '<div id="data">1</div><script id="data2">2</script>': None,
        '<script id="data">{"cut": ': '{"cut": ',
    }
    check(lambda col: html.extract_script_by_id(col, "data"), cases)


def test_csv_records_and_fields(check):
    csv_text = '\ufeffa,b\r\n\r\n"x\r\n""y""",\\\n5" nail,\r,\n"cut'
    check(
        lambda col: F.transform(csv.split_csv_records(col), csv.csv_fields),
        {
            csv_text: [["a", "b"], ['x\r\n"y"', "\\"], ['5" nail', "\r", ""], ['"cut']],
            "": [],
        },
    )
    check(csv.is_complete, {'"a",b"': True, 'a,"b""': False, '""': True})


def test_long_inputs_do_not_overflow_regex_stack(spark):
    quoted_record = F.concat(
        F.lit('"'), F.repeat(F.lit('a""\n,'), 200_000), F.lit('",b')
    )
    page = F.concat(
        F.lit("<script"), F.repeat(F.lit(' a="b"'), 100_000), F.lit(" id=x>1</script>")
    )
    result_df = spark.range(1).select(
        F.array_size(csv.csv_fields(csv.split_csv_records(quoted_record)[0])),
        csv.is_complete(quoted_record),
        html.extract_script_by_id(page, "x"),
    )
    assert tuple(result_df.first()) == (2, True, "1")


def test_html_text_replaces_invalid_utf8_and_out_of_range_entities(spark):
    invalid_utf8 = F.unhex(F.lit("61FF")).cast("string")
    page = F.concat(invalid_utf8, F.lit("<p>&#" + "9" * 5000 + ";"))
    assert spark.range(1).select(html.html_text(page)).first()[0] == "a\ufffd\n\ufffd"
