"""Parsing of the date strings that sites display, and UTC calendar fields of timestamps.

Dates are parsed as written: a time zone in the text is never applied to them. Nothing here depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative date phrases (minutes, hours, days ago; just now; today) -> minutes per unit.
RELATIVE_PHRASES = {"분 전": 1, "시간 전": 60, "일 전": 1440, "방금": 0, "오늘": 0}

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?\z"


def _first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match or null; '' would cause a costly exception in the downstream cast."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def _extract_first_date(text: Column | str, pattern: str) -> Column:
    """Parse the eight digits of the pattern's first match as a date; null if it is invalid."""
    digits = F.translate(_first_match(text, pattern), "-./", "")
    return F.regexp_replace(digits, r"\A(?!0000)(....)(..)(..)", "$1-$2-$3").try_cast(
        "date"
    )


def loose_date(text: Column | str) -> Column:
    """Parse the first 20YY-MM-DD in a string, also accepting '.' and '/' as separators."""
    return _extract_first_date(text, r"20\d\d[-./]\d\d[-./]\d\d")


def iso_date(text: Column | str) -> Column:
    """Parse the first YYYYMMDD in a string, with optional separators, in any century."""
    return _extract_first_date(text, r"\d{4}[-./]?\d\d[-./]?\d\d")


def parse_exact_date(text: Column | str) -> Column:
    """Parse a string that is exactly YYYYMMDD or YYYY-MM-DD ('.' and '/' allowed for '-')."""
    return _extract_first_date(text, r"\A(?:\d{8}|\d{4}[-./]\d\d[-./]\d\d)\z")


def infer_year(text: Column, crawl_year: Column) -> Column:
    """Extract the first 20YY in a string, falling back to the crawl year for relative dates."""
    explicit_year = _first_match(text, r"20\d\d").try_cast("int")
    return F.coalesce(
        explicit_year, F.when(text.rlike("|".join(RELATIVE_PHRASES)), crawl_year)
    )


def parse_relative_date(
    text: Column, fetched_at: Column | str, time_zone: str
) -> Column:
    """Resolve a relative date against ``fetched_at`` in the site's time zone; null otherwise."""
    amount = F.regexp_extract(text, r"(?<!\d)(\d{1,4}) ?\S+ 전", 1).try_cast("bigint")
    minutes_ago = F.coalesce(
        *[
            F.when(text.contains(phrase), amount * unit if unit else F.lit(0))
            for phrase, unit in RELATIVE_PHRASES.items()
        ]
    )
    posted_at = F.timestamp_seconds(F.unix_seconds(fetched_at) - 60 * minutes_ago)
    return F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), to_utc_ntz(posted_at)
    ).cast("date")


def parse_unpadded_date(text: Column | str) -> Column:
    """Parse the first date in a string, allowing a single-digit month and day, as in 2026.1.5."""
    date_text = F.regexp_extract(text, r"20\d\d[-./]\d\d?[-./]\d\d?(?!\d)", 0)
    return F.translate(date_text, "./", "--").try_cast("date")


def format_month(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(day, "yyyy-MM")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if it is invalid."""
    with_time = F.regexp_replace(
        F.regexp_extract(text, _ISO_INSTANT, 0), r"\A.{10}\z", "$0T00:00"
    )
    with_seconds = F.regexp_replace(with_time, r"\A.{16}(?!:)", "$0:00")
    return F.regexp_replace(with_seconds, r"\A.{19}[.\d]*\z", "$0Z").try_cast(
        "timestamp"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")


def utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC (2026-01-05T11:19:52), with microseconds if nonzero."""
    seconds = F.translate(
        F.substring(to_utc_ntz(timestamp).cast("string"), 1, 19), " ", "T"
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)).cast("string")
    fraction = F.when(
        micros != "0", F.concat(F.lit("."), F.lpad(micros, 6, "0"))
    ).otherwise("")
    return F.concat(seconds, fraction)


def format_export_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYYMMDD_HHMM in UTC, as used in export names."""
    return F.translate(
        F.substring(to_utc_ntz(timestamp).cast("string"), 1, 16), " -:", "_"
    )
