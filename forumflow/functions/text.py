"""Cleaning and splitting of plain text."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character; the ideographic space is the last. ``trim`` knows only ' '.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# As a range inside a character class.
HANGUL_SYLLABLES = "가-힣"


def strip(text: Column | str) -> Column:
    """Trim Unicode white space from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def coalesce_to_empty(*texts: Column | str) -> Column:
    """The first text that is not null, else ''."""
    return F.coalesce(*texts, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Null in place of ''."""
    return F.nullif(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Whether a text is neither null nor ''."""
    return coalesce_to_empty(text) != ""


def digits(text: Column | str) -> Column:
    """Only the ASCII digits of a text: '[1,234]' gives '1234', null gives ''."""
    return F.regexp_replace(coalesce_to_empty(text), "[^0-9]+", "")


def is_digits(text: Column) -> Column:
    """Whether a text is one or more ASCII digits and nothing else."""
    return text.rlike(r"\A[0-9]+\z")


def to_count(text: Column | str) -> Column:
    """The number that a text of 1 to 18 ASCII digits spells; null for any other text."""
    # A cast that fails costs an exception even where it gives null, and many counters are blank.
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def split_on_whitespace(text: Column | str) -> Column:
    """The pieces of a text between Unicode white space."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^\s\x1c-\x1f]+"), 0)


def words(*texts: Column | str) -> Column:
    """The lower-cased runs of Unicode letters and decimal digits in the texts, in order."""
    runs = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    # Lower-casing comes second: it can add combining marks, which would split a word.
    return F.array_remove(F.split(F.lower(F.array_join(runs, " ")), " "), "")


def normalize_nfc(text: Column | str) -> Column:
    """A text in Unicode's composed form (NFC), where a syllable typed as letters is one character.

    Latin letters and Hangul syllables are composed already, so most texts never leave the JVM.
    """

    def compose(texts: pa.Array) -> pa.Array:
        forms = [
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        ]
        return pa.array(forms, pa.string())

    text = F.col(text) if isinstance(text, str) else text
    doubtful = F.when(
        text.rlike(rf"[^\x00-\u02FF{HANGUL_SYLLABLES}]"), F.make_valid_utf8(text)
    )
    return F.coalesce(F.arrow_udf(compose, "string")(doubtful), text)


def clean_tags(tags: Column | str) -> Column:
    """A post's distinct tags, trimmed and lower-cased; never null."""
    cleaned = F.transform(tags, lambda tag: F.lower(strip(tag)))
    return F.coalesce(
        F.array_distinct(F.filter(cleaned, lambda tag: tag != "")), F.array()
    )


def digest(text: Column | str) -> Column:
    """A SHA-256 digest, so that long texts are compared without being shuffled."""
    return F.unhex(F.sha2(text, 256))
