"""Regexes for standard formats of personal data (PII), and generators of informal variants."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX = rb"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_MAILBOX + rb"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds in the next two regexes avoid a retry at each byte of a long run; no match is lost.
_NEXT_EMAIL = re.compile(rb"(?<!%s)%s" % (_MAILBOX, _EMAIL.pattern))
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
# A run of fewer than 14 digits cannot be or contain a card number.
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range within a text; ``kind`` indexes ``KINDS``. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return sorted spans of each kind's leftmost non-overlapping matches that pass validation."""
    matches_by_kind = (
        find_emails(text) if b"@" in text else (),
        (match for match in _IP.finditer(text) if _is_valid_ipv4(match[0])),
        (
            match
            for match in _CARD.finditer(text)
            if _passes_luhn_check(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )


def standalone_variants(kind: str, value: bytes) -> list[bytes]:
    """Return variants of a value that the regexes miss but whose format alone marks them as PII."""
    if kind == "email":
        return [
            value.replace(b"@", at_sign)
            for at_sign in (b" [at] ", b"[at]", b" (at) ", b"(at)")
        ]
    if kind == "phone":
        digits = _extract_digits(value)
        return [b"(%s) %s-%s" % (digits[-10:-7], digits[-7:-4], digits[-4:])]
    return []


def context_dependent_variants(kind: str, value: bytes) -> list[bytes]:
    """Return variants that count as PII only if the same text also contains the full value."""
    digits = _extract_digits(value)
    if kind == "email":
        mailbox = value.partition(b"@")[0]
        name = max(re.split(rb"[._%+-]", mailbox), key=len)
        return [mailbox, name, name.capitalize()] if len(name) >= 3 else []
    if kind == "ip":
        return [value.replace(b".", b"-")] if re.search(rb"[0-9]{3}", value) else []
    if kind == "card":
        return [digits[-4:], digits[-8:]]
    return [digits[-10:], digits[-7:], digits[-7:-4] + b"-" + digits[-4:], digits[-4:]]


def find_emails(text: bytes) -> Iterator[re.Match]:
    """Yield the leftmost non-overlapping email address matches."""
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _extract_digits(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def _is_valid_ipv4(text: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in text.split(b"."))


def _passes_luhn_check(number: bytes) -> bool:
    if not 14 <= len(number) <= 19:
        return False
    digits = [int(digit) for digit in reversed(number.decode())]
    return (
        sum(digits[::2]) + sum(2 * digit % 10 + digit // 5 for digit in digits[1::2])
    ) % 10 == 0
