"""Regex-based detection of PII in standard formats, which needs no model.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, and its
substrings are not retried. All searches run in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII occurrence, with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    spans = list(_find_emails(text))
    if first_digit := _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IPV4_PATTERN, _has_valid_octets),
            ("card", _DIGIT_GROUPS_PATTERN, _is_card_number),
            (
                "phone",
                _INTERNATIONAL_PHONE_PATTERN,
                lambda value: 9 <= len(extract_digits(value)) <= 15,
            ),
        ):
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in `value` as integers."""
    return list(map(int, _DIGIT_PATTERN.findall(value)))


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each domain and scanning backwards for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
