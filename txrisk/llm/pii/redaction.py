"""Detect and redact PII in a DataFrame of documents using the regex patterns and a tagger."""

import ipaddress
import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from txrisk.functions.sql import quote
from txrisk.llm.columns import with_text_features
from txrisk.llm.pii.examples import SPANS_TYPE
from txrisk.llm.pii.patterns import PII_KINDS, Span, extract_digits, pattern_spans
from txrisk.llm.pii.tagger import Tagger

_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?i)[\w.%+-]++ ?(@|[\[({]at[\])}]) ?[\w-]++((\.| ?[\[({]dot[\])}] ?)[\w-]++)+"
)
_NUMBER_PATTERN = re.compile(r"[+(]?[0-9][ ().0-9-]*")


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Add `pattern_spans` (the regex matches) and `spans` (the regex matches plus additional tagger predictions).

    Both are arrays of `kind`, `start` and `end` (code points, end exclusive), sorted by kind in `PII_KINDS` order,
    then by start. A predicted span is added if it overlaps no regex match and has a plausible format for its kind.
    Unlike the patterns, the tagger also accepts card numbers with an invalid check digit, since a mistyped number
    still leaks the real one.

    Texts are scanned in full using fixed-size windows, without a shuffle. A null or empty text has no spans. Regex
    matches of different kinds may overlap, in which case all are returned. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with the same names as the output are overwritten.
    """
    return with_text_features(
        docs,
        text_column,
        partial(_detect_spans, tagger),
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Replace each of the `spans` from `find_personal_data` with a placeholder such as "[EMAIL]", and add `n_redacted`.

    Overlapping spans are merged into one placeholder, labelled with the kind of the first. All other text is
    unchanged; null becomes an empty string.
    """
    return with_text_features(
        docs,
        text_column,
        partial(_redact, tagger),
        f"{quote(text_column)} string, n_redacted long",
    )


def _detect_spans(
    tagger: Tagger, encoded: Sequence[bytes]
) -> Iterator[tuple[list[Span], list[Span]]]:
    texts = [text.decode(errors="replace") for text in encoded]
    kind_order = [*PII_KINDS, *tagger.kinds]
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        regex_spans = pattern_spans(text)
        covered = bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\x01" * (end - start)
        extra_spans = [
            span
            for span in predicted_spans
            if not any(covered[span.start : span.end])
            and _is_plausible_span(span, text)
        ]
        yield regex_spans, sorted(
            regex_spans + extra_spans,
            key=lambda span: (kind_order.index(span.kind), span.start),
        )


def _redact(tagger: Tagger, encoded: Sequence[bytes]) -> Iterator[tuple[str, int]]:
    for raw_text, (_, spans) in zip(encoded, _detect_spans(tagger, encoded)):
        text = raw_text.decode(errors="replace")
        segments = []
        position = 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= position:
                segments.append(f"{text[position:start]}[{kind.upper()}]")
            position = max(position, end)
        yield "".join(segments) + text[position:], len(segments)


def _is_plausible_span(span: Span, text: str) -> bool:
    """Validate the format of a predicted span.

    Over billions of characters, even a low false positive rate would flag many clean texts.
    """
    value = text[span.start : span.end]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    match span.kind:
        case "email":
            return bool(_OBFUSCATED_EMAIL_PATTERN.fullmatch(value))
        case "ip":
            return _is_ip_address(value)
        case "card":
            return (
                bool(_NUMBER_PATTERN.fullmatch(value))
                and 13 <= len(extract_digits(value)) <= 19
            )
        case "phone":
            return (
                bool(_NUMBER_PATTERN.fullmatch(value))
                and 9 <= len(extract_digits(value)) <= 15
            )
    return True


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
