"""Detect licence texts and notices anywhere in a document using the Dice coefficient over word bigrams.

For bigram multisets P (a passage) and T (a template), the coefficient is 2 |P & T| / (|P| + |T|). It can reach a
threshold t only if the passage size is between t / (2 - t) and (2 - t) / t times the template size. This length
filter prunes nearly every template before any passage is scored.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from txrisk.llm.columns import with_text_features
from txrisk.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

SCAN_COLUMNS = """
    license string, license_category string, license_score double,
    license_matches array<struct<license: string, category: string, score: double, start: long, end: long>>
"""

# Maps equivalent licence terms to a canonical form. Stop words, which are optional in notices, map to "".
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "sublicence": "sublicense",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "noderivs": "noderivatives",
    "owner": "holder",
    "https": "http",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
    "a": "",
    "an": "",
    "the": "",
    "of": "",
    "terms": "",
    "v": "",
    "version": "",
} | {f"{major}.0": str(major) for major in range(1, 10)}

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_ROUNDING_TOLERANCE = 1e-9

Bigram = tuple[str, str]


class LicenseMatch(NamedTuple):
    """A passage that matches a template, with code point offsets `start` (inclusive) and `end` (exclusive)."""

    license: str
    category: str
    score: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    threshold: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of every row for licences and add `SCAN_COLUMNS`, without a shuffle.

    `license_matches` lists the passages that score at least `threshold` against a template, in text order. Among
    overlapping passages, the one with the highest count of shared minus differing bigrams is kept; ties go to the
    earlier passage, then the earlier template. The other three columns describe the longest match (the first on ties).

    A text with no match, including a null or empty one, gets an empty list and three nulls. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the same names as the output are overwritten.
    """
    return with_text_features(
        docs, text_column, LicenseMatcher(templates, threshold).describe, SCAN_COLUMNS
    )


def normalise_words(text: str) -> list[str]:
    """Tokenise `text` into words and numbers and return each token's canonical form, or "" for a stop word."""
    tokens = _WORD_PATTERN.findall(text)
    words = (
        unicodedata.normalize("NFKC", "\n".join(tokens)).lower().split("\n")
        if tokens
        else []
    )
    return list(map(EQUIVALENT_WORDS.get, words, words))


class LicenseMatcher:
    """Matches text against licence templates using an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._templates = templates
        self._threshold = threshold
        self._bags = [
            Counter(pairwise(filter(None, normalise_words(template.text))))
            for template in templates
        ]
        min_size_ratio = threshold / (2 - threshold)
        self._smallest = [
            math.ceil(bag.total() * min_size_ratio - _ROUNDING_TOLERANCE)
            for bag in self._bags
        ]
        self._largest = [
            math.floor(bag.total() / min_size_ratio + _ROUNDING_TOLERANCE)
            for bag in self._bags
        ]
        self._holders: dict[Bigram, list[int]] = {}
        for template_idx, bag in enumerate(self._bags):
            for bigram in bag:
                self._holders.setdefault(bigram, []).append(template_idx)

    def describe(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        """Yield the `SCAN_COLUMNS` values for each text."""
        for text in texts:
            matches = self.find(text.decode(errors="replace"))
            longest = max(
                matches, key=lambda match: match.end - match.start, default=None
            )
            yield (
                (longest.license, longest.category, longest.score, matches)
                if longest
                else (None, None, None, [])
            )

    def find(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches, in text order."""
        words = normalise_words(text)
        bigrams = list(pairwise(filter(None, words)))
        hits_by_template = defaultdict(list)
        for position in compress(count(), map(self._holders.__contains__, bigrams)):
            for template_idx in self._holders[bigrams[position]]:
                hits_by_template[template_idx].append(position)
        candidates = [
            candidate
            for template_idx, positions in hits_by_template.items()
            if len(positions) >= self._smallest[template_idx]
            for candidate in self._passages(template_idx, positions, bigrams)
        ]
        if not candidates:
            return []

        spans = [
            token.span() for token in compress(_WORD_PATTERN.finditer(text), words)
        ]
        covered = np.zeros(len(bigrams), bool)
        matches = []
        for _, first, template_idx, last, score in sorted(candidates):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                template = self._templates[template_idx]
                matches.append(
                    LicenseMatch(
                        template.license,
                        template.category,
                        score,
                        spans[first][0],
                        spans[last + 1][1],
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _passages(
        self, template_idx: int, hits: list[int], bigrams: list[Bigram]
    ) -> Iterator[tuple]:
        """Yield the best passage starting at each hit, if it meets the threshold, as tuples that sort best first.

        Only hits are tried as endpoints, because trimming a non-matching bigram from either end improves the score.
        """
        bag = self._bags[template_idx]
        template_size = self._bags[template_idx].total()
        # A hit exceeds the template's count for its bigram in any passage that starts at or before this earlier hit.
        excess_cutoffs = np.empty(len(hits), int)
        hits_by_bigram = defaultdict(list)
        for hit_idx, position in enumerate(hits):
            previous_hits = hits_by_bigram[bigrams[position]]
            max_count = bag[bigrams[position]]
            excess_cutoffs[hit_idx] = (
                previous_hits[-max_count] if len(previous_hits) >= max_count else -1
            )
            previous_hits.append(hit_idx)

        positions = np.array(hits)
        stops = np.searchsorted(positions, positions + self._largest[template_idx])
        for start in np.flatnonzero(
            stops - np.arange(len(hits)) >= self._smallest[template_idx]
        ):
            n_shared = np.cumsum(excess_cutoffs[start : stops[start]] < start)
            total_sizes = (
                positions[start : stops[start]] - positions[start] + 1 + template_size
            )
            best = np.argmax(n_shared / total_sizes)
            if (
                score := 2 * n_shared[best] / total_sizes[best]
            ) >= self._threshold - _ROUNDING_TOLERANCE:
                n_differing = total_sizes[best] - 2 * n_shared[best]
                yield n_differing - n_shared[best], hits[start], template_idx, hits[
                    start + best
                ], float(score)
