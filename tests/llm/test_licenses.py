"""Tests for license detection."""

import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.license_templates import (
    BSD_3_CLAUSE_TEXT,
    DEFAULT_TEMPLATES,
    MIT_TEXT,
    LicenseTemplate,
)
from txrisk.llm.licenses import LicenseMatcher, scan_licenses
from txrisk.sources.tables import read_table

MATCHER = LicenseMatcher(DEFAULT_TEMPLATES, 0.9)


def dice_coefficient(words, other_words):
    bigrams = Counter(pairwise(words))
    other_bigrams = Counter(pairwise(other_words))
    return (
        2
        * (bigrams & other_bigrams).total()
        / (bigrams.total() + other_bigrams.total())
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from("bcd"), min_size=2, max_size=9),
    st.lists(st.sampled_from("bcdx"), max_size=25),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_pruning_has_no_false_negatives(template, words, threshold):
    text = " ".join(words)
    matches = LicenseMatcher(
        [LicenseTemplate("made-up", "none", " ".join(template))], threshold
    ).find(text)
    passages = (
        words[first : last + 1] for first, last in combinations(range(len(words)), 2)
    )
    assert bool(matches) == any(
        dice_coefficient(passage, template) >= threshold for passage in passages
    )
    for match in matches:
        assert (
            threshold
            <= match.score
            == approx(dice_coefficient(text[match.start : match.end].split(), template))
        )


def test_each_embedded_template_matches_only_its_own_license():
    for template in DEFAULT_TEMPLATES:
        (match,) = MATCHER.find(
            f"{generate_prose(1, 30)} {template.text} {generate_prose(2, 30)}"
        )
        assert match[:3] == (template.license, template.category, 1)


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (textwrap.indent(textwrap.fill(MIT_TEXT.upper(), 40), " * "), ["MIT"]),
        (
            BSD_3_CLAUSE_TEXT.replace(
                "the copyright holder nor", "Example Widgets Ltd nor"
            ),
            ["BSD-3-Clause"],
        ),
        ("Distributed under the terms of the GNU GPLv3.", ["GPL-3.0"]),
        (
            "Released under the MIT licence. Photos: all rights reserved",
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License",
            ["CC-BY-SA-4.0"],
        ),
        (MIT_TEXT * 2, ["MIT", "MIT"]),
        (MIT_TEXT[:400], []),
        (
            "She studied at MIT, is licensed under state law, and reserved all the rights.",
            [],
        ),
    ],
    ids=range(8),
)
def test_matches_license_variants_and_ignores_incidental_mentions(text, licenses):
    assert [match.license for match in MATCHER.find(text)] == licenses


def test_locates_notice_at_end_of_long_text(spark):
    prefix = f"{EDGE_CASE_TEXTS[-1]} {generate_prose(3, 100_000)} "
    *edge_case_rows, long_row = collect_sorted_by_id(
        scan_licenses(
            make_texts_df(
                spark, [*EDGE_CASE_TEXTS, prefix + "Licensed under CC BY 4.0."]
            )
        )
    )
    assert all(row[2:] == (None, None, None, []) for row in edge_case_rows)
    assert long_row.license_matches == [
        ("CC-BY-4.0", "permissive", 1, len(prefix), len(prefix) + 24)
    ]


def test_handles_ties_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "free for all")
        for name in ("first", "second")
    ]
    docs = create_small_df(
        spark, [(None, "Free for all!")] * 2, "doc_id long, text string"
    )
    docs = with_conflicting_columns(docs, "license")
    assert (
        scan_licenses(docs, tied_templates).select("license", "record").collect()
        == [("first", "own")] * 2
    )
    assert scan_licenses(docs.limit(0)).count() == 0


def test_report_flags_exactly_the_documents_with_a_license_notice(spark, medium_dir):
    documents = collect_sorted_by_id(read_table(spark, medium_dir, "documents"))
    for row, document in zip(
        collect_sorted_by_id(queries.license_report(spark, medium_dir)),
        documents,
        strict=True,
    ):
        assert (
            bool(row.license)
            == bool(row.matches)
            == ("icense" in document.text or "reserved" in document.text)
        )
