"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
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
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.pii import (
    Tagger,
    crf,
    find_personal_data,
    labelled_examples,
    lstm,
    redact_personal_data,
)
from txrisk.llm.pii.examples import SPANS_TYPE, generate_examples
from txrisk.llm.pii.network import BiLstmCrf
from txrisk.llm.pii.patterns import PII_KINDS, pattern_spans
from txrisk.llm.pii.tagger import CandidateSpan, merge_candidate_spans
from txrisk.sources.tables import read_table


def reference_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number):
        return (
            sum(
                sum(divmod(int(digit) * (1 + position % 2), 10))
                for position, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def path_scores(emissions, transitions):
    """Return the CRF score of every possible tag sequence for a single window."""
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return Tagger.fit(
        labelled_examples(
            make_texts_df(
                spark,
                [*EDGE_CASE_TEXTS, *(generate_prose(seed, 100) for seed in range(200))],
            )
        )
    )


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@@..+- (0\xe9",
                "1.2",
                "255",
                "256",
                "a@b.c",
                "4111 1111 1111 1111",
                "555-0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference_implementation(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_take_linear_time_on_long_runs():
    assert (
        pattern_spans(" ".join(run * 300_000 for run in ("a", "1", "a@", "+1"))) == []
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 5, 30))
    transitions = crf.initial_transitions(2) + rng.normal(size=(5, 5))
    for window, path in enumerate(crf.viterbi_decode(emissions, transitions).T):
        scores = path_scores(emissions[:, :, window], transitions)
        assert tuple(path) == max(scores, key=scores.get)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(lstm, "_SATURATED_SLOPE", 0.0)
    rng = np.random.default_rng(1)
    network = BiLstmCrf(1, 3, rng)
    char_ids = rng.integers(9, size=(4, 1))
    tags = (0, 1, 2, 0)
    parameters = network.parameters = {
        name: value.astype(float) for name, value in network.parameters.items()
    }

    def compute_loss(name, delta):
        network.parameters = parameters | {name: parameters[name] + delta}
        scores = path_scores(
            network.emissions(char_ids)[:, :, 0], network.parameters["transitions"]
        )
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    for name, gradient in network.gradients(char_ids, np.array(tags)[:, None]).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (compute_loss(name, delta) - compute_loss(name, -delta)) / 2 == approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_held_out_precision_and_per_kind_recall_are_high(tagger):
    texts, true_spans = zip(
        *generate_examples(
            [generate_prose(seed, 100) for seed in range(500, 600)], 1500, seed=99
        )
    )
    predicted = {
        (index, *span)
        for index, spans in enumerate(tagger.tag(texts))
        for span in spans
    }
    expected = {
        (index, *span) for index, spans in enumerate(true_spans) for span in spans
    }
    n_correct, n_expected = (
        Counter(span[1] for span in spans) for spans in (predicted & expected, expected)
    )
    assert all(
        n_correct[kind] > 0.9 * n_expected[kind] for kind in PII_KINDS
    ) and n_correct.total() > 0.9 * len(predicted)


def test_spans_are_detected_across_window_boundaries(tagger):
    texts = [
        f"{generate_prose(1, 60)[:length]} 555-867-5309 {generate_prose(2, 30)}"
        for length in range(1, 150)
    ]
    predicted = replace(tagger, window=96, margin=24).tag(texts)
    assert predicted == [
        [("phone", length + 1, length + 13)] for length in range(1, 150)
    ]


def test_merges_overlapping_spans_and_resolves_conflicts_by_total_score():
    overlapping = [CandidateSpan("email", 0, 40, 9), CandidateSpan("email", 30, 70, 9)]
    conflicting = [
        CandidateSpan("card", 100, 130, 25),
        CandidateSpan("phone", 98, 112, 15),
        CandidateSpan("phone", 115, 131, 15),
    ]
    assert merge_candidate_spans(conflicting + overlapping) == [
        ("email", 0, 70),
        ("phone", 98, 112),
        ("phone", 115, 131),
    ]


def test_tagger_learns_custom_kinds_from_labelled_spans(spark):
    def make_example(seed):
        prefix = generate_prose(seed, 10 + seed % 9)
        code = f"{seed % 97}/{seed * 37 % 1000}"
        span = {"kind": "file", "start": len(prefix) + 1, "end": len(prefix + code) + 1}
        return f"{prefix} {code} {generate_prose(-seed, 9)}", [span]

    labelled_df = create_small_df(
        spark,
        [*map(make_example, range(600)), (None, None)],
        f"text string, spans {SPANS_TYPE}",
    )
    text, (span,) = make_example(7001)
    assert Tagger.fit(labelled_df, n_steps=120).tag([text]) == [[tuple(span.values())]]
    with pytest.raises(ValidationError):
        Tagger.fit(labelled_df.limit(0))


def test_redacts_standard_and_nonstandard_formats_and_preserves_clean_text(
    spark, tagger
):
    long_text = generate_prose(5, 40_000)
    clean_text = (
        "on 2024-01-15 at 12:30 we paid 1,250.00 for version 3.11.2 of example.com"
    )
    cases = {
        "\N{GRINNING FACE} ann@example.com, 10.0.0.1 or +1 555 010-9999": "\N{GRINNING FACE} [EMAIL], [IP] or [PHONE]",
        "write to nora [at] example [dot] com or call (555) 010-2345 today": "write to [EMAIL] or call [PHONE] today",
        "both a card and a phone: +4222222222222 here": "both a card and a phone: [PHONE] here",
        f"{long_text} 555-010-2345": f"{long_text} [PHONE]",
        clean_text: clean_text,
        **{text: text or "" for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_personal_data(make_texts_df(spark, cases), tagger)
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == list(
        cases.values()
    )


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark, tagger):
    rows = [(None, "call 555-010-2345 or write to a@b.org")] * 2
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string"), "spans"
    )
    actual = (
        find_personal_data(docs, tagger)
        .select("pattern_spans", "spans", "record")
        .collect()
    )
    assert (
        actual
        == [([("email", 30, 37)], [("email", 30, 37), ("phone", 5, 17)], "own")] * 2
    )
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def test_corpus_report_matches_reference_spans(spark, medium_dir):
    documents = collect_sorted_by_id(read_table(spark, medium_dir, "documents"))
    for row, document in zip(
        collect_sorted_by_id(queries.personal_data_report(spark, medium_dir)),
        documents,
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(document.text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", document.text) or not row.spans
        )
