"""Tests for I-Match fingerprints."""

import math
import re
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import regex
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import session_settings, collect_column
from txrisk.frames import create_small_df
from txrisk.llm.fingerprints import DEFAULT_TIERS, Lexicon, Tier, fingerprint_similarity
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING

ORIGINALS = [generate_prose(seed, 400) for seed in range(60)]
TEXTS = [
    *ORIGINALS,
    *(replace_random_words(text, 2, 0) for text in ORIGINALS[:20]),
    ORIGINALS[0].upper(),
    *EDGE_CASE_TEXTS,
]
IDF_BAND = 1.0, 4.0


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def decode_subsets(codes):
    """Yield the configured sampling fraction and the terms of each lexicon subset."""
    offset = 0
    for fraction, n_subsets in DEFAULT_TIERS:
        bit_width = n_subsets.bit_length()
        for subset_id in range(1, n_subsets + 1):
            yield fraction, {
                term
                for term, code in codes.items()
                if (code >> offset) % 2**bit_width == subset_id
            }
        offset += bit_width


def compute_similarities(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    return collect_column(
        pairs_df.select(fingerprint_similarity(pairs_df.a, pairs_df.b).alias("x"))
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(make_texts_df(spark, TEXTS), IDF_BAND)


@pytest.fixture(scope="module")
def fingerprints_of(spark, lexicon):
    return lambda texts: [
        row.fingerprint
        for row in collect_sorted_by_id(
            lexicon.fingerprint(make_texts_df(spark, texts))
        )
    ]


def test_lexicon_has_sorted_idf_band_terms_and_configured_subset_fractions(lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in extract_terms(text))
    in_band = {
        term
        for term, n in doc_frequencies.items()
        if IDF_BAND[0] <= math.log(len(TEXTS) / n) <= IDF_BAND[1]
    }
    codes = dict(lexicon.terms.table.collect())
    assert sorted(codes, key=codes.get) == sorted(in_band) and "the" not in codes
    for fraction, terms in decode_subsets(codes):
        assert len(terms) / len(codes) == approx(fraction, abs=0.04)


@pytest.mark.parametrize(
    "tiers",
    [[], [Tier(0.5, 3)], [Tier(0.5)] * 33],
    ids=["none", "overfull", "too many"],
)
def test_rejects_invalid_tiers(spark, tiers):
    with pytest.raises(ValueError):
        Lexicon.fit(make_texts_df(spark, []), tiers=tiers)


def test_signatures_match_iff_subset_terms_match(lexicon, fingerprints_of):
    codes = dict(lexicon.terms.table.collect())
    subsets = [set(codes), *(terms for _, terms in decode_subsets(codes))]
    texts = TEXTS[: -len(EDGE_CASE_TEXTS)]
    signatures_with_terms = [
        list(
            zip(
                fingerprint.split(":"),
                (terms & subset for subset in subsets),
                strict=True,
            )
        )
        for fingerprint, terms in zip(fingerprints_of(texts), map(extract_terms, texts))
    ]
    for first, second in combinations(signatures_with_terms, 2):
        for (signature, terms), (other_signature, other_terms) in zip(first, second):
            assert (signature == other_signature, bool(signature)) == (
                terms == other_terms,
                bool(terms),
            )


def test_fingerprint_ignores_order_case_and_out_of_band_terms_in_long_text(
    fingerprints_of,
):
    text = ORIGINALS[30]
    assert (
        len(
            set(
                fingerprints_of(
                    [
                        text,
                        " ".join(text.upper().split()[::-1]),
                        "the unheard " * 100_000 + text,
                    ]
                )
            )
        )
        == 1
    )


def test_similarity_decreases_with_more_edits(spark, fingerprints_of):
    originals = fingerprints_of(ORIGINALS)
    edited = [
        fingerprints_of([replace_random_words(text, n_edits, 1) for text in ORIGINALS])
        for n_edits in (0, 4, 100)
    ]
    same, close, far, unrelated = (
        mean(compute_similarities(spark, zip(originals, fingerprints)))
        for fingerprints in [*edited, originals[1:]]
    )
    assert same == 1 > close > far + 0.2 > unrelated + 0.3 and unrelated < 0.02
    assert compute_similarities(spark, [("a:b::c:", "a:x::c:d"), ("a", None)]) == [
        0.5,
        None,
    ]


def test_at_least_90_percent_of_half_replaced_texts_share_a_signature(
    spark, fingerprints_of
):
    halves = [text[: len(text) // 2] for text in ORIGINALS]
    spliced = fingerprints_of(
        [f"{first} {second}" for first, second in zip(halves, halves[1:])]
    )
    assert (
        mean(
            similarity > 0
            for similarity in compute_similarities(
                spark, zip(fingerprints_of(ORIGINALS), spliced)
            )
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("n_words", "n_edits"), [(400, 0), (400, 1), (400, 10), (30, 1)]
)
def test_detects_near_duplicates_when_cluster_is_a_third_of_the_corpus(
    spark, n_words, n_edits
):
    text = generate_prose(1000, n_words)
    docs = make_texts_df(
        spark,
        [
            *ORIGINALS,
            *(replace_random_words(text, n_edits, seed) for seed in range(30)),
        ],
    )
    fitted_lexicon = Lexicon.fit(docs)
    probes_df = make_texts_df(
        spark,
        [
            text,
            replace_random_words(text, 1, 0),
            f"{text} {ORIGINALS[0][: len(text)]}",
            ORIGINALS[1],
        ],
    )
    base, *others = collect_sorted_by_id(fitted_lexicon.fingerprint(probes_df))
    near, extended, unrelated = compute_similarities(
        spark, [(base.fingerprint, other.fingerprint) for other in others]
    )
    codes = dict(fitted_lexicon.terms.table.collect())
    background_frequencies = Counter(
        term for original in ORIGINALS for term in extract_terms(original)
    )
    assert {
        term
        for term in extract_terms(text)
        if background_frequencies[term] <= len(ORIGINALS) / 10
    } <= set(codes)
    assert near > 0.5 and extended > unrelated == 0
    assert dict(Lexicon.fit(docs.repartition(7)).terms.table.collect()) == codes


def test_lexicon_keeps_terms_unique_to_a_large_duplicate_cluster(spark):
    docs = make_texts_df(spark, [*ORIGINALS, *["the only text with these words"] * 30])
    assert set(dict(Lexicon.fit(docs, (2.0, 3.0)).terms.table.collect())) & {
        "the",
        "only",
        "text",
    } == {"only", "text"}


def test_texts_without_lexicon_terms_fall_back_to_content_hash(fingerprints_of):
    null, empty, *others = fingerprints_of(EDGE_CASE_TEXTS)
    assert null == empty and len({empty, *others}) == len(EDGE_CASE_TEXTS) - 1


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(
    spark, lexicon, fingerprints_of
):
    rows = [(None, ORIGINALS[0]), (5, ORIGINALS[1]), (5, ORIGINALS[1])]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "term long, text string"), "code", "known", "key_0"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        actual = lexicon.fingerprint(docs, keys=["term"]).drop("n_terms").collect()
    assert len(actual) == 2 and dict(actual) == dict(
        zip([None, 5], fingerprints_of(ORIGINALS[:2]))
    )
    assert (
        Lexicon.fit(docs.limit(0)).fingerprint(docs.limit(0), keys=["term"]).count()
        == 0
    )


def test_prepartitioned_input_needs_no_extra_shuffle_or_python_udf(
    spark, lexicon, capsys
):
    lexicon.fingerprint(make_texts_df(spark, TEXTS).repartition("doc_id")).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_lexicon_term_text_is_dropped_before_aggregation(spark, lexicon, capsys):
    lexicon.fingerprint(make_texts_df(spark, TEXTS)).explain("formatted")
    aggregate_input = re.search(
        r"ObjectHashAggregate\nInput.*", capsys.readouterr().out
    )[0]
    assert re.findall(r"(\w+)#", aggregate_input) == ["key_0", "code", "content"]
