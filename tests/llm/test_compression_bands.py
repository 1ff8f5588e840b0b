"""Tests for the document quality rules."""

import base64
import random
import re

import zstandard
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import capture_executed_plans
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.compression_bands import (
    CompressionBand,
    QualityRules,
    assess_quality,
    fit_bands,
    tighten_rules,
)
from txrisk.sources.tables import read_table


def reference_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_noise(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(n_words)
    )


def test_base_metrics_match_reference(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \nx\n \nx\r\n<#> a b c a b c",
        generate_prose(1, 30) * 3,
    ]
    for row, text in zip(
        collect_sorted_by_id(assess_quality(make_texts_df(spark, texts))),
        texts,
        strict=True,
    ):
        assert row[2:8] == reference_base_metrics(text or "")
    documents = collect_sorted_by_id(read_table(spark, small_dir, "documents"))
    for row, document in zip(
        collect_sorted_by_id(queries.quality_report(spark, small_dir)),
        documents,
        strict=True,
    ):
        assert row[1:7] == reference_base_metrics(document.text) and not (
            row.base_failed and row.kept
        )


def test_rejects_low_quality_text_with_reason_and_keeps_prose(spark):
    log_text = " ".join(
        f"warning_from_the_scheduler_of_node_{number}" for number in range(300)
    )
    cases = {
        **{
            generate_prose(n_words, n_words): None
            for n_words in (50, 80, 300, 2000, 200_000)
        },
        generate_prose(0, 49): "too_short",
        "the same five words again " * 40: "repeated_words",
        log_text: "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_prose(1, 3000)} {generate_noise(400)}": "bad_chunks",
        f"{generate_prose(2, 3000)} {log_text}": "bad_chunks",
        f"{generate_prose(3, 6000)} {generate_noise(100)}": None,
    }
    rows = collect_sorted_by_id(
        assess_quality(make_texts_df(spark, cases)).drop("text")
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_compression_ratio_matches_zstandard_and_bounds_are_inclusive(spark):
    text = generate_prose(4, 200)
    ratio = (
        len(zstandard.ZstdCompressor(write_content_size=False).compress(text.encode()))
        - 9
    ) / len(text)
    (row,) = assess_quality(
        make_texts_df(spark, [text]),
        QualityRules(bands=[CompressionBand(1, ratio, ratio)]),
    ).collect()
    assert (row.compression_ratio, row.kept, row.n_chunks) == (ratio, True, 0)


def test_band_bounds_are_interpolated_on_log_length():
    rules = QualityRules(
        bands=[CompressionBand(10_000, 0.1, 0.5), CompressionBand(100, 0.3, 0.9)]
    )
    assert [rules.band(n_bytes)[1:] for n_bytes in (0, 1000, 10**9)] == [
        (0.3, 0.9),
        approx((0.2, 0.7)),
        (0.1, 0.5),
    ]


def test_fits_bands_to_non_prose_corpus(spark):
    noise_texts = [generate_noise(n_words) for n_words in range(120, 220)]
    bands = fit_bands(
        assess_quality(
            make_texts_df(spark, [*noise_texts, *[noise_texts[0]] * 300, None])
        )
    )
    assessed_df = assess_quality(
        make_texts_df(spark, [*noise_texts, generate_prose(1, 700)]),
        QualityRules(bands=bands, chunk_bytes=4096),
    )
    assert [band.n_bytes for band in bands] == [4096]
    assert [row.kept for row in collect_sorted_by_id(assessed_df)] == [True] * len(
        noise_texts
    ) + [False]


def test_tightened_rules_reject_padded_text_despite_many_near_duplicates(spark):
    clean = [generate_prose(seed, 500 + seed) for seed in range(150)] + [
        generate_prose(0, 60),
        generate_prose(0, 30_000),
    ]
    # Synthetic low-quality text: every word is followed by the same markup.
    padded = [
        generate_prose(seed, 270).replace(" ", "</td><td> ") for seed in range(200, 205)
    ]
    near_duplicates = [replace_random_words(padded[0], 1, seed) for seed in range(200)]
    docs = with_conflicting_columns(
        make_texts_df(spark, [*clean, *padded, *near_duplicates, *EDGE_CASE_TEXTS]),
        "kept",
        "step",
        "family",
    )
    rules = tighten_rules(docs)
    eval_df = make_texts_df(spark, clean + padded)

    assert all(row.kept for row in assess_quality(eval_df).collect())
    assert [
        row.reason for row in collect_sorted_by_id(assess_quality(eval_df, rules))
    ] == [None] * 152 + ["repetitive"] * 5
    assert rules == tighten_rules(docs.repartition(5))
    assert all(
        band.high == approx(QualityRules().band(band.n_bytes).high)
        for band in rules.bands
    )


def test_tightened_rules_reject_padded_text_when_length_buckets_are_sparse(spark):
    clean = [generate_prose(seed, round(100 * 1.05**seed)) for seed in range(70)]
    # Synthetic low-quality text: every word is followed by the same markup.
    padded = [
        generate_prose(n_words, n_words).replace(" ", "</td><td> ")
        for n_words in (130, 200, 270)
    ]
    docs = make_texts_df(spark, clean + padded)
    assert all(row.kept for row in assess_quality(docs).collect())
    rows = collect_sorted_by_id(assess_quality(docs, tighten_rules(docs)))
    assert [row.reason for row in rows] == [None] * 70 + ["repetitive"] * 3


def test_tighten_rules_keeps_default_bands_with_too_few_distinct_texts(spark):
    for texts in ([], [None, ""], [generate_prose(1, 300)] * 100):
        assert tighten_rules(make_texts_df(spark, texts)).bands == list(
            QualityRules().bands
        )


def test_keeps_high_quality_documents(spark, medium_dir):
    high_quality_df = read_table(spark, medium_dir, "labels").filter("quality = 1")
    report_df = (
        queries.quality_report(spark, medium_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert report_df.select("kept").distinct().collect() == [(True,)]


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs = create_small_df(
        spark, [(None, None), (None, None)], "doc_id long, body string"
    )
    docs = with_conflicting_columns(docs, "KEPT", "text")
    first, second = assess_quality(docs, text_column="body").collect()
    assert first == second
    assert (first.kept, first.reason, first.compression_ratio) == (
        False,
        "too_short",
        None,
    )
    assert (first.text, first.record, first["a.b"]) == ("own",) * 3
    assert assess_quality(docs.limit(0)).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    assert assess_quality(spark.sql("SELECT string(X'61FF2062') AS text")).select(
        "word_chars"
    ).first() == (3,)


def test_tighten_rules_uses_one_python_worker_per_task(spark):
    with capture_executed_plans(spark) as plans:
        tightened_rules = tighten_rules(
            create_small_df(
                spark,
                [(generate_prose(seed, 100),) for seed in range(40)],
                "text string",
            )
        )
    assert tightened_rules != QualityRules()
    assert [
        plan.split("Initial Plan")[0].count("ArrowEvalPython") for plan in plans
    ] == [1]
