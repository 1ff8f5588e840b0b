"""Per-stage and end-to-end tests for the corpus pipeline. All PII is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_DDL,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import run_concurrently
from txrisk.frames import create_small_df
from txrisk.llm.bpe import BpeTokenizer

STAGES = dict(corpus_pipeline.STAGES)


def make_documents_df(spark, rows):
    document_rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in rows
    ]
    return create_small_df(spark, document_rows, DOCUMENT_DDL)


def test_pipeline_applies_every_stage(spark, output):
    clean_texts = {doc_id: generate_prose(doc_id, 100) for doc_id in range(12)}
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in clean_texts.items()]
    rows[1] = (1, f"{clean_texts[1]} ann@example.com", "b")
    rows += [
        (20, clean_texts[2], "c"),
        (21, replace_random_words(clean_texts[2], 1, 0), "c"),
        (22, "too short", "c"),
        (23, "again " * 99, "c"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{output}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, output)
    result = encoded_df.withColumn(
        "text", BpeTokenizer(spark).decode(col("token_ids"))
    ).collect()
    assert Counter(row.source for row in result) == {"a": 2, "b": 4, "c": 6}
    assert all(
        row.text == clean_texts[row.doc_id] + " [EMAIL]" * (row.doc_id == 1)
        for row in result
    )
    assert all(row.n_tokens == len(row.token_ids) for row in result)


@pytest.fixture(scope="module")
def on_odd_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, generate_prose(1, 60), "a"),
        (3, generate_prose(2, 30_000), "a"),
    ]
    rows += [(4, generate_prose(3, 60), "a")] * 2
    docs = make_documents_df(spark, rows).withColumn("source", lit(None).cast("string"))
    docs = with_conflicting_columns(
        docs, "kept", "copies", "size", "spans", "token_ids"
    )
    return run_concurrently(
        lambda name: STAGES[name](spark, docs, "").collect(), STAGES
    )


@pytest.fixture(scope="module")
def on_no_rows(spark):
    return run_concurrently(
        lambda name: STAGES[name](spark, make_documents_df(spark, []), "").collect(),
        STAGES,
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("jaccard_join", [1, 2, None, 3, 4]),
        ("pii", [1, 2, None, 3, 4, 4]),
        ("mix_sources", [1, 2, None, 3, 4, 4]),
        ("bpe", [1, 2, None, 3, 4, 4]),
    ],
)
def test_stage_handles_nulls_long_texts_duplicates_and_column_conflicts(
    on_odd_rows, name, ids
):
    rows = on_odd_rows[name].result()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert name == "bpe" or list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(on_no_rows, name):
    assert on_no_rows[name].result() == []
