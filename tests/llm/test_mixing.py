"""Tests for sampling data sources to match target mixture weights."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import session_settings
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.columns import word_count
from txrisk.llm.mixing import mix_sources, plain_text_weight, explode_copies
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txrisk.sources.tables import read_table


def make_docs_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, source string, n long, quality double"
    )


def run_mix_sources(docs, weights, **options):
    weights_df = create_small_df(
        docs.sparkSession, weights, "source string, weight double"
    )
    return mix_sources(docs, weights_df, col("n"), col("quality"), **options)


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_selection_matches_sorting_each_source_by_sampling_key(spark, broadcast_limit):
    rng = random.Random(1)
    sources = ["hot", "hot", "b", "", None]
    rows = [
        (i, rng.choice(sources), rng.randrange(500), rng.random()) for i in range(3000)
    ]
    docs = make_docs_df(spark, rows).withColumn(
        "bits", shiftrightunsigned(xxhash64(lit(7), "doc_id"), 12)
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        mixed = run_mix_sources(
            docs.repartition(5),
            [("hot", 1.0), ("b", 5.0), ("", 2.0), (None, 3.0)],
            seed=7,
        ).collect()
    assert len(mixed) == len(rows)
    for source_rows in group_by_source(mixed).values():
        epochs, remaining = divmod(
            source_rows[0].target, sum(row.n for row in source_rows)
        )
        for row in sorted(
            source_rows,
            key=lambda row: -math.log((row.bits + 0.5) / 2**52) / row.quality,
        ):
            is_selected = remaining > 0 and 2 * remaining >= row.n
            assert (row.copies, row.taken) == (epochs + is_selected, row.copies * row.n)
            remaining -= row.n


def test_excess_budget_is_redistributed_until_no_target_exceeds_epoch_cap(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "tiny", 10, 1.0),
            (2, "small", 95, 1.0),
            (3, "big", 400, 1.0),
            (4, "other", 495, 1.0),
        ],
    )
    weights = [(source, 1.0) for source in ("tiny", "small", "big", "other")]
    assert [
        row.target for row in collect_sorted_by_id(run_mix_sources(docs, weights))
    ] == approx([30, 285, 342.5, 342.5])
    assert [
        row.copies
        for row in run_mix_sources(docs, weights, budget=1e6, max_epochs=2).collect()
    ] == [2] * 4


def test_documents_are_sampled_in_proportion_to_quality_weight(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS n", "1 + 3 * (id % 2) AS quality"
    )
    taken = dict(
        run_mix_sources(docs, [("a", 1.0)], budget=1500)
        .groupBy("quality")
        .sum("taken")
        .collect()
    )
    assert sum(taken.values()) == 1500 and taken[4] / taken[1] == approx(4, rel=0.15)


def test_handles_edge_case_rows_weights_and_column_names(spark):
    rows = [
        (1, "a", 10, 1.0),
        (1, "a", 10, 1.0),
        (None, "a", 5, 1.0),
        (2, "a", None, 1.0),
        (3, "a", -4, 1.0),
    ]
    rows += [(4, "a", 50, None), (5, "a", 50, math.nan), (6, "a", 50, -1.0)]
    rows += [(7, "unlisted", 9, 1.0), (8, "nan", 9, 1.0)]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "size", "Target", "bucket"
    )
    mixed = run_mix_sources(
        docs, [("a", 1.0), ("a", 2.0), ("nan", math.nan), ("absent", 5.0)], budget=26
    )
    taken = sorted((row.doc_id or 0, row.taken) for row in mixed.collect())
    assert taken == [(0, 5), (1, 10), (1, 10), *((doc_id, 0) for doc_id in range(2, 9))]
    assert mixed.select("bucket", "plan", "key", "`a.b`").distinct().collect() == [
        ("own",) * 4
    ]
    assert run_mix_sources(docs.limit(0), [("a", 1.0)]).count() == 0


def test_explode_copies_emits_one_row_per_copy(spark):
    mixed = create_small_df(spark, [(1, 0), (2, 2)], "doc_id long, copies long")
    assert explode_copies(mixed).collect() == [(2, 2, 0), (2, 2, 1)]


def test_word_count_and_quality_weight_of_edge_case_and_long_texts(spark):
    docs = make_texts_df(spark, [*EDGE_CASE_TEXTS, "a " * 300_000, "#" + "a" * 49])
    metrics = docs.select(word_count(docs.text), plain_text_weight(docs.text)).collect()
    assert metrics == [
        (0, 1),
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 1),
        (5, 1),
        (300_000, 1),
        (1, 0.5),
    ]


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", None]
    docs = create_small_df(spark, zip(sorted_sources[::-1] * 2), "source string")
    assert dict(queries.assign_cyclic_weights(docs).collect()) == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3])
    )


def test_corpus_mix_meets_targets_without_python_udfs(spark, medium_dir, capsys):
    result = queries.source_mix(spark, medium_dir)
    rows = collect_sorted_by_id(result)
    documents = collect_sorted_by_id(read_table(spark, medium_dir, "documents"))
    assert [row.size for row in rows] == [
        len(document.text.encode().split()) for document in documents
    ]
    source_groups = group_by_source(rows).values()
    assert sum(group[0].target for group in source_groups) == approx(
        sum(row.size for row in rows)
    )
    for group in source_groups:
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert max(row.copies for row in group) <= min(
            min(row.copies for row in group) + 1, 3
        )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
