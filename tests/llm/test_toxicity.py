"""Tests for positive-unlabelled (PU) toxicity scoring. The insults are made-up nonsense words."""

import random
import zlib

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import pairwise_auc
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.toxicity import ToxicityModel, risk_gradient
from txrisk.sources.tables import read_table

INSULTS = ("snork", "blatz", "grimp")


def make_document(seed):
    """Generate a document. Seeds divisible by 5 produce toxic text, with one inflected insult per 40 words."""
    rng = random.Random(seed)
    words = generate_prose(seed, rng.randint(40, 200)).split()
    if seed % 5 == 0:
        words[::40] = (
            rng.choice(INSULTS) + rng.choice(["", "s", "ish", "er"])
            for _ in words[::40]
        )
    return " ".join(words)


def score_texts(model, spark, texts):
    return np.array(
        [
            row.score
            for row in collect_sorted_by_id(
                model.score(make_texts_df(spark, texts)).drop("text")
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        replace_random_words(make_document(0), 1, seed) for seed in range(150)
    ]
    positives_df = make_texts_df(
        spark, [*map(make_document, range(0, 400, 5)), *near_duplicates, None, ""]
    )
    return ToxicityModel.fit(
        positives_df,
        make_texts_df(
            spark, [*map(make_document, range(1000, 1800)), *EDGE_CASE_TEXTS]
        ),
        prior=0.2,
    )


def test_classifies_held_out_texts_without_labelled_negatives(spark, model):
    seeds = np.arange(5000, 5500)
    predicted = score_texts(model, spark, map(make_document, seeds.tolist())) >= 0.7
    assert (
        predicted[seeds % 5 == 0].mean() > 0.95
        and predicted[seeds % 5 > 0].mean() < 0.01
    )


def test_detects_unseen_inflections_and_insults_at_end_of_long_text(spark, model):
    filler = "the of and " * 30_000
    unseen_score, toxic_suffix_score, clean_score = score_texts(
        model, spark, ["You SNORKLING!", filler + "blatz " * 80, filler]
    )
    assert unseen_score > 0.7 and toxic_suffix_score > 0.7 > clean_score


def test_gradient_descends_total_risk_unless_negative_risk_is_below_zero():
    is_positive = np.array([True, True, False, False, False])
    prior = 0.4

    def compute_risks(margins):
        loss = 1 / (1 + np.exp(-margins))
        return (
            prior * (1 - loss[is_positive]).mean(),
            loss[~is_positive].mean() - prior * loss[is_positive].mean(),
        )

    normal_margins = np.array([1.0, 0, 2, -1, 0])
    overfit_margins = np.array([4.0, 3, -4, -2, -3])
    assert compute_risks(normal_margins)[1] > 0 > compute_risks(overfit_margins)[1]
    for margins, objective in (
        (normal_margins, lambda z: sum(compute_risks(z))),
        (overfit_margins, lambda z: -compute_risks(z)[1]),
    ):
        numerical_gradient = [
            (objective(margins + step) - objective(margins - step)) / 2e-6
            for step in 1e-6 * np.eye(5)
        ]
        assert risk_gradient(margins, is_positive, prior) == approx(
            numerical_gradient, rel=1e-5
        )


def test_handles_edge_case_texts_null_ids_duplicates_column_conflicts_and_empty_input(
    spark, model
):
    assert len(set(score_texts(model, spark, EDGE_CASE_TEXTS))) == 1
    docs = with_conflicting_columns(
        create_small_df(spark, [(None, None)] * 2, "doc_id long, text string"), "score"
    )
    bias_only_score = approx(1 / (1 + np.exp(-model.bias)))
    assert (
        model.score(docs).select("score", "record").collect()
        == [(bias_only_score, "own")] * 2
    )
    assert model.score(docs.limit(0)).count() == 0


def test_score_equals_prior_when_fitted_without_positives(spark):
    docs = make_texts_df(spark, map(make_document, range(20)))
    assert score_texts(
        ToxicityModel.fit(docs.limit(0), docs, prior=0.2), spark, ["snork"]
    ) == approx([0.2])


def test_corpus_scores_have_high_held_out_auc_without_label_leakage(
    spark, medium_dir, output
):
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, medium_dir))
    labels_df = read_table(spark, medium_dir, "labels")
    for row in rows:
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(row.doc_id).encode()) % 3 == 1,
            row.score >= 0.7,
        )
    held_out_pairs = [
        (label.toxic, rows[label.doc_id].score)
        for label in labels_df.collect()
        if rows[label.doc_id].held_out
    ]
    assert pairwise_auc(*zip(*held_out_pairs)) > 0.85

    read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        f"{output}/documents.parquet"
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{output}/labels.parquet")
    assert collect_sorted_by_id(queries.toxicity_scores(spark, output)) == rows
