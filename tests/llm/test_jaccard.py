"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.jaccard import JaccardJoin, Similarity, drop_near_duplicates, matrix
from txrisk.llm.jaccard.components import connected_components
from txrisk.llm.jaccard.groups import Group
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txrisk.sources.tables import read_table


def shingle_sets(texts, width):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]


def is_link(first, second, percent):
    return bool(first) and 100 * len(first & second) >= percent * (
        len(first) + len(second) - len(first & second)
    )


def brute_force_links(sets, percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_link(sets[a], sets[b], percent)
    ]


def brute_force_components(texts, similarity):
    sets = shingle_sets(texts, similarity.shingle_words)
    labels = np.arange(len(sets))
    for pair in brute_force_links(sets, similarity.percent):
        low, high = sorted(labels[list(pair)])
        labels[labels == high] = low
    return [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold clusters, a chain, nested texts, a shared passage, duplicates and edge cases."""
    rng = random.Random(5)
    base_text = generate_prose(100, 120)
    passage = generate_prose(101, 150)
    long_doc_words = generate_prose(102, 400).split()
    texts = [
        replace_random_words(generate_prose(seed % 12, 100), rng.randrange(5), seed)
        for seed in range(70)
    ]
    texts += [
        replace_random_words(base_text, rng.choice([1, 1, 1, 2, 3]), seed)
        for seed in range(90)
    ]
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 150, 4)
    ]
    texts += [" ".join(long_doc_words[-length:]) for length in range(10, 100, 4)]
    texts += [
        f"{passage} {generate_prose(200 + length, length)}"
        for length in range(1, 60, 2)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "two words",
        "words two",
        base_text,
        base_text.upper(),
        *[generate_prose(103, 40)] * 20,
    ]
    rng.shuffle(texts)
    return texts


NEAR_DUPLICATE_CORPUS = make_near_duplicate_corpus()


@pytest.mark.parametrize(
    ("similarity", "group_size", "broadcast_limit"),
    [
        (Similarity(3, 90), 8, "10000000"),
        (Similarity(), 3, "10000000"),
        (Similarity(2, 40), 256, "0"),
    ],
)
def test_components_match_brute_force(spark, similarity, group_size, broadcast_limit):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        actual = collect_sorted_by_id(
            JaccardJoin(
                make_texts_df(spark, NEAR_DUPLICATE_CORPUS), similarity, group_size
            ).components()
        )
    assert actual == brute_force_components(NEAR_DUPLICATE_CORPUS, similarity)


def test_classes_and_class_links_match_brute_force(spark):
    join = JaccardJoin(
        make_texts_df(spark, NEAR_DUPLICATE_CORPUS), Similarity(3, 85), group_size=8
    )
    sets = shingle_sets(NEAR_DUPLICATE_CORPUS, 3)
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert [row.class_id for row in collect_sorted_by_id(join.classes())] == class_ids
    expected_links = [
        (a, b)
        for a, b in brute_force_links(sets, 85)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert sorted(join.class_links().collect()) == expected_links


def make_group(sets, first_id):
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    return Group(
        first_id + np.arange(len(sets)),
        np.array(list(map(len, sets))),
        tokens,
        np.unique(tokens),
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    *[st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=4)] * 2,
    st.integers(1, 100),
)
def test_linked_groups_pass_prefix_filter_and_verification_finds_all_links(
    sets, other_sets, percent
):
    similarity = Similarity(1, percent)
    groups = (make_group(sets, 0), make_group(other_sets, 10))
    links = {
        (a, 10 + b)
        for a, x in enumerate(sets)
        for b, y in enumerate(other_sets)
        if is_link(x, y, percent)
    }
    assert set(zip(*groups[1].open_for(groups[0], similarity))) == links
    if links:
        shared_tokens = np.intersect1d(*(group.union for group in groups))
        cells, other_cells = (
            dict(
                zip(
                    *group.prefix_cells(
                        shared_tokens, 2 + shared_tokens % 3, similarity
                    )
                )
            )
            for group in groups
        )
        assert any(
            cells[token] or other_cells[token] for token in cells.keys() & other_cells
        )


def test_large_near_duplicate_cluster_is_split_without_all_pairs_comparison(
    spark, monkeypatch
):
    base_text = generate_prose(1, 200)
    real_candidate_pairs = matrix._candidate_pairs
    stats = {}

    def spy(groups, similarity):
        pairs_df = real_candidate_pairs(groups, similarity)
        stats.update(
            n_pairs=pairs_df.count(),
            largest=groups.selectExpr("max(size(content.members))").first()[0],
        )
        return pairs_df

    monkeypatch.setattr(matrix, "_candidate_pairs", spy)
    docs = make_texts_df(
        spark, [replace_random_words(base_text, 1, seed) for seed in range(2000)]
    )
    assert JaccardJoin(docs, group_size=20).components().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert stats["n_pairs"] < 500 and stats["largest"] < 60


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        (leaf, 9999) for leaf in range(1000, 3000)
    ]
    labels = dict(
        connected_components(
            create_small_df(spark, edges, "low long, high long")
        ).collect()
    )
    assert labels == dict.fromkeys(range(300), 0) | dict.fromkeys(
        [*range(1000, 3000), 9999], 1000
    )


def test_deduplication_handles_null_ids_duplicates_long_texts_and_column_conflicts(
    spark,
):
    short_text = generate_prose(1, 80)
    other_text = generate_prose(2, 80)
    long_text = generate_prose(3, 60_000)
    expected_rows = [
        (-1, short_text),
        (None, short_text),
        (None, short_text),
        (5, None),
        (6, None),
    ]
    expected_rows += [(7, long_text), (9, f"{long_text} {generate_prose(4, 30_000)}")]
    duplicate_rows = [
        (-1, short_text),
        (2, short_text + " more"),
        (2, other_text),
        (3, other_text + " more"),
        (8, replace_random_words(long_text, 300, 0)),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, duplicate_rows + expected_rows, "id long, body string"),
        "duplicate",
        "doc_id",
    )
    result_df = drop_near_duplicates(docs, id_column="id", text_column="body")
    assert result_df.columns == docs.columns
    assert_same_rows(result_df.select("id", "body").collect(), expected_rows)


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(make_texts_df(spark, [])).components().collect() == []


def test_corpus_components_match_brute_force(spark, small_dir):
    texts = [
        document.text
        for document in collect_sorted_by_id(read_table(spark, small_dir, "documents"))
    ]
    actual = collect_sorted_by_id(queries.near_duplicate_components(spark, small_dir))
    assert actual == brute_force_components(texts, Similarity(3, 90))
