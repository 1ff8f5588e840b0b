"""Tests for clustering, cluster quality metrics and proxy labels."""

import numpy as np
import pytest
from pytest import approx

from tests.support import (
    NAN,
    collect_by_key,
    make_ledger_df,
    pairwise_silhouettes,
    run_sql,
    standardised,
    collect_column,
)
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.learning.kmeans import Segmenter
from txrisk.operators.cluster_quality import Clustering
from txrisk.operators.segments import (
    find_least_engaged_cluster,
    score_cluster_engagement,
)
from txrisk.plans.proxy_labels import derive_proxy_labels, export_proxy_labels
from txrisk.plans.segment_studies import adjusted_rand_index, measure_stability
from txrisk.queries import labels, segments
from txrisk.schema import RFM_FEATURES
from txrisk.sources.tables import CSV_OPTIONS, read_table
from txrisk.stages import load_model

RFM_DDL = (
    "account_id string, recency_days double, frequency double, monetary_total double"
)


def make_accounts_df(spark, points):
    return create_small_df(
        spark, [(f"a{index}", *point) for index, point in enumerate(points)], RFM_DDL
    )


def make_blobs(n_per_cluster):
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            rng.normal(center, 1, (n_per_cluster, 3))
            for center in ([90, 5, 5], [10, 40, 40], [10, 90, 5])
        ]
    )


def squared_distances(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def reference_min_inertia(points, k):
    """Return the lowest inertia over repeated runs of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(60):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            min_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        for _ in range(30):
            cluster_ids = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [
                    points[cluster_ids == cluster].mean(axis=0)
                    for cluster in np.unique(cluster_ids)
                ]
            )
        min_inertia = min(
            min_inertia, squared_distances(points, centers).min(axis=1).sum()
        )
    return min_inertia


def assert_good_clustering(points, cluster_ids, k):
    distances = squared_distances(
        points,
        np.array([points[cluster_ids == cluster].mean(axis=0) for cluster in range(k)]),
    )
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert assigned_distances.sum() <= 1.02 * reference_min_inertia(points, k)
    return assigned_distances


def load_cluster_assignments(data_dir):
    rows = sorted(run_sql(segments.ASSIGN_SEGMENTS_SQL, data_dir)[1])
    return standardised(np.array([row[1:4] for row in rows], dtype=float)), np.array(
        [row[4] for row in rows]
    )


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    accounts_df = make_accounts_df(spark, make_blobs(3000))
    model = Segmenter().fit(accounts_df)
    cluster_ids = np.array(
        collect_column(model.transform(accounts_df), "cluster_id")
    ).reshape(3, -1)
    assert (
        sorted(cluster_ids[:, 0]) == [0, 1, 2]
        and (cluster_ids == cluster_ids[:, :1]).all()
        and model.sizes == [3000] * 3
    )
    assert np.array(Segmenter().fit(accounts_df.repartition(11)).centers) == approx(
        np.array(model.centers)
    )


def test_extreme_outlier_gets_its_own_cluster(spark):
    points = np.vstack(
        [np.random.default_rng(5).exponential(1, (20_000, 3)), [0, 1e4, -1e4]]
    )
    accounts_df = make_accounts_df(spark, points)
    model = Segmenter().fit(accounts_df)
    assert min(model.sizes) == 1
    assert_good_clustering(
        standardised(points),
        np.array(collect_column(model.transform(accounts_df), "cluster_id")),
        3,
    )


def test_no_empty_clusters_with_enough_distinct_points(spark):
    points = [(0.0, 0.0, 0.0)] * 40_000 + [(9.0, 0.0, 0.0)] * 40_000 + [(8.9, 0.0, 0.0)]
    assert Segmenter().fit(make_accounts_df(spark, points)).sizes == [40_000, 1, 40_000]


def test_identical_and_missing_feature_values_share_a_cluster(spark):
    accounts_df = make_accounts_df(
        spark, [(0.0, 0.0, 0.0), (None, NAN, 0.0), (0.0, 0.0, None)]
    )
    model = Segmenter().fit(accounts_df)
    assert (
        collect_column(model.transform(accounts_df), "cluster_id") == [0, 0, 0]
        and model.inertia == 0
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_ledger_segments_are_near_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(segments.kmeans_segments(spark, data_dir).collect())
    points, _ = load_cluster_assignments(data_dir)
    assert np.array([row[1:4] for row in rows]) == approx(points)
    assigned_distances = assert_good_clustering(
        points, np.array([row.cluster_id for row in rows]), 3
    )
    assert [row.squared_distance for row in rows] == approx(
        assigned_distances, abs=1e-9
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_stored_segment_silhouette_matches_pairwise_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points, cluster_ids = load_cluster_assignments(data_dir)
    exact_scores = pairwise_silhouettes(points, cluster_ids)
    expected = {
        str(cluster): exact_scores[cluster_ids == cluster]
        for cluster in np.unique(cluster_ids)
    } | {"All": exact_scores}
    assert collect_by_key(segments.segment_silhouette(spark, data_dir), "segment") == {
        name: (name, len(scores), approx(scores.mean(), abs=0.02))
        for name, scores in expected.items()
    }


def make_clustering(spark, points, cluster_ids):
    rows = [(int(cluster), *point) for cluster, point in zip(cluster_ids, points)]
    return Clustering.of(
        create_small_df(spark, rows, "cluster_id int, a double, b double"), ["a", "b"]
    )


def test_silhouette_meets_tight_tolerance_on_overlapping_clusters(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(size=(1500, 2)), np.zeros((500, 2)), [[40, 40]]])
    cluster_ids = np.r_[points[:-1, 0] + rng.normal(size=2000) > 0, 2].astype(int)
    exact_scores = pairwise_silhouettes(points, cluster_ids)
    expected = {
        cluster: exact_scores[cluster_ids == cluster].mean() for cluster in range(3)
    }
    assert make_clustering(spark, points, cluster_ids).silhouettes(
        tolerance=0.001
    ) == approx(expected, abs=0.001)


def test_silhouette_meets_tolerance_when_cells_span_multiple_blocks(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 2))
    cluster_ids = (points[:, 0] + rng.normal(size=400) > 0).astype(int)
    exact_scores = pairwise_silhouettes(points, cluster_ids)
    expected = {
        cluster: exact_scores[cluster_ids == cluster].mean() for cluster in range(2)
    }
    assert make_clustering(spark, points, cluster_ids).silhouettes(
        cells_per_block=40
    ) == approx(expected, abs=0.02)


def test_quality_metrics_for_single_and_coincident_clusters(spark):
    single_cluster = make_clustering(spark, [(0.0, 0.0), (0.0, 2.0)], [4, 4])
    assert single_cluster.compactness_table().collect() == [(4, 2, 1, 2, None, 2, None)]
    assert single_cluster.silhouette_table().collect() == [
        ("4", 2, None),
        ("All", 2, None),
    ]
    coincident_clusters = make_clustering(spark, [(1.0, 1.0)] * 4, [0, 0, 1, 1])
    assert (
        coincident_clusters.davies_bouldin() == 0
        and coincident_clusters.silhouettes() == {0: 0, 1: 0}
    )


def test_segment_count_selection_picks_highest_silhouette(spark, awkward_dir):
    points, _ = load_cluster_assignments(awkward_dir)
    rows = sorted(segments.segment_count_selection(spark, awkward_dir).collect())
    best_silhouette = max(row.silhouette for row in rows)
    for k in (3, 4):
        rows_for_k = [row for row in rows if row.k == k]
        distances = squared_distances(
            points, np.array([row[2:5] for row in rows_for_k])
        )
        cluster_ids = distances.argmin(axis=1)
        assert [row.n_accounts for row in rows_for_k] == list(
            np.bincount(cluster_ids)
        ) and len(rows_for_k) == k
        assert rows_for_k[0].inertia == approx(distances.min(axis=1).sum())
        assert rows_for_k[0].inertia <= 1.02 * reference_min_inertia(points, k)
        assert rows_for_k[0].silhouette == approx(
            pairwise_silhouettes(points, cluster_ids).mean(), abs=0.02
        )
        assert {row.is_chosen for row in rows_for_k} == {
            rows_for_k[0].silhouette == best_silhouette
        }


def test_finds_least_engaged_cluster(spark):
    ddl = "cluster_id int, frequency double, monetary_total double"
    means_df = create_small_df(
        spark, [(0, 25.0, 220e3), (1, 5.0, 130e3), (2, 30_005.0, -29_780e3)], ddl
    )
    scores = [
        row.engagement_score
        for row in sorted(score_cluster_engagement(means_df).collect())
    ]
    assert scores == approx([1 + 1 / 1500, 0.997, 1])
    assert find_least_engaged_cluster(means_df) == 1
    assert (
        find_least_engaged_cluster(
            create_small_df(spark, [(5, 1.0, 1.0), (3, 1.0, 1.0)], ddl)
        )
        == 3
    )
    with pytest.raises(ValidationError, match="frequency"):
        find_least_engaged_cluster(means_df.drop("frequency"))


def test_proxy_label_flags_least_engaged_cluster(spark, awkward_dir):
    accounts_pdf = (
        labels.proxy_label_export(spark, awkward_dir)
        .toPandas()
        .sort_values("account_id")
    )
    assert_good_clustering(
        load_cluster_assignments(awkward_dir)[0], accounts_pdf.cluster_id.to_numpy(), 3
    )
    means = accounts_pdf.groupby("cluster_id")[["frequency", "monetary_total"]].mean()
    high_risk_cluster = (
        ((means - means.min()) / (means.max() - means.min())).sum(axis=1).idxmin()
    )
    assert (
        accounts_pdf.is_high_risk == (accounts_pdf.cluster_id == high_risk_cluster)
    ).all()
    assert accounts_pdf.recency_days.isna().any()


def test_proxy_label_exports_are_complete_and_overwritten_on_rerun(
    spark, awkward_dir, output
):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    export_proxy_labels(ledger_df, output, k=2)
    accounts_df = export_proxy_labels(ledger_df, output)
    label_by_account = dict(accounts_df.select("account_id", "is_high_risk").collect())
    account_by_transaction = dict(
        ledger_df.select("transaction_id", "account_id").collect()
    )

    reader = spark.read.options(**CSV_OPTIONS)
    exported_dfs = {
        name: reader.csv(f"{output}/{name}")
        for name in ("rfm", "accounts", "transactions")
    }
    assert [df.count() for df in exported_dfs.values()] == [
        len(label_by_account),
        len(label_by_account),
        ledger_df.count(),
    ]
    for row in exported_dfs["transactions"].collect():
        assert int(row.is_high_risk) == label_by_account.get(
            account_by_transaction[row.transaction_id], 0
        )
    expected_counts = {"profiles": 3, "quality": 3, "crosstab": 4, "label_shares": 4}
    assert {
        name: spark.read.parquet(f"{output}/reports/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert load_model(spark, f"{output}/segmenter").stages[0].columns == list(
        RFM_FEATURES
    )


def test_proxy_label_agreement_with_known_labels(spark, awkward_dir):
    accounts_pdf = derive_proxy_labels(
        read_table(spark, awkward_dir, "ledger")
    ).accounts.toPandas()
    known_labels = dict(
        run_sql(
            "SELECT account_id, max(is_high_risk) FROM account_labels GROUP BY 1",
            awkward_dir,
        )[1]
    )
    actual = collect_by_key(
        labels.proxy_label_agreement(spark, awkward_dir), "cluster_id"
    )
    for (cluster, label), cluster_pdf in accounts_pdf.groupby(
        ["cluster_id", "is_high_risk"]
    ):
        matched_labels = cluster_pdf.account_id.map(known_labels).dropna()
        rates = (
            (matched_labels.mean(), (matched_labels == label).mean())
            if len(matched_labels)
            else (None, None)
        )
        assert actual[cluster][1:] == approx(
            (label, len(cluster_pdf), len(matched_labels), *rates)
        )


def test_proxy_label_requires_at_least_three_accounts(spark):
    rows = [
        {"account_id": f"a{index % 2}", "amount": float(index)} for index in range(9)
    ]
    with pytest.raises(ValidationError, match="3 accounts"):
        derive_proxy_labels(make_ledger_df(spark, rows))


def test_adjusted_rand_index():
    assert adjusted_rand_index({(0, 1): 5, (1, 0): 7}) == 1
    assert adjusted_rand_index({(0, 0): 2, (1, 1): 1, (1, 2): 1}) == approx(4 / 7)
    assert adjusted_rand_index(
        {(a, b): 10**9 for a in (0, 1) for b in (0, 1)}
    ) == approx(0, abs=1e-6)


def test_stability_distinguishes_well_separated_from_arbitrary_segments(spark):
    stable_rows = measure_stability(
        make_accounts_df(spark, make_blobs(100)), n_resamples=2
    ).collect()
    assert [row[2:] for row in stable_rows] == [
        (240, 300, 1, 1, 1, 1 / 3, 1 / 3, True)
    ] * 2
    angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    ring_df = make_accounts_df(
        spark, np.column_stack([np.zeros(300), np.cos(angles), np.sin(angles)])
    )
    assert (
        min(
            collect_column(
                measure_stability(ring_df, n_resamples=3), "adjusted_rand_index"
            )
        )
        < 0.9
    )


def test_ledger_segment_stability(spark, awkward_dir):
    rows = segments.segment_stability(spark, awkward_dir).collect()
    assert len(rows) == 5 and {row.n_accounts for row in rows} == {
        len(load_cluster_assignments(awkward_dir)[0])
    }
    assert all(0 <= row.high_risk_jaccard <= row.label_agreement <= 1 for row in rows)
