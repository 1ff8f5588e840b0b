"""Segmentation diagnostics: selecting the number of clusters and measuring cluster stability."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, create_small_df
from txrisk.learning.kmeans import Segmenter, SegmenterModel
from txrisk.operators.cluster_quality import Clustering
from txrisk.operators.sampling import train_test_split
from txrisk.operators.segments import find_least_engaged_cluster
from txrisk.schema import ACCOUNT_ID_COL, RFM_FEATURES
from txrisk.session import materialize, run_concurrently

# A cluster is commonly considered stable when its Jaccard similarity across resamples reaches this value (Hennig, 2007).
MIN_STABLE_JACCARD = 0.75


def compare_segment_counts(
    rfm_df: DataFrame, k_values: Sequence[int] = (3, 4), seed: int = defaults.SEED
) -> DataFrame:
    """Fit a clustering for each k and flag the one with the highest silhouette score. The first wins ties."""
    accounts_df = materialize(rfm_df)

    def fit_and_score(k: int) -> tuple[SegmenterModel, float | None]:
        model = Segmenter(k, seed=seed).fit(accounts_df)
        clustering = Clustering.of(model.points(accounts_df), RFM_FEATURES)
        return model, clustering.overall(clustering.silhouettes())

    results = dict(
        zip(
            k_values,
            run_concurrently(
                rfm_df.sparkSession, [partial(fit_and_score, k) for k in k_values]
            ),
        )
    )
    best_k = max(
        results, key=lambda k: -math.inf if results[k][1] is None else results[k][1]
    )
    rows = [
        (k, cluster_id, *center, size, model.inertia, silhouette, k == best_k)
        for k, (model, silhouette) in results.items()
        for cluster_id, (center, size) in enumerate(zip(model.centers, model.sizes))
    ]
    return create_small_df(
        rfm_df.sparkSession,
        rows,
        "k int, cluster_id int, recency_center double, frequency_center double, monetary_center double,"
        " n_accounts bigint, inertia double, silhouette double, is_chosen boolean",
    )


def measure_stability(
    rfm_df: DataFrame,
    n_resamples: int = 5,
    holdout_fraction: float = 0.2,
    k: int = defaults.N_SEGMENTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Repeat scaling, clustering and labelling on random subsamples of the accounts, each with a different seed.

    Each model is then applied to all accounts and compared with a baseline fitted on the full dataset. Clusters
    are compared by adjusted Rand index, and labels by agreement rate and Jaccard similarity.
    """
    accounts_df = materialize(rfm_df)

    def fit_resample(resample: int) -> tuple[SegmenterModel, int]:
        sample_df = accounts_df
        if resample:
            sample_df = materialize(
                train_test_split(
                    accounts_df,
                    holdout_fraction,
                    key=[ACCOUNT_ID_COL],
                    seed=seed + resample,
                )[0]
            )
        model = Segmenter(k, seed=seed + resample).fit(sample_df)
        return model, find_least_engaged_cluster(model.transform(sample_df))

    fits = run_concurrently(
        rfm_df.sparkSession,
        [partial(fit_resample, resample) for resample in range(n_resamples + 1)],
    )
    (baseline_model, baseline_high_risk_cluster), *resample_fits = fits
    assignments_df = accounts_df.selectExpr(
        f"{baseline_model.nearest()} AS baseline",
        f"array({', '.join(model.nearest() for model, _ in resample_fits)}) AS others",
    ).selectExpr("baseline", "posexplode(others) AS (resample, other)")
    assignment_counts = aggregate(
        assignments_df, assignments_df.columns, n="count(*)"
    ).collect()

    rows = []
    for index, (model, high_risk_cluster) in enumerate(resample_fits):
        contingency = {
            (row.baseline, row.other): row.n
            for row in assignment_counts
            if row.resample == index
        }
        fit_metadata = (
            index + 1,
            model.seed,
            sum(model.sizes),
            sum(contingency.values()),
        )
        rows.append(
            (
                *fit_metadata,
                adjusted_rand_index(contingency),
                *_compare_labels(
                    contingency, baseline_high_risk_cluster, high_risk_cluster
                ),
            )
        )
    return create_small_df(
        rfm_df.sparkSession,
        rows,
        "resample int, seed int, n_fitted_accounts bigint, n_accounts bigint, adjusted_rand_index double,"
        " label_agreement double, high_risk_jaccard double, baseline_high_risk_share double, high_risk_share double,"
        " is_stable boolean",
    )


def _compare_labels(
    contingency: Mapping[tuple[int, int], int],
    high_risk_cluster_a: int,
    high_risk_cluster_b: int,
) -> tuple:
    """Return the agreement rate, Jaccard similarity, both high-risk shares and a stability flag for two labellings."""
    total = sum(contingency.values())
    n_intersection = contingency.get((high_risk_cluster_a, high_risk_cluster_b), 0)
    n_high_risk_a = sum(
        n for (cluster, _), n in contingency.items() if cluster == high_risk_cluster_a
    )
    n_high_risk_b = sum(
        n for (_, cluster), n in contingency.items() if cluster == high_risk_cluster_b
    )
    n_union = n_high_risk_a + n_high_risk_b - n_intersection
    agreement = 1 - (n_union - n_intersection) / total
    jaccard = n_intersection / n_union
    return (
        agreement,
        jaccard,
        n_high_risk_a / total,
        n_high_risk_b / total,
        jaccard >= MIN_STABLE_JACCARD,
    )


def adjusted_rand_index(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index from a contingency table: 1 for identical clusterings, about 0 for independent ones."""
    sizes_a, sizes_b = Counter(), Counter()
    for (a, b), n in contingency.items():
        sizes_a[a] += n
        sizes_b[b] += n
    pairs_both, pairs_a, pairs_b = (
        sum(math.comb(n, 2) for n in counts.values())
        for counts in (contingency, sizes_a, sizes_b)
    )
    total_pairs = math.comb(sum(contingency.values()), 2)
    denominator = total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    return (
        2 * (total_pairs * pairs_both - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )
