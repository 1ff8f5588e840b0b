"""Account segmentation queries: clustering, assignment to stored segments, and cluster evaluation."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.learning.kmeans import Segmenter
from txrisk.operators.cluster_quality import Clustering, with_centroid_distance
from txrisk.operators.labels import with_account_labels
from txrisk.operators.rfm import build_rfm_features
from txrisk.operators.segments import (
    StoredSegments,
    count_segment_migrations,
    label_crosstab,
    profile_segments,
    score_cluster_engagement,
)
from txrisk.plans.segment_studies import compare_segment_counts, measure_stability
from txrisk.queries.sql_parts import (
    STDDEV_OR_ONE_TEMPLATE,
    FEED_CTE,
    RFM_FEATURES_CTE,
    HISTORY_CTE,
    HIGH_RISK_ACCOUNTS_SUBQUERY,
    render_per_column,
    rfm_sql,
)
from txrisk.schema import RFM_FEATURES
from txrisk.session import materialize, new_work_folder
from txrisk.sources.tables import read_table
from txrisk.stages import Scaler
from txrisk.stages.persistence import fit_and_save

_SCALED_COLUMN_NAMES = dict(
    zip(RFM_FEATURES, ("recency_scaled", "frequency_scaled", "monetary_scaled"))
)


def _nearest_segment_sql(rfm_relation: str) -> str:
    return f"""
    SELECT f.*, cluster_id,
           {render_per_column("((coalesce(@, 0) - @_center) / @_scale) ^ 2", RFM_FEATURES, " + ")} AS squared_distance
    FROM {rfm_relation} f, segment_centers
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY squared_distance, cluster_id) = 1"""


_SEGMENT_ASSIGNMENT_CTES = f"{HISTORY_CTE}, {RFM_FEATURES_CTE}, assigned AS ({_nearest_segment_sql('figures')})"


def _compute_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rfm_features(read_table(spark, data_dir, "ledger"))


def _load_segments(spark: SparkSession, data_dir: str) -> StoredSegments:
    return StoredSegments.from_table(read_table(spark, data_dir, "segment_centers"))


def _build_stored_clustering(spark: SparkSession, data_dir: str) -> Clustering:
    accounts_df = materialize(assign_segments(spark, data_dir))
    return Clustering.of(
        Scaler(columns=RFM_FEATURES).fit(accounts_df).transform(accounts_df),
        RFM_FEATURES,
    )


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into three segments with k-means on standardised RFM features, and save the fitted model."""
    accounts_df = materialize(_compute_rfm_features(spark, data_dir))
    (segmenter,) = fit_and_save(
        Segmenter(), accounts_df, new_work_folder(spark, "segmenter")
    ).stages
    return with_centroid_distance(
        segmenter.points(accounts_df), RFM_FEATURES
    ).withColumnsRenamed(_SCALED_COLUMN_NAMES)


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between three and four segments by silhouette score."""
    return compare_segment_counts(_compute_rfm_features(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the segments and the proxy label across account resamples and k-means restarts."""
    return measure_stability(_compute_rfm_features(spark, data_dir))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to the stored segment with the nearest centroid, without refitting."""
    return _load_segments(spark, data_dir).assign(
        _compute_rfm_features(spark, data_dir)
    )


ASSIGN_SEGMENTS_SQL = f"WITH {_SEGMENT_ASSIGNMENT_CTES} SELECT * FROM assigned"


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and RFM summary statistics of each stored segment."""
    return profile_segments(assign_segments(spark, data_dir))


SEGMENT_PROFILE_SQL = f"""
WITH {_SEGMENT_ASSIGNMENT_CTES}
SELECT cluster_id, count(*) AS n_accounts, 100 * count(*) / (SELECT count(*) FROM assigned) AS account_pct,
       avg(recency_days) AS recency_mean, min(recency_days) AS recency_min, max(recency_days) AS recency_max,
       avg(frequency) AS frequency_mean, stddev_samp(frequency) AS frequency_std,
       min(frequency) AS frequency_min, max(frequency) AS frequency_max,
       avg(monetary_total) AS monetary_mean, stddev_samp(monetary_total) AS monetary_std,
       min(monetary_total) AS monetary_min, max(monetary_total) AS monetary_max
FROM assigned GROUP BY 1"""


def high_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored segment's engagement and flag the least engaged segment as high risk."""
    return score_cluster_engagement(assign_segments(spark, data_dir))


HIGH_RISK_SEGMENT_SQL = f"""
WITH {_SEGMENT_ASSIGNMENT_CTES},
means AS (
    SELECT cluster_id, avg(frequency) AS frequency_mean, avg(monetary_total) AS monetary_mean FROM assigned GROUP BY 1),
rated AS (
    SELECT *, {render_per_column("coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0)",
                    ["frequency_mean", "monetary_mean"], " + ")} AS engagement_score
    FROM means)
SELECT *, row_number() OVER (ORDER BY engagement_score, cluster_id) = 1 AS is_high_risk FROM rated"""


def segment_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stored segments against account risk labels, including totals."""
    labels_df = read_table(spark, data_dir, "account_labels")
    return label_crosstab(
        with_account_labels(assign_segments(spark, data_dir), labels_df)
    )


SEGMENT_LABEL_CROSSTAB_SQL = f"""
WITH {_SEGMENT_ASSIGNMENT_CTES}
SELECT coalesce(cluster_id::VARCHAR, 'All') AS segment, count(*) FILTER (NOT is_risky) AS n_low_risk,
       count(*) FILTER (is_risky) AS n_high_risk, count(*) AS n_total
FROM (SELECT cluster_id, account_id IN {HIGH_RISK_ACCOUNTS_SUBQUERY} AS is_risky FROM assigned) GROUP BY ROLLUP (cluster_id)"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation of the stored segments using the mean Euclidean silhouette score over all accounts."""
    return _build_stored_clustering(spark, data_dir).silhouette_table()


def segment_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia and Davies-Bouldin index of the stored segments."""
    return _build_stored_clustering(spark, data_dir).compactness_table()


SEGMENT_COMPACTNESS_SQL = f"""
WITH {_SEGMENT_ASSIGNMENT_CTES},
points AS (
    SELECT cluster_id, {render_per_column(f"(@ - avg(@) OVER ()) / (SELECT {STDDEV_OR_ONE_TEMPLATE} FROM assigned) AS @", RFM_FEATURES)}
    FROM assigned),
centroids AS (SELECT cluster_id, [{render_per_column("avg(@)", RFM_FEATURES)}] AS centroid FROM points GROUP BY 1),
shapes AS (
    SELECT cluster_id, centroid, count(*) AS n_accounts, avg(d) AS scatter, sum(d * d) AS inertia
    FROM (SELECT *, list_distance([{", ".join(RFM_FEATURES)}], centroid) AS d
          FROM points JOIN centroids USING (cluster_id))
    GROUP BY 1, 2),
rated AS (
    SELECT * EXCLUDE (centroid),
           (SELECT max(coalesce((a.scatter + b.scatter) / nullif(list_distance(a.centroid, b.centroid), 0), 0))
            FROM shapes b WHERE b.cluster_id != a.cluster_id) AS worst_ratio
    FROM shapes a)
SELECT *, sum(inertia) OVER () AS total_inertia, avg(worst_ratio) OVER () AS davies_bouldin FROM rated"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account transitions between stored segments after the feed is appended to the ledger."""
    ledger_df = read_table(spark, data_dir, "ledger")
    feed_df = read_table(spark, data_dir, "ledger_feed")
    return count_segment_migrations(ledger_df, feed_df, _load_segments(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""
WITH {_SEGMENT_ASSIGNMENT_CTES}, {FEED_CTE}, joint AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed),
later AS ({_nearest_segment_sql(f"({rfm_sql('joint')})")})
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY cluster_before) AS share_of_before FROM (
    SELECT coalesce(assigned.cluster_id::VARCHAR, 'new') AS cluster_before, later.cluster_id::VARCHAR AS cluster_after,
           count(*) AS n_accounts
    FROM later LEFT JOIN assigned USING (account_id) GROUP BY 1, 2)"""
