"""Assign accounts to stored segments and profile a segmentation."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import greatest

from txrisk.errors import ValidationError
from txrisk.frames import (
    aggregate,
    collect_at_most,
    require_columns,
    create_small_df,
    with_columns,
)
from txrisk.functions.sql import literal
from txrisk.functions.times import as_timestamp_ntz, elapsed_days
from txrisk.operators.rfm import aggregate_account_activity
from txrisk.schema import (
    ACCOUNT_ID_COL,
    CLUSTER_COL,
    LABEL_COL,
    RFM_FEATURES,
    TIMESTAMP_COL,
)

MAX_SEGMENTS = 1024


@dataclass(frozen=True)
class StoredSegments:
    """Stored segment centroids: per cluster id, a (center, scale) pair for each RFM feature in its original unit."""

    centers: dict[int, list[tuple[float, float]]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "StoredSegments":
        """Load segments from a table with `cluster_id`, `<feature>_center` and `<feature>_scale` columns."""
        rows = collect_at_most(df, MAX_SEGMENTS, "segments")
        if not rows:
            raise ValidationError("There are no stored segments")
        return cls(
            {
                row[CLUSTER_COL]: [
                    (row[f"{f}_center"], row[f"{f}_scale"]) for f in RFM_FEATURES
                ]
                for row in rows
            }
        )

    def nearest(self, feature_columns: tuple[str, ...] = RFM_FEATURES) -> str:
        """Return a SQL expression for the nearest segment's `squared_distance` and `cluster_id`; ties go to the lowest id."""
        candidates = []
        for cluster_id, feature_params in self.centers.items():
            terms = [
                f"pow(({column} - {literal(center)}) / {literal(scale)}, 2)"
                for column, (center, scale) in zip(feature_columns, feature_params)
            ]
            candidates.append(
                f"struct({' + '.join(terms)} AS squared_distance, bigint({cluster_id}) AS {CLUSTER_COL})"
            )
        return f"array_min(array({', '.join(candidates)}))"

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the nearest segment's `cluster_id` and `squared_distance` to a table of RFM features."""
        return rfm_df.selectExpr("*", f"{self.nearest()} AS _nearest").selectExpr(
            "* EXCEPT (_nearest)",
            f"_nearest.{CLUSTER_COL}",
            "_nearest.squared_distance",
        )


def profile_segments(accounts: DataFrame) -> DataFrame:
    """Return each cluster's size and summary statistics for recency, frequency and spend."""
    require_columns(accounts, [CLUSTER_COL, *RFM_FEATURES], "The account table")
    profile_df = aggregate(
        accounts,
        [CLUSTER_COL],
        n_accounts="count(*)",
        recency_mean="avg(recency_days)",
        recency_min="min(recency_days)",
        recency_max="max(recency_days)",
        frequency_mean="avg(frequency)",
        frequency_std="stddev_samp(frequency)",
        frequency_min="min(frequency)",
        frequency_max="max(frequency)",
        monetary_mean="avg(monetary_total)",
        monetary_std="stddev_samp(monetary_total)",
        monetary_min="min(monetary_total)",
        monetary_max="max(monetary_total)",
    )
    clusters = sorted(collect_at_most(profile_df, MAX_SEGMENTS, "segments"))
    pct_expr = f"100D * n_accounts / {sum(cluster.n_accounts for cluster in clusters)} AS account_pct"
    clusters_df = create_small_df(
        accounts.sparkSession, clusters, profile_df.schema.toDDL()
    )
    return clusters_df.selectExpr(
        CLUSTER_COL, "n_accounts", pct_expr, f"* EXCEPT ({CLUSTER_COL}, n_accounts)"
    )


def score_cluster_engagement(accounts: DataFrame) -> DataFrame:
    """Score each cluster from 0 to 2 by its mean frequency and spend, and flag the lowest-scoring one as high risk."""
    require_columns(
        accounts, [CLUSTER_COL, "frequency", "monetary_total"], "The account table"
    )
    means_df = aggregate(
        accounts,
        [CLUSTER_COL],
        frequency_mean="avg(frequency)",
        monetary_mean="avg(monetary_total)",
    )
    clusters = sorted(collect_at_most(means_df, MAX_SEGMENTS, "segments"))
    scores = engagement_scores(clusters)
    rows = [
        (*cluster, scores[i], i == scores.index(min(scores)))
        for i, cluster in enumerate(clusters)
    ]
    return create_small_df(
        accounts.sparkSession,
        rows,
        f"{means_df.schema.toDDL()}, engagement_score double, {LABEL_COL} boolean",
    )


def engagement_scores(clusters: list[Row]) -> list[float]:
    """Return the sum of the min-max scaled `frequency_mean` and `monetary_mean` for each cluster."""
    frequency = _min_max_scale([cluster.frequency_mean for cluster in clusters])
    spend = _min_max_scale([cluster.monetary_mean for cluster in clusters])
    return [a + b for a, b in zip(frequency, spend)]


def _min_max_scale(values: list[float]) -> list[float]:
    """Scale `values` to [0, 1], or return zeros if they are all equal within floating-point tolerance."""
    low = min(values, default=0.0)
    high = max(values, default=0.0)
    if math.isclose(low, high, rel_tol=1e-12):
        return [0.0] * len(values)
    return [(value - low) / (high - low) for value in values]


def find_least_engaged_cluster(accounts: DataFrame) -> int | None:
    """Return the id of the high-risk cluster, or None if there are no accounts."""
    high_risk_row = score_cluster_engagement(accounts).filter(LABEL_COL).first()
    return high_risk_row[CLUSTER_COL] if high_risk_row else None


def label_least_engaged(accounts: DataFrame) -> DataFrame:
    """Add `is_high_risk`: 1 for accounts in the least engaged cluster, otherwise 0."""
    return with_columns(
        accounts,
        {
            LABEL_COL: f"int({CLUSTER_COL} <=> {literal(find_least_engaged_cluster(accounts))})"
        },
    )


def label_crosstab(accounts: DataFrame) -> DataFrame:
    """Count low- and high-risk accounts per cluster, with a total row named 'All'."""
    counts_df = aggregate(
        accounts,
        [CLUSTER_COL],
        low=f"count_if({LABEL_COL} = 0)",
        high=f"count_if({LABEL_COL} = 1)",
    )
    counts = {
        str(row[CLUSTER_COL]): (row.low, row.high)
        for row in collect_at_most(counts_df, MAX_SEGMENTS, "segments")
    }
    counts["All"] = (
        sum(low for low, _ in counts.values()),
        sum(high for _, high in counts.values()),
    )
    return create_small_df(
        accounts.sparkSession,
        [(segment, low, high, low + high) for segment, (low, high) in counts.items()],
        "segment string, n_low_risk bigint, n_high_risk bigint, n_total bigint",
    )


def count_segment_migrations(
    ledger: DataFrame, batch: DataFrame, segments: StoredSegments
) -> DataFrame:
    """Count accounts by their segment before and after `batch` is added.

    Accounts that appear only in the batch have `cluster_before` set to 'new'. Each table is aggregated once, and the
    updated RFM features are computed by merging the two aggregates.
    """

    def aggregate_activity(transactions: DataFrame, prefix: str) -> DataFrame:
        return aggregate_account_activity(
            transactions.filter(f"{ACCOUNT_ID_COL} IS NOT NULL")
        ).selectExpr(
            ACCOUNT_ID_COL,
            f"last_transaction_date AS {prefix}_last",
            f"frequency AS {prefix}_n",
            f"monetary_total AS {prefix}_total",
        )

    ledger_max_ts, batch_max_ts = (
        df.selectExpr(f"max({as_timestamp_ntz(TIMESTAMP_COL)})").scalar()
        for df in (ledger, batch)
    )
    accounts = (
        aggregate_activity(ledger, "old")
        .join(aggregate_activity(batch, "new"), ACCOUNT_ID_COL, "full")
        .withColumns(
            {
                "old_end": ledger_max_ts,
                "joint_end": greatest(ledger_max_ts, batch_max_ts),
            }
        )
    )
    rfm_df = accounts.selectExpr(
        f"coalesce({elapsed_days('old_last', 'old_end')}, 0) AS old_recency",
        "old_n",
        "old_total",
        f"coalesce({elapsed_days('greatest(old_last, new_last)', 'joint_end')}, 0) AS joint_recency",
        "coalesce(old_n, 0) + coalesce(new_n, 0) AS joint_n",
        "coalesce(old_total, 0) + coalesce(new_total, 0) AS joint_total",
    )
    before_expr, after_expr = (
        segments.nearest((f"{prefix}_recency", f"{prefix}_n", f"{prefix}_total"))
        for prefix in ("old", "joint")
    )
    migrations_df = rfm_df.selectExpr(
        f"if(old_n IS NULL, 'new', string({before_expr}.{CLUSTER_COL})) AS cluster_before",
        f"string({after_expr}.{CLUSTER_COL}) AS cluster_after",
    )
    return aggregate(
        migrations_df, migrations_df.columns, n_accounts="count(*)"
    ).selectExpr(
        "*",
        "n_accounts / sum(n_accounts) OVER (PARTITION BY cluster_before) AS share_of_before",
    )
