"""Point-in-time backtests of labels and models, using only the data available at each cutoff."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from txrisk.frames import (
    aggregate,
    collect_at_most,
    require_columns,
    create_small_df,
    with_columns,
)
from txrisk.functions.numeric import number_or_zero
from txrisk.functions.sql import case_when, literal
from txrisk.functions.times import as_timestamp_ntz, elapsed_days
from txrisk.learning.logistic import FitSpec, LogisticModel, fit_logistic
from txrisk.operators.history import with_history_features
from txrisk.operators.metrics import exact_roc_auc
from txrisk.operators.quality import validate_structure
from txrisk.operators.segments import StoredSegments, engagement_scores
from txrisk.schema import (
    ACCOUNT_ID_COL,
    AMOUNT_COL,
    CLUSTER_COL,
    FRAUD_COL,
    LABEL_COL,
    PROBABILITY_COL,
    RFM_FEATURES,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import materialize, run_concurrently
from txrisk.sources.tables import write_table
from txrisk.stages import save_model
from txrisk.stages.scaling import Scaler, ScalerModel

MAX_MONTHS = 1200
FRAUD_FEATURES = ("amount_log", *RFM_FEATURES, "fraud_count")

_MONTH_START_EXPR = (
    f"trunc(date({as_timestamp_ntz(TIMESTAMP_COL)}), 'month') AS month_start"
)


def write_point_in_time_features(ledger: DataFrame, output: str) -> DataFrame:
    """Write and return `features`: each transaction with its account's history features as of just before it."""
    validate_structure(ledger)
    features_df = with_history_features(
        ledger.select(
            TRANSACTION_ID_COL, ACCOUNT_ID_COL, TIMESTAMP_COL, FRAUD_COL, AMOUNT_COL
        )
    ).drop(AMOUNT_COL)
    return write_table(features_df, f"{output}/features")


def backtest_proxy_label(
    ledger: DataFrame, segments: StoredSegments, output: str
) -> DataFrame:
    """Segment and label accounts as of the start of each month, and measure each segment's outcomes in that month.

    Writes each account's monthly segment, label and outcomes to `accounts`, and returns totals by month and segment.
    An `idle_lift` above 1 means the segment's idle rate exceeded the overall idle rate for that month.
    """
    accounts = materialize(segments.assign(_build_monthly_snapshots(ledger)))
    segment_stats_df = aggregate(
        accounts,
        ["month_start", CLUSTER_COL],
        n_accounts="count(*)",
        n_idle="count_if(is_idle)",
        n_fraud_accounts="count_if(had_fraud)",
        month_amount="sum(month_amount)",
        frequency_mean="avg(frequency)",
        monetary_mean="avg(monetary_total)",
    )
    rows, high_risk_by_month = [], {}
    for month, month_rows in groupby(
        sorted(segment_stats_df.collect()), lambda row: row.month_start
    ):
        clusters = list(month_rows)
        scores = engagement_scores(clusters)
        high_risk_by_month[month] = clusters[scores.index(min(scores))][CLUSTER_COL]
        idle_rate = sum(cluster.n_idle for cluster in clusters) / sum(
            cluster.n_accounts for cluster in clusters
        )
        for cluster in clusters:
            lift = (
                cluster.n_idle / cluster.n_accounts / idle_rate if idle_rate else None
            )
            rows.append(
                (
                    month,
                    cluster[CLUSTER_COL],
                    cluster[CLUSTER_COL] == high_risk_by_month[month],
                    *cluster[2:6],
                    lift,
                )
            )

    label_expr = f"{CLUSTER_COL} = {case_when('month_start', high_risk_by_month)}"
    write_table(with_columns(accounts, {LABEL_COL: label_expr}), f"{output}/accounts")
    ddl = f"""month_start date, {CLUSTER_COL} bigint, {LABEL_COL} boolean, n_accounts bigint, n_idle bigint,
              n_fraud_accounts bigint, month_amount double, idle_lift double"""
    return create_small_df(ledger.sparkSession, rows, ddl)


def _build_monthly_snapshots(ledger: DataFrame) -> DataFrame:
    """For each month and previously seen account, return the RFM features at month start and that month's outcomes."""
    require_columns(
        ledger, [ACCOUNT_ID_COL, TIMESTAMP_COL, AMOUNT_COL, FRAUD_COL], "The ledger"
    )
    valid_df = ledger.selectExpr("*", _MONTH_START_EXPR).filter(
        f"{ACCOUNT_ID_COL} IS NOT NULL AND month_start IS NOT NULL"
    )
    agg_exprs = {
        "n": "count(*)",
        "last": f"max({as_timestamp_ntz(TIMESTAMP_COL)})",
        "total": f"sum({number_or_zero(AMOUNT_COL)})",
    }
    monthly_df = materialize(
        aggregate(
            valid_df,
            [ACCOUNT_ID_COL, "month_start"],
            **agg_exprs,
            had_fraud=f"any({FRAUD_COL} <=> 1)",
        )
    )
    months = [
        month
        for (month,) in collect_at_most(
            monthly_df.select("month_start").distinct(), MAX_MONTHS, "months"
        )
    ]

    history_expr = (
        "sort_array(collect_list(struct(month_start, n, last, total, had_fraud)))"
    )
    history_df = aggregate(monthly_df, [ACCOUNT_ID_COL], own=history_expr)
    snapshots_df = history_df.selectExpr(
        "*", f"explode(CAST({literal(months)} AS array<date>)) AS cutoff"
    ).selectExpr(
        ACCOUNT_ID_COL,
        "cutoff",
        "filter(own, month -> month.month_start < cutoff) AS past",
        "get(filter(own, month -> month.month_start = cutoff), 0) AS outcome",
    )
    return snapshots_df.filter("size(past) > 0").selectExpr(
        "cutoff AS month_start",
        ACCOUNT_ID_COL,
        f"{elapsed_days('array_max(past.last)', as_timestamp_ntz('cutoff'))} AS recency_days",
        "aggregate(past.n, 0L, (a, b) -> a + b) AS frequency",
        "aggregate(past.total, 0D, (a, b) -> a + b) AS monetary_total",
        "outcome IS NULL AS is_idle",
        "coalesce(outcome.had_fraud, false) AS had_fraud",
        "coalesce(outcome.total, 0D) AS month_amount",
    )


@dataclass(frozen=True)
class _MonthlyModel:
    """A fraud model trained on the `n_train` rows before `month` and tested on the `n_test` rows in that month."""

    month: date
    n_train: int
    n_test: int
    scaler: ScalerModel
    classifier: LogisticModel

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, month: date, class_counts: list[int], n_test: int
    ) -> "_MonthlyModel":
        """Fit the scaler and classifier on the rows before `month`, using balanced class weights."""
        train_df = labeled_df.filter(f"month_start < {literal(month)}")
        n_train = sum(class_counts)
        scaler = Scaler(columns=FRAUD_FEATURES).fit(train_df)
        weight_expr = (
            f"{literal([n_train / (2 * count) for count in class_counts])}[{LABEL_COL}]"
        )
        weighted_df = with_columns(scaler.transform(train_df), {"weight": weight_expr})
        (classifier,) = fit_logistic(
            weighted_df, FRAUD_FEATURES, [FitSpec(1.0)], row_count="weight"
        )
        return cls(month, n_train, n_test, scaler, classifier)

    @property
    def parameters(self) -> dict[str, list[float]]:
        """The coefficients and scaling parameters needed for scoring."""
        centers, scales = (
            list(values.values())
            for values in (self.scaler.centers, self.scaler.scales)
        )
        return {"b": self.classifier.coefficients, "center": centers, "scale": scales}


def retrain_monthly(ledger: DataFrame, output: str) -> DataFrame:
    """Run a walk-forward backtest: for each month, fit a class-balanced fraud model on prior months and test on that month.

    `stale_auc` is the first model's ROC-AUC on that month, a baseline for never retraining. Saves each model with
    its scaler to `models/<month>`, and writes and returns `metrics`.
    """
    validate_structure(ledger)
    spark = ledger.sparkSession
    history_df = with_history_features(
        ledger.select(ACCOUNT_ID_COL, TIMESTAMP_COL, FRAUD_COL, AMOUNT_COL)
    ).filter(f"{FRAUD_COL} IN (0, 1)")
    feature_exprs = (
        f"{number_or_zero(feature)} AS {feature}" for feature in FRAUD_FEATURES
    )
    labeled_df = with_columns(
        history_df, {"amount_log": f"log1p(abs({number_or_zero(AMOUNT_COL)}))"}
    )
    labeled_df = materialize(
        labeled_df.selectExpr(
            _MONTH_START_EXPR, f"{FRAUD_COL} AS {LABEL_COL}", *feature_exprs
        ).filter("month_start IS NOT NULL")
    )

    counts_df = aggregate(
        labeled_df,
        ["month_start"],
        n_honest=f"count_if({LABEL_COL} = 0)",
        n_frauds=f"count_if({LABEL_COL} = 1)",
    )
    fit_tasks, cumulative_counts = [], [0, 0]
    for month, *class_counts in sorted(
        collect_at_most(counts_df, MAX_MONTHS, "months")
    ):
        if all(cumulative_counts):
            fit_tasks.append(
                partial(
                    _MonthlyModel.fit,
                    labeled_df,
                    month,
                    cumulative_counts,
                    sum(class_counts),
                )
            )
        cumulative_counts = [
            total + count for total, count in zip(cumulative_counts, class_counts)
        ]
    models = run_concurrently(spark, fit_tasks)

    rows = []
    aucs = _compute_monthly_aucs(labeled_df, models) if models else {}
    for model in models:
        save_model(
            spark,
            PipelineModel([model.scaler, model.classifier]),
            f"{output}/models/{model.month}",
        )
        fit_results = *model.classifier.coefficients, model.classifier.objective
        test_aucs = aucs[f"{model.month} fresh"], aucs[f"{model.month} stale"]
        rows.append(
            (model.month, model.n_train, model.n_test, *fit_results, *test_aucs)
        )
    weights_ddl = ", ".join(f"{feature}_weight double" for feature in FRAUD_FEATURES)
    ddl = f"""month_start date, n_train bigint, n_test bigint, intercept double, {weights_ddl},
              objective double, roc_auc double, stale_auc double"""
    return write_table(create_small_df(spark, rows, ddl), f"{output}/metrics")


def _compute_monthly_aucs(
    labeled_df: DataFrame, models: list[_MonthlyModel]
) -> dict[str, float | None]:
    """Compute each month's ROC-AUC for that month's model ('fresh') and the first model ('stale') in a single scan."""
    fresh_params_expr = case_when(
        "month_start", {model.month: model.parameters for model in models}
    )
    test_df = labeled_df.filter(
        f"month_start >= {literal(models[0].month)}"
    ).selectExpr(
        "*",
        f"stack(2, 'fresh', {fresh_params_expr}, 'stale', {literal(models[0].parameters)}) AS (age, m)",
    )
    terms = (
        f"m.b[{i + 1}] * (({feature} - m.center[{i}]) / m.scale[{i}])"
        for i, feature in enumerate(FRAUD_FEATURES)
    )
    # Log odds give the same ranking as probabilities, but avoid ties where a probability rounds to 0 or 1.
    log_odds = " + ".join(["m.b[0]", *terms])
    scored_df = test_df.selectExpr(
        "concat(month_start, ' ', age) AS test",
        LABEL_COL,
        f"{log_odds} AS {PROBABILITY_COL}",
    )
    return {row.test: row.roc_auc for row in exact_roc_auc(scored_df, "test").collect()}
