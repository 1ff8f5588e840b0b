"""An auditable fraud scorecard: logistic regression on binned, weight-of-evidence (WoE) encoded categories."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.frames import aggregate, require_columns
from txrisk.functions.sql import case_when, literal
from txrisk.learning.logistic import LogisticClassifier
from txrisk.schema import FRAUD_COL
from txrisk.session import materialize
from txrisk.stages import CategoryBinner, WoeEncoder, save_model


def fit_scorecard(
    ledger_df: DataFrame,
    output_dir: str,
    top_category_counts: Mapping[str, int] = defaults.TOP_CATEGORY_COUNTS,
    c: float = 1.0,
) -> DataFrame:
    """Fit on the labelled rows, save the three-stage pipeline as `model`, and return each category's contribution.

    Binned categories form only a few thousand combinations, so the regression is fitted on those, weighted by
    row count. The cost of each iteration therefore does not grow with the ledger.
    """
    features = list(top_category_counts)
    require_columns(ledger_df, [*features, FRAUD_COL], "The ledger")
    labelled_df = ledger_df.filter(f"{FRAUD_COL} IN (0, 1)").select(
        *features, FRAUD_COL
    )
    binner = CategoryBinner(top_category_counts).fit(labelled_df)
    binned_df = binner.transform(labelled_df)
    encoder = WoeEncoder(features).fit(binned_df)
    combination_counts_df = materialize(
        encoder.transform(aggregate(binned_df, binned_df.columns, n_rows="count(*)"))
    )
    classifier = LogisticClassifier(
        [f"{feature}_woe" for feature in features], FRAUD_COL, c, "n_rows"
    ).fit(combination_counts_df)
    save_model(
        ledger_df.sparkSession,
        PipelineModel([binner, encoder, classifier]),
        f"{output_dir}/model",
    )

    weight_expr = case_when("feature", dict(zip(features, classifier.weights.values())))
    return encoder.weights.selectExpr(
        "feature",
        "category",
        "n_events + n_non_events AS n_rows",
        "woe",
        f"{weight_expr} AS weight",
        f"{weight_expr} * woe AS contribution",
        f"{literal(classifier.intercept)} AS intercept",
        f"{literal(classifier.objective)} AS objective",
    )
