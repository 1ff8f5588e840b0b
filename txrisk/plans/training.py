"""Hyperparameter tuning and end-to-end training, from the ledger to the best saved classifier."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk import defaults
from txrisk.frames import aggregate, create_small_df, union_tagged
from txrisk.learning.families import FULL_SEARCH, LOGISTIC_SPACE
from txrisk.learning.logistic import FitSpec, fit_logistic, require_both_classes
from txrisk.learning.search import ModelFamily, Trial
from txrisk.operators.quality import validate_structure
from txrisk.operators.sampling import SPLIT
from txrisk.plans.evaluation import MODEL_METRICS_DDL, rank_models
from txrisk.plans.proxy_labels import derive_proxy_labels
from txrisk.plans.training_data import TrainingData, build_transaction_cases
from txrisk.schema import LABEL_COL, MODEL_FEATURES, PROBABILITY_COL, TRANSACTION_ID_COL
from txrisk.session import materialize, run_concurrently
from txrisk.sources import files
from txrisk.sources.tables import write_table
from txrisk.stages import Scaler, load_model, save_model


@dataclass(frozen=True)
class TuningResult:
    """A model family's trials, the best trial, and its `model`: the scaler followed by the refitted classifier."""

    name: str
    trials: list[Trial]
    best: Trial
    model: PipelineModel

    def describe(self) -> dict:
        """Return the parameters and scores of the best trial and of all trials as a JSON-serialisable dict."""
        trials = [
            {"params": t.params, "cv_auc": t.cv_auc, "fold_aucs": t.fold_aucs}
            for t in self.trials
        ]
        return {
            "params": self.best.params,
            "cv_auc": self.best.cv_auc,
            "trials": trials,
        }

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per trial."""
        rows = [
            (self.name, json.dumps(t.params), t.fold_aucs, t.cv_auc, t is self.best)
            for t in self.trials
        ]
        ddl = "model_name string, params string, fold_aucs array<double>, cv_auc double, is_best boolean"
        return create_small_df(spark, rows, ddl)


def tune(data: TrainingData, families: Sequence[ModelFamily]) -> list[TuningResult]:
    """Run the hyperparameter search for all model families concurrently, using only the training split."""
    train_df = data.rows_for_fitting()
    search_tasks = [
        partial(family.search, train_df, data.features, data.n_folds, data.seed)
        for family in families
    ]
    return [
        TuningResult(
            family.name,
            result.trials,
            result.best,
            PipelineModel([data.scaler, result.classifier]),
        )
        for family, result in zip(
            families, run_concurrently(train_df.sparkSession, search_tasks)
        )
    ]


def train_family(
    data: TrainingData, family: ModelFamily, output_dir: str
) -> TuningResult:
    """Tune one family, save the best classifier with its scaler as `model` and record all trials in `search.json`."""
    spark = data.cases.sparkSession
    (result,) = tune(data, [family])
    save_model(spark, result.model, f"{output_dir}/model")
    files.write_json(
        spark,
        {"model_name": result.name, **data.describe(), **result.describe()},
        f"{output_dir}/search.json",
    )
    return result


def train_and_select(
    ledger_df: DataFrame,
    output_dir: str,
    families: Sequence[ModelFamily] = tuple(FULL_SEARCH.values()),
    features: Sequence[str] = MODEL_FEATURES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Derive proxy labels by clustering, tune every model family, and select the one with the best test ROC-AUC.

    Writes each family's test `predictions`, the best `model` and `results.json`, and returns the model comparison.
    The proxy label is a function of the three RFM features, so when they are included a high score shows that the
    model has learned the segmentation, not that it predicts default.
    """
    validate_structure(ledger_df)
    spark = ledger_df.sparkSession
    cases_df = materialize(
        build_transaction_cases(
            ledger_df, derive_proxy_labels(ledger_df, seed=seed).accounts
        )
    )
    data = TrainingData.split(cases_df, TRANSACTION_ID_COL, features, seed=seed)
    results = {result.name: result for result in tune(data, families)}

    test_df = data.cases.filter(f"{SPLIT} = 'test'")
    scored_df = union_tagged(
        {name: result.model.transform(test_df) for name, result in results.items()},
        "model_name",
    )
    prediction_expr = (
        f"int({PROBABILITY_COL} > {defaults.RISK_THRESHOLD}) AS prediction"
    )
    predictions_df = write_table(
        scored_df.selectExpr(
            "model_name",
            TRANSACTION_ID_COL,
            LABEL_COL,
            PROBABILITY_COL,
            prediction_expr,
        ),
        f"{output_dir}/predictions",
    )
    ranked_metrics = rank_models(predictions_df, "model_name", list(results))
    best_name = next(iter(ranked_metrics))

    save_model(spark, results[best_name].model, f"{output_dir}/model")
    _verify_reloaded_scores(
        results[best_name].model, load_model(spark, f"{output_dir}/model"), test_df
    )
    summaries = {
        name: {"metrics": ranked_metrics[name]._asdict(), **result.describe()}
        for name, result in results.items()
    }
    files.write_json(
        spark,
        {"best_model": best_name, **data.describe(), "models": summaries},
        f"{output_dir}/results.json",
    )

    split_sizes = data.n_rows("train"), data.n_rows("test")
    rows = [
        (
            name,
            json.dumps(result.best.params),
            *split_sizes,
            result.best.cv_auc,
            *ranked_metrics[name],
            name == best_name,
        )
        for name, result in results.items()
    ]
    search_ddl = (
        "model_name string, params string, n_train bigint, n_test bigint, cv_auc double"
    )
    return create_small_df(
        spark, rows, f"{search_ddl}, {MODEL_METRICS_DDL}, is_best boolean"
    )


def _verify_reloaded_scores(
    trained_model: PipelineModel, reloaded_model: PipelineModel, cases_df: DataFrame
) -> None:
    """Raise `RuntimeError` if the order-independent checksums of the two models' probabilities differ."""
    checksum_expr = f"sum(CAST(xxhash64({TRANSACTION_ID_COL}, {PROBABILITY_COL}) AS DECIMAL(28, 0)))"
    scored_df = union_tagged(
        {
            "trained": trained_model.transform(cases_df),
            "reloaded": reloaded_model.transform(cases_df),
        },
        "copy",
    )
    if (
        len(
            {
                row.checksum
                for row in aggregate(
                    scored_df, ["copy"], checksum=checksum_expr
                ).collect()
            }
        )
        > 1
    ):
        raise RuntimeError("The saved model does not score as the trained one does")


def compute_regularization_path(
    cases_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    c_values: Sequence[float] = LOGISTIC_SPACE["C"],
) -> DataFrame:
    """Return the logistic regression coefficients on standardised features for each C, to audit shrinkage."""
    require_both_classes(cases_df)
    scaled_df = Scaler(columns=features).fit(cases_df).transform(cases_df)
    models = fit_logistic(
        materialize(scaled_df.select(*features, LABEL_COL)),
        features,
        [FitSpec(c) for c in c_values],
    )
    rows = [
        (float(c), model.n_rows, *model.coefficients, model.objective)
        for c, model in zip(c_values, models)
    ]
    weights_ddl = ", ".join(f"{feature}_weight double" for feature in features)
    ddl = f"c double, n_rows bigint, intercept double, {weights_ddl}, objective double"
    return create_small_df(cases_df.sparkSession, rows, ddl)
