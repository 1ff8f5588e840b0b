"""Queries that prepare training data and train classifiers."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.sql import literal
from txrisk.learning.families import FULL_SEARCH, BoostedTrees, RandomForest, Logistic
from txrisk.learning.search import ModelFamily
from txrisk.operators.labels import with_account_labels
from txrisk.operators.metrics import THRESHOLD_METRICS
from txrisk.operators.rfm import build_rfm_features
from txrisk.operators.sampling import SPLIT
from txrisk.plans.scorecard import fit_scorecard
from txrisk.plans.training import (
    compute_regularization_path,
    train_and_select,
    train_family,
    tune,
)
from txrisk.plans.training_data import (
    TrainingData,
    get_labelled_cases,
    build_transaction_cases,
)
from txrisk.schema import (
    ACCOUNT_ID_COL,
    LABEL_COL,
    MODEL_FEATURES,
    PROBABILITY_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import materialize, new_work_folder
from txrisk.sources import files
from txrisk.sources.tables import read_table
from txrisk.stages import save_model


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each transaction its account's label, split into train and test, and standardise on the training split."""
    ledger_df = read_table(spark, data_dir, "ledger")
    accounts_df = with_account_labels(
        build_rfm_features(ledger_df), read_table(spark, data_dir, "account_labels")
    )
    data = TrainingData.split(
        materialize(build_transaction_cases(ledger_df, accounts_df)), TRANSACTION_ID_COL
    )
    output_dir = new_work_folder(spark, "training-set")
    save_model(spark, data.scaler, f"{output_dir}/scaler")
    files.write_json(spark, data.describe(), f"{output_dir}/summary.json")
    return data.scaler.transform(data.cases).select(
        TRANSACTION_ID_COL, ACCOUNT_ID_COL, LABEL_COL, SPLIT, *MODEL_FEATURES
    )


def logistic_fit_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients at five regularisation strengths, for auditing."""
    coefficients_df = compute_regularization_path(
        get_labelled_cases(read_table(spark, data_dir, "reviewed_requests"))
    )
    return coefficients_df.selectExpr(
        "int(round(log10(c))) AS c_exponent", "* EXCEPT (c)"
    )


def train_logistic(
    spark: SparkSession, data_dir: str, family: ModelFamily = Logistic()
) -> DataFrame:
    """Score all labelled cases with the best L2 logistic regression model, selected by cross-validation."""
    return _tune_and_score(spark, data_dir, family)


def train_forest(
    spark: SparkSession, data_dir: str, family: ModelFamily = RandomForest()
) -> DataFrame:
    """Score all labelled cases with the best of 20 random forests, selected by cross-validation."""
    return _tune_and_score(spark, data_dir, family)


def train_boosted(
    spark: SparkSession, data_dir: str, family: ModelFamily = BoostedTrees()
) -> DataFrame:
    """Score all labelled cases with the best of 108 boosted tree ensembles, selected by cross-validation."""
    return _tune_and_score(spark, data_dir, family)


def logistic_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC-AUC per regularisation strength and validation fold, to show hyperparameter sensitivity."""
    (tuning_result,) = tune(_load_train_test_split(spark, data_dir), [Logistic()])
    return tuning_result.trial_table(spark)


def _load_train_test_split(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.split(
        get_labelled_cases(read_table(spark, data_dir, "reviewed_requests")),
        "review_id",
    )


def _tune_and_score(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    data = _load_train_test_split(spark, data_dir)
    tuning_result = train_family(data, family, new_work_folder(spark, family.name))
    return tuning_result.model.transform(data.cases).selectExpr(
        "review_id",
        LABEL_COL,
        SPLIT,
        f"{PROBABILITY_COL} AS probability",
        f"{literal(json.dumps(tuning_result.best.params))} AS params",
        f"double({literal(tuning_result.best.cv_auc)}) AS cv_auc",
    )


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[ModelFamily] = tuple(FULL_SEARCH.values()),
) -> DataFrame:
    """Tune and compare the model families (three by default) on the proxy-labelled ledger, and save the best model."""
    comparison_df = train_and_select(
        read_table(spark, data_dir, "ledger"),
        new_work_folder(spark, "training"),
        families,
    )
    count_columns = ("n_train", "n_test", "tp", "fp", "tn", "fn")
    return comparison_df.select(
        "model_name",
        "params",
        *count_columns,
        "cv_auc",
        *THRESHOLD_METRICS,
        "roc_auc",
        "is_best",
    )


def train_woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight-of-evidence scorecard and return each binned category's contribution to the log odds of fraud."""
    return fit_scorecard(
        read_table(spark, data_dir, "ledger"), new_work_folder(spark, "scorecard")
    )
