"""Train a risk model on the fourteen prepared features of labeled accounts, and score accounts with it."""

from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from txrisk.errors import ValidationError
from txrisk.learning.logistic import LogisticClassifier
from txrisk.operators.labels import resolve_account_labels
from txrisk.operators.quality import validate_structure
from txrisk.plans.preparation import PreparationConfig, fit_preparation
from txrisk.plans.request_scoring import RISK_CLASS_EXPR
from txrisk.schema import ACCOUNT_ID_COL, PROBABILITY_COL
from txrisk.session import materialize
from txrisk.sources.tables import write_table
from txrisk.stages import load_model, save_model
from txrisk.stages.accounts import AccountAggregatorModel


def train_account_model(
    ledger: DataFrame,
    labels: DataFrame,
    output: str,
    preparation_config: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Prepare features for all accounts and fit a logistic regression on the labeled ones.

    Saves the preparation stages and classifier together as `model`, and writes and returns `scores` for all accounts.
    """
    prepared = fit_preparation(ledger, replace(preparation_config, grain="account"))
    feature_columns = [
        column for column in prepared.features.columns if column != ACCOUNT_ID_COL
    ]
    labeled_df = materialize(
        prepared.features.join(resolve_account_labels(labels), ACCOUNT_ID_COL)
    )
    stages = [
        *prepared.model.stages,
        LogisticClassifier(feature_columns).fit(labeled_df),
    ]
    save_model(ledger.sparkSession, PipelineModel(stages), f"{output}/model")
    return _write_scores(prepared.raw, stages[1:], output)


def score_accounts(transactions: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score the accounts in a batch with a model saved by `train_account_model`, and write and return `scores`."""
    validate_structure(transactions, table="The batch")
    aggregator, *remaining_stages = load_model(
        transactions.sparkSession, model_path
    ).stages
    if not isinstance(aggregator, AccountAggregatorModel):
        raise ValidationError(
            f"The model at {model_path} does not start from transactions"
        )
    return _write_scores(aggregator.transform(transactions), remaining_stages, output)


def _write_scores(
    raw_features: DataFrame, stages: list[Transformer], output: str
) -> DataFrame:
    scored_df = PipelineModel(stages).transform(
        raw_features.selectExpr("*", "total_transactions AS n_transactions")
    )
    return write_table(
        scored_df.selectExpr(
            ACCOUNT_ID_COL, "n_transactions", PROBABILITY_COL, RISK_CLASS_EXPR
        ),
        f"{output}/scores",
    )
