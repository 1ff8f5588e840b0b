"""Construction of labelled training datasets and train/test splits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.errors import ValidationError
from txrisk.frames import aggregate, require_columns, with_columns
from txrisk.functions.numeric import number_or_zero
from txrisk.operators.joins import Lookup
from txrisk.operators.rfm import with_account_features
from txrisk.operators.sampling import FOLD, SPLIT, assign_split
from txrisk.schema import (
    ACCOUNT_ID_COL,
    LABEL_COL,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    RFM_FEATURES,
    TRANSACTION_ID_COL,
)
from txrisk.session import new_work_folder, run_concurrently
from txrisk.sources.tables import write_table
from txrisk.stages.scaling import Scaler, ScalerModel

log = logging.getLogger(__name__)


def write_split(
    ledger_df: DataFrame,
    output_dir: str,
    test_fraction: float = defaults.TEST_SHARE,
    stratify_by: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write and return the `split` table, partitioned by `split_name` into training and test sets."""
    require_columns(ledger_df, [TRANSACTION_ID_COL], "The ledger")
    split_df = assign_split(
        ledger_df, test_fraction, stratify_by, key=[TRANSACTION_ID_COL], seed=seed
    )
    return write_table(split_df, f"{output_dir}/split", partition_by=SPLIT)


def get_labelled_cases(
    reviews_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the rows labelled 0 or 1, with missing feature values imputed with 0."""
    require_columns(reviews_df, [*features, LABEL_COL], "The case table")
    return with_columns(
        reviews_df.filter(f"{LABEL_COL} IN (0, 1)"),
        {feature: number_or_zero(feature) for feature in features},
    )


def build_transaction_cases(ledger_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Build one case per transaction by joining its account's RFM features and label. Missing labels default to 0."""
    require_columns(
        ledger_df, [TRANSACTION_ID_COL, ACCOUNT_ID_COL, *MONEY_COLUMNS], "The ledger"
    )
    lookup = Lookup.of(accounts_df.select(ACCOUNT_ID_COL, *RFM_FEATURES, LABEL_COL))
    cases_df = with_account_features(
        ledger_df.select(TRANSACTION_ID_COL, ACCOUNT_ID_COL, *MONEY_COLUMNS), lookup
    )
    return cases_df.selectExpr(
        TRANSACTION_ID_COL,
        ACCOUNT_ID_COL,
        f"coalesce({LABEL_COL}, 0) AS {LABEL_COL}",
        *MODEL_FEATURES,
    )


@dataclass(frozen=True)
class TrainingData:
    """Unscaled `cases` with `split_name` and `fold` columns, and a scaler fitted on the training split only."""

    cases: DataFrame
    scaler: ScalerModel
    label_counts: dict[tuple[str, int], int]
    n_folds: int
    seed: int

    @classmethod
    def split(
        cls,
        cases_df: DataFrame,
        key_col: str,
        features: Sequence[str] = MODEL_FEATURES,
        test_fraction: float = defaults.TEST_SHARE,
        n_folds: int = defaults.N_FOLDS,
        seed: int = defaults.SEED,
    ) -> "TrainingData":
        """Hold out a stratified test set, assign the remaining rows to stratified folds, and fit the scaler."""
        spark = cases_df.sparkSession
        split_df = assign_split(
            cases_df, test_fraction, LABEL_COL, n_folds, [key_col], seed
        )
        written_df = write_table(split_df, new_work_folder(spark, "split-cases"))
        scaler, count_rows = run_concurrently(
            spark,
            [
                lambda: Scaler(columns=features).fit(
                    written_df.filter(f"{SPLIT} = 'train'")
                ),
                aggregate(written_df, [SPLIT, LABEL_COL], n="count(*)").collect,
            ],
        )
        label_counts = {(split, label): n for split, label, n in sorted(count_rows)}
        log.info("Cases per split and label: %s", label_counts)
        return cls(written_df, scaler, label_counts, n_folds, seed)

    @property
    def features(self) -> list[str]:
        """The feature columns, in model input order."""
        return list(self.scaler.centers)

    def n_rows(self, split: str) -> int:
        """Return the number of cases in the 'train' or 'test' split."""
        return sum(n for (name, _), n in self.label_counts.items() if name == split)

    def describe(self) -> dict:
        """Return the feature order, seed and class balance as a JSON-serialisable dict."""
        label_balance = [
            {SPLIT: split, LABEL_COL: label, "n_rows": n}
            for (split, label), n in self.label_counts.items()
        ]
        return {
            "feature_names": self.features,
            "seed": self.seed,
            "label_balance": label_balance,
        }

    def rows_for_fitting(self) -> DataFrame:
        """Return the scaled training rows from the stored split. Raises `ValidationError` if a class is missing."""
        if any(("train", label) not in self.label_counts for label in (0, 1)):
            raise ValidationError(
                f"Training needs cases of both classes of {LABEL_COL}, 0 and 1"
            )
        return self.scaler.transform(self.cases.filter(f"{SPLIT} = 'train'")).select(
            *self.features, LABEL_COL, FOLD
        )
