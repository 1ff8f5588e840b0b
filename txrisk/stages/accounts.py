"""Pipeline stage that aggregates transactions into one feature row per account."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from txrisk.frames import require_columns
from txrisk.operators.behaviour import build_account_features
from txrisk.operators.rfm import get_latest_time
from txrisk.schema import ACCOUNT_ID_COL, AMOUNT_COL, FRAUD_COL, TIMESTAMP_COL
from txrisk.stages.base import Learner, Step


@dataclass(eq=False)
class AccountAggregatorModel(Step):
    """Computes account features with recency relative to a fixed `as_of`, so later activity has negative recency."""

    as_of: str | None
    account: str
    time: str
    amount: str
    fraud: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        as_of = datetime.fromisoformat(self.as_of) if self.as_of else None
        return build_account_features(
            dataset, as_of, self.account, self.time, self.amount, self.fraud
        )


@dataclass(eq=False)
class AccountAggregator(Learner):
    """Estimator that fixes `as_of` at fit time, defaulting to the latest timestamp in the training data."""

    as_of: datetime | None = None
    account: str = ACCOUNT_ID_COL
    time: str = TIMESTAMP_COL
    amount: str = AMOUNT_COL
    fraud: str = FRAUD_COL

    def _fit(self, dataset: DataFrame) -> AccountAggregatorModel:
        columns = self.account, self.time, self.amount, self.fraud
        require_columns(dataset, columns, "The ledger")
        as_of = self.as_of or get_latest_time(dataset, self.time)
        return AccountAggregatorModel(as_of.isoformat() if as_of else None, *columns)
