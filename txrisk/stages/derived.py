"""Stateless transformers that derive row-level features and require no fitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txrisk.frames import numeric_columns, require_columns, with_columns
from txrisk.functions.numeric import number
from txrisk.functions.sql import literal
from txrisk.functions.times import as_timestamp_ntz, is_night, is_weekend
from txrisk.schema import AMOUNT_COL, TIMESTAMP_COL
from txrisk.stages.base import Step, resolve_input_columns

_DEFAULT_INTERACTIONS_PER_FEATURE = 2


@dataclass(eq=False)
class CalendarFeatures(Step):
    """Adds date and time parts (Monday is day 0) plus weekend and night flags, which are 0 for null timestamps."""

    time: str = TIMESTAMP_COL

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [self.time])
        timestamp = as_timestamp_ntz(self.time)
        feature_exprs = {
            "transaction_hour": f"hour({timestamp})",
            "transaction_day": f"day({timestamp})",
            "transaction_dow": f"weekday({timestamp})",
            "transaction_month": f"month({timestamp})",
            "transaction_quarter": f"quarter({timestamp})",
            "transaction_year": f"year({timestamp})",
            "is_weekend": is_weekend(timestamp),
            "is_night_transaction": is_night(f"hour({timestamp})"),
        }
        return with_columns(dataset, feature_exprs)


@dataclass(eq=False)
class LogFeatures(Step):
    """Adds `<column>_log` = ln(1 + |x| + offset) and keeps the signed column. Missing columns are skipped."""

    columns: Sequence[str] = (AMOUNT_COL,)
    offset: float = 1.0

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = resolve_input_columns(dataset, self.columns, numeric_columns)
        return with_columns(
            dataset,
            {
                f"{c}_log": f"log1p(abs({number(c)}) + {literal(self.offset)})"
                for c in columns
            },
        )


@dataclass(eq=False)
class LogMagnitudes(Step):
    """Replaces each column with |x| and adds `<column>_log` = ln(|x| + offset). Missing columns are skipped."""

    columns: Sequence[str] = (AMOUNT_COL,)
    offset: float = 1.0

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_exprs = {}
        for column in resolve_input_columns(dataset, self.columns, numeric_columns):
            feature_exprs[column] = f"abs({number(column)})"
            feature_exprs[f"{column}_log"] = (
                f"ln(abs({number(column)}) + {literal(self.offset)})"
            )
        return with_columns(dataset, feature_exprs)


@dataclass(eq=False)
class Interactions(Step):
    """Adds the product `<a>_x_<b>` for each pair. By default, each numeric feature is paired with the next two."""

    pairs: Sequence[Sequence[str]] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = self.pairs
        if pairs is None:
            features = resolve_input_columns(dataset, None, numeric_columns)
            pairs = [
                (a, b)
                for index, a in enumerate(features, 1)
                for b in features[index : index + _DEFAULT_INTERACTIONS_PER_FEATURE]
            ]
        valid_pairs = [
            (a, b) for a, b in pairs if a in dataset.columns and b in dataset.columns
        ]
        return with_columns(
            dataset,
            {f"{a}_x_{b}": f"{number(a)} * {number(b)}" for a, b in valid_pairs},
        )
